"""Ledger audits on small exports, with totals worked out by hand."""

import datetime as dt

from exports import day, sales_file, write_folder
from marquee.plans import audits

NAME = "Inventory Transaction Data"


def line(date, price, hour="12"):
    return (date, hour, "POPCORN", "BOX", "1", price)


def test_drops_against_the_latest_four_equal_weekdays(spark, tmp_path):
    monday = dt.date(2024, 1, 1)
    amounts = {0: "10", 1: "30", 2: "20", 3: "40", 4: "12.49", 6: "12.5", 9: "100"}  # by week; none in weeks 5, 7 and 8
    lines = [line(day(monday + dt.timedelta(weeks=week)), price) for week, price in amounts.items()]
    lines += [line("01.01.2024", "x"), line("01.01.2024", None), line("31.02.2024", "500"), line(None, "500"),
              line("01.01.2024", "500", "Result"), line("Overall Result", "500", None)]
    other = [line("05.03.2024", "-3"), line("05.03.2024", "1.5"), line("05.03.2024", "1.5")]
    folder = write_folder(spark, tmp_path, [*sales_file(f"train/site_001/{NAME} 2024.xlsx", lines),
                                            *sales_file(f"holdout/site_002/{NAME} Mar 2024.xlsx", other),
                                            *sales_file(f"train/site_001/{NAME} 2024 - Copy.xlsx", lines)])
    rows = audits.revenue_drops(spark, folder).collect()
    got = {r.sale_date: r[2:] for r in rows if r.site == "site_001"}
    assert len(got) == 9 * 7 + 1 and [tuple(r) for r in rows if r.site == "site_002"] == [
        ("site_002", dt.date(2024, 3, 5), 0.0, None, False)]
    assert [got[monday + dt.timedelta(weeks=week)] for week in range(10)] == [
        (10.0, None, False), (30.0, None, False), (20.0, None, False), (40.0, None, False),
        (12.49, 25.0, True),        # 10, 20, 30, 40
        (0.0, 25.0, True),          # 12.49, 20, 30, 40
        (12.5, 25.0, False),        # exactly half
        (0.0, 16.25, True),         # 12.49, 12.5, 20, 40: the empty week does not count
        (0.0, 16.25, True), (100.0, 16.25, False)]
    assert got[dt.date(2024, 1, 2)] == (0.0, None, False)


def test_late_lines_are_credited_to_their_own_month(spark, tmp_path):
    files = {
        f"train/site_001/{NAME} 2023 v0.1.xlsx": [line("31.12.2022", "7"), line("05.12.2023", "100")],
        f"train/site_001/{NAME} jan 2024 v1.2.xlsx": [line("30.12.2023", "2.25"), line("30.12.2023", "2.25"), line("30.12.2023", "-1", None),
                                                      line("31.12.2023", "x"), line("10.01.2024", "50"), line("02.02.2024", "3")],
        f"holdout/site_001/{NAME} Feb 2024.xlsx": [line("31.01.2024", "5"), line("29.12.2023", "10"), line("01.02.2024", "4")],
        f"train/site_002/{NAME} Jan 2024.xlsx": [line("30.12.2023", "9")],
    }
    folder = write_folder(spark, tmp_path, [row for path, lines in files.items() for row in sales_file(path, lines)])
    rows = audits.reconcile_late_postings(spark, folder).collect()
    got = sorted((r.site, str(r.sale_date), r.lines, r.amount, r.month_on_time, r.month_complete) for r in rows)
    assert got == [
        ("site_001", "2022-12-31", 1, 7.0, 0.0, 7.0),
        ("site_001", "2023-12-29", 1, 10.0, 100.0, 113.5),
        ("site_001", "2023-12-30", 3, 3.5, 100.0, 113.5),
        ("site_001", "2023-12-31", 1, 0.0, 100.0, 113.5),
        ("site_001", "2024-01-31", 1, 5.0, 50.0, 55.0),
        ("site_002", "2023-12-30", 1, 9.0, 0.0, 9.0)]
    assert {r.source_file.split("/")[-1] for r in rows if r.sale_date == dt.date(2023, 12, 29)} == {f"{NAME} Feb 2024.xlsx"}
