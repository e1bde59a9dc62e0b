"""Segment rules in later months and in the promotion plan, on rows worked out by hand."""

import datetime as dt

from exports import day, sales_file, session_file, write_folder
from marquee.operators import promotions
from marquee.plans import promotions as plans

T = dt.datetime
RULES = "dimension string, value string, antecedent string, consequent string, lift double, confidence double"


def hours(spark, rows, schema):
    return spark.createDataFrame([(f"site_{site}", T(2025, 4, 1, hour), *rest) for site, hour, *rest in rows],
                                 "site string, timestamp timestamp_ntz, " + schema)


def test_lift_in_later_baskets(spark):
    rules = [("Genre", "DRAMA", a, b, 1.5, 0.5) for a, b in [("A", "B"), ("B", "A"), ("A", "C"), ("A", "D")]]
    rules.append(("Genre", "HORROR", "A", "B", 1.5, 0.5))
    baskets = hours(spark, [(1, 10, ["A", "B"], 3), (1, 11, ["A"], 1), (1, 12, ["B"], 2), (1, 13, ["C"], 4), (1, 14, ["A", "C"], 0),
                            (1, 15, ["A", "B"], 8)], "items array<string>, weight int")
    segments = hours(spark, [(1, hour, "Genre", "DRAMA", 1) for hour in range(10, 15)] + [(1, 15, "Genre", "DRAMA", 0)],
                     "dimension string, value string, n long")
    got = {(r.value, r.antecedent, r.consequent): r for r in
           promotions.lift_drift(spark.createDataFrame(rules, RULES), baskets, segments, 1.2).collect()}
    assert len(got) == 5
    for pair in (("A", "B"), ("B", "A")):
        row = got["DRAMA", *pair]
        assert (row.holdout_lift, row.drift, row.holdout_baskets, row.holds) == (1.5, 0.0, 4, True)  # 3 * 10 / (4 * 5)
    met_apart, missing, empty = got["DRAMA", "A", "C"], got["DRAMA", "A", "D"], got["HORROR", "A", "B"]
    assert (met_apart.holdout_lift, met_apart.drift, met_apart.holds) == (0.0, -1.5, False)
    assert (missing.holdout_lift, missing.drift, missing.holdout_baskets, missing.holds) == (None, None, 4, None)
    assert (empty.holdout_lift, empty.holdout_baskets, empty.holds) == (None, 0, None)


def test_three_strongest_pairs_an_hour(spark):
    rules = [("Genre", "DRAMA", "A", "B", 2.0, 0.5), ("Genre", "DRAMA", "B", "A", 2.0, 0.75), ("Genre", "DRAMA", "A", "C", 1.9, 0.5),
             ("Genre", "DRAMA", "A", "D", 1.8, 0.5), ("Genre", "DRAMA", "A", "E", 1.7, 0.5), ("Language", "HINDI", "C", "A", 3.0, 0.1),
             ("Language", "HINDI", "D", "E", 1.8 + 1e-12, 0.5), ("Rating", "M", "A", "B", 2.0, 0.75)]
    occupancy = hours(spark, [(1, 10, 5, 1), (1, 11, 9, 2), (1, 12, 7, 1), (1, 13, 3, 0), (2, 10, 1, 1)], "total_admits long, screenings_in_show long")
    segments = hours(spark, [(1, 10, "Genre", "DRAMA", 1), (1, 11, "Genre", "DRAMA", 1), (1, 11, "Language", "HINDI", 2), (1, 11, "Rating", "M", 1),
                             (1, 12, "Genre", "WAR", 1), (2, 10, "Genre", "DRAMA", 0)], "dimension string, value string, n long")
    rows = promotions.promotion_plan(occupancy, segments, spark.createDataFrame(rules, RULES)).collect()
    got = {(r.site, r.timestamp.hour, r["rank"]): (r.expected_admits, r.dimension, r.antecedent, r.consequent) for r in rows}
    assert len(rows) == len(got) == 8
    assert [got["site_1", 10, k] for k in (1, 2, 3)] == [(5, "Genre", "B", "A"), (5, "Genre", "A", "C"), (5, "Genre", "A", "D")]
    assert [got["site_1", 11, k] for k in (1, 2, 3)] == [(9, "Language", "C", "A"), (9, "Genre", "B", "A"), (9, "Genre", "A", "D")]
    assert got["site_1", 12, 1] == (7, None, None, None) and got["site_2", 10, 1] == (1, None, None, None)


def test_from_exports_to_a_written_plan(spark, tmp_path):
    """Popcorn and drinks sell together in drama hours, and apart in the others."""
    lines, screenings = [], []
    for n in range(20):
        date = day(dt.date(2024, 5, 1) + dt.timedelta(days=n))
        screenings += [(date, 12, "English", "DRAMA", "M", 60, 10), (date, 18, "Hindi", "ACTION", "PG", 60, 10)]
        if n % 2:
            lines += [(date, "12", c, f"{c} ONE", "1", "5") for c in ("POPCORN", "DRINKS")]
        else:
            lines.append((date, "12", "SNACK - CHIPS", "CHIPS ONE", "1", "5"))
        lines.append((date, "18", ("POPCORN", "DRINKS")[n % 2], "ONE", "1", "5"))
    later = [("03.01.2025", "12", "POPCORN", "P", "1", "5"), ("04.01.2025", "12", "DRINKS", "D", "2", "5")]
    folder = write_folder(
        spark, tmp_path / "data",
        sales_file("train/site_001/Inventory Transaction Data 2024.xlsx", lines)
        + sales_file("holdout/site_001/Inventory Transaction Data Jan 2025.xlsx", later),
        session_file("train/site_001/Movie_sessions.xlsx", screenings)
        + session_file("holdout/site_001/Movie_sessions_Jan2025.xlsx", [(d, 12, "English", "Drama ", "M", 60, 4) for d, *_ in later]),
        session_file("plan/site_001/Movie_sessions_Apr2025.xlsx", [("02.04.2025", 14, "french", " drama", "E", 90, 30), ("02.04.2025", 18, "Hindi", "WAR", "E", 60, 8)]))
    drift = plans.segment_lift_drift(spark, folder).collect()
    assert {(r.antecedent, r.consequent) for r in drift} == {("POPCORN", "DRINKS"), ("DRINKS", "POPCORN")}
    drama = [r for r in drift if r.value == "DRAMA"]
    # 10 baskets of two units with both, 10 of one unit with neither: 20 * 30 / (20 * 20)
    assert [(r.train_lift, r.holdout_lift, r.holdout_baskets, r.holds) for r in drama] == [(1.5, 0.0, 2, False)] * 2
    plan = {(r.timestamp.hour, r["rank"]): r for r in plans.plan_promotions_job(spark, folder, str(tmp_path / "out")).collect()}
    assert set(plan) == {(14, 1), (15, 1), (18, 1)}
    assert (plan[14, 1].expected_admits, plan[14, 1].value, plan[14, 1].antecedent, plan[14, 1].lift) == (30, "DRAMA", "DRINKS", 1.5)
    assert (plan[18, 1].expected_admits, plan[18, 1].value) == (8, None)
    assert (tmp_path / "out" / "promotion_plan" / "site=site_001").is_dir()
