"""What keeps large sales exports cheap: rows stay where they are read, and steps are kept as small tables."""

import pytest
from exports import ROWS, sales_file
from pyspark.sql import functions as F

from marquee.functions.text import collapse_spaces
from marquee.operators import cleaning, hourly, segments
from marquee.session import cut
from marquee.sources import workbooks as wb

FILE = "train/site_1/Inventory Transaction Data Mar 2024 v1.xlsx"


@pytest.fixture
def no_small_tables(spark):
    """The planner takes no table for small enough to be sent to all tasks by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("read", [wb.read_sales_ledger, wb.read_ledger_positional])
def test_rows_of_a_file_are_not_brought_into_one_task(spark, no_small_tables, read):
    lines = [("01.03.2024", "10", "POPCORN", "LARGE POPCORN", "1", "9.5")]
    ledger = spark.createDataFrame([(*row[:3], [cell or "x" for cell in row[3]]) for row in sales_file(FILE, lines)], ROWS)
    named = read(ledger, wb.discover_workbooks(ledger), ("train",))
    assert [(row.vista_item, row.price_text) for row in named.collect()] == [("LARGE POPCORN", "9.5")]
    assert "SortMergeJoin" not in named._jdf.queryExecution().sparkPlan().toString()


def test_written_steps_are_read_by_column(spark):
    step = cut(spark.range(10).select("id", F.lit("text").alias("other")))
    assert step.inputFiles()
    assert "ReadSchema: struct<id:bigint>" in step.select("id")._jdf.queryExecution().toString()
    assert step.agg(F.sum("id")).first()[0] == 45


def test_white_space_inside_text_becomes_one_space(spark):
    texts = ["plain", " two words ", "two  words", "two\twords", "a \n b\x0bc", "", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(collapse_spaces(F.col("text"))).collect()
    assert [row[0] for row in rows] == ["plain", "two words", "two words", "two words", "a b c", "", None]


LINES = [("01.03.2024", "10", " popcorn ", "LARGE POPCORN", "2", "19"), ("01.03.2024", "10", "POPCORN", "LARGE POPCORN", "1", None),
         ("01.03.2024", "10", "DRINKS", "Cola", "1", "4.5"), ("01.03.2024", "11", "POPCORN", "Cola", "1", "4.5"),
         ("01.03.2024 Result", "10", "POPCORN", "LARGE POPCORN", "9", "9"), ("31.02.2024", "10", "POPCORN", "LARGE POPCORN", "9", "9")]


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_sheets_are_searched_for_a_header_only_below_tops_without_one(spark):
    rows = sales_file(FILE, LINES[:1])
    ledger = spark.createDataFrame(rows, ROWS)
    named = wb.read_sales_ledger(ledger, wb.discover_workbooks(ledger))
    assert named.count() == 1 and wb.SALES_HEADER_MARKER not in plan_of(named)

    late = FILE.replace("site_1", "site_2")
    low = [(late, sheet, number + 2 * wb.TOP_ROWS, cells) for _, sheet, number, cells in rows + sales_file(FILE, LINES[:1] * 2)[3:]]
    none = [(FILE.replace("site_1", "site_3"), *row[1:]) for row in rows[:2]]
    ledger = spark.createDataFrame(rows + low + none, ROWS)
    named = wb.read_sales_ledger(ledger, wb.discover_workbooks(ledger))
    assert {row.source_file: row["count"] for row in named.groupBy("source_file").count().collect()} == {FILE: 1, late: 3}


def test_positions_of_wide_and_narrow_rows_are_found(spark):
    wide = [None] * wb.NARROW + ["far"]
    ledger = spark.createDataFrame([(FILE, wb.SALES_SHEET, 2, ["a", None, "b"]), (FILE, wb.SALES_SHEET, 3, wide), (FILE, wb.SALES_SHEET, 4, [])], ROWS)
    assert wb.positional_layout(ledger, wb.discover_workbooks(ledger)).first().positions == [0, 2, wb.NARROW]


def test_each_cell_of_a_sales_line_is_parsed_once(spark):
    ledger = spark.createDataFrame(sales_file(FILE, LINES), ROWS)
    lines = cleaning.sales_lines_unpriced(wb.read_sales_ledger(ledger, wb.discover_workbooks(ledger)))
    assert plan_of(lines).count("dd.MM.yyyy") == 1
    assert [(row.item_class, row.quantity) for row in lines.orderBy("row_no").collect()] == [
        ("POPCORN", 2), ("POPCORN", 1), ("DRINKS", 1), ("POPCORN", 1)]


def test_merged_lines_give_the_same_hourly_tables(spark):
    ledger = spark.createDataFrame(sales_file(FILE, LINES + LINES[:3]), ROWS)
    lines = cut(cleaning.clean_sales_lines(wb.read_sales_ledger(ledger, wb.discover_workbooks(ledger))))
    merged = hourly.merged_lines(lines)
    assert merged.count() == 3 < lines.count()
    for table in (hourly.basket_items, hourly.hourly_sales, segments.product_classes):
        assert sorted(table(merged).collect()) == sorted(table(lines).collect())
