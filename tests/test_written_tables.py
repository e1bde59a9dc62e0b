"""Jobs leave the tables that they promise, also when they run again or find nothing."""

import tempfile

from pyspark.sql import functions as F

from marquee.operators import cleaning
from marquee.plans import jobs
from marquee.plans.workspace import Workspace
from marquee.sources import workbooks as wb

SALES = "train/site_001/{}.xlsx"


def _out():
    return tempfile.mkdtemp(prefix="run-")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_rerun_replaces_a_vanished_year(spark, small_dir):
    out = _out()
    jobs.prepare_basket_datasets_job(spark, small_dir, out)
    years = {r.year for r in spark.read.parquet(f"{out}/clean_sales").where("folder = 'train'").select("year").distinct().collect()}
    assert len(years) > 1
    ws = Workspace.shared(spark, small_dir)
    everything = ws.__dict__["clean_sales"]
    try:
        ws.__dict__["clean_sales"] = everything.where(F.year("timestamp") != min(years))
        jobs.prepare_basket_datasets_job(spark, small_dir, out)
    finally:
        ws.__dict__["clean_sales"] = everything
    left = spark.read.parquet(f"{out}/clean_sales").where("folder = 'train'").select("year").distinct().collect()
    assert {r.year for r in left} == years - {min(years)}


def test_rules_are_written_and_may_be_none(spark, small_dir):
    out = _out()
    exported = jobs.export_rules_job(spark, small_dir, out)
    ws = Workspace.shared(spark, small_dir)
    assert exported.where("scope = 'global'").count() == ws.rules.count() > 0
    assert exported.where("lift is null or antecedents is null").count() == 0
    rules = ws.rules
    try:
        ws.__dict__["rules"] = rules.limit(0)
        assert jobs.mine_context_rules_job(spark, small_dir, _out()).count() == 0
    finally:
        ws.__dict__["rules"] = rules


def test_schedule_quarantine_and_product_share(spark, small_dir):
    out = _out()
    schedule = jobs.clean_forecast_schedule_job(spark, small_dir, out)
    assert _rows(spark.read.parquet(f"{out}/quarantine/schedule")) == _rows(schedule.where("status != 'ok'"))
    share = jobs.product_share_job(spark, small_dir, out)
    assert _rows(spark.read.parquet(f"{out}/product_share")) == _rows(share)
    totals = share.where("percentage is not null").groupBy("item_class").agg(F.sum("percentage").alias("all")).collect()
    assert totals and all(abs(r["all"] - 100) < 1e-6 for r in totals)


def test_files_without_eight_columns_are_reported(spark):
    cells = {"good": ["d", "h", "y", "c", None, "k", "i", "q", "p"], "short": ["d", "h", "y"], "empty": [None] * 9}
    rows = [(SALES.format(name), wb.SALES_SHEET, 2 + k, row) for name, row in cells.items() for k in range(2)]
    ledger = spark.createDataFrame(rows, "source_file string, sheet string, row_no bigint, cells array<string>")
    listed = ledger.select("source_file", F.lit("sales").alias("kind"), F.lit("train").alias("folder")).distinct()
    got = {r.source_file: (r.positions, r.status) for r in wb.positional_layout(ledger, listed).collect()}
    assert got == {SALES.format("good"): ([0, 1, 2, 3, 5, 6, 7, 8], "ok"), SALES.format("short"): ([0, 1, 2], "bad_columns"),
                   SALES.format("empty"): ([], "bad_columns")}
    assert {r.source_file for r in wb.read_ledger_positional(ledger, listed).collect()} == {SALES.format("good")}


def test_prices_of_lines_without_a_product_name(spark):
    lines = spark.createDataFrame(
        [("f", 1, "DRINKS", None, 1, 4.0), ("f", 2, "DRINKS", None, 2, None), ("f", 3, "DRINKS", "TEA", 1, 8.0)],
        "source_file string, row_no bigint, item_class string, product_name string, quantity bigint, unit double")
    got = {r.row_no: (r.unit_price, r.price_aud, r.price_source) for r in cleaning.impute_prices(lines).collect()}
    assert got == {1: (4.0, 4.0, "given"), 2: (6.0, 12.0, "class_median"), 3: (8.0, 8.0, "given")}
