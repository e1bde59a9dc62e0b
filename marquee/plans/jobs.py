"""Whole jobs that write their tables: ingest, basket preparation, rule mining,
rule export, forecast-frame preparation, schedule quarantine, product shares and stock plans. Each has a ``*_job`` form taking an
output folder, and a (spark, data_dir) form that writes to a fresh folder under
the session's checkpoint root and returns the written rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators import cleaning, forecast, hourly
from marquee.plans import analysis, baskets, forecasting, learning
from marquee.plans.workspace import Workspace
from marquee.session import cut, work_dir
from marquee.settings import FOLDERS
from marquee.sources import sinks
from marquee.sources import workbooks as wb
from marquee.sources.sinks import replaced, stored

SALES_COLUMNS = ["source_file", "row_no", "folder", "site", "timestamp", "year", "item_class", "product_name",
                 "quantity", "price_aud"]
SCREENING_COLUMNS = ["source_file", "row_no", "folder", "site", "timestamp", "year", "language", "genre", "rating",
                     "admits", "duration_min", "duration_category", "slot"]


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.shared(spark, data_dir)


def _ingest(rows: DataFrame, files: DataFrame, clean, out_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Clean new and changed files into the table ``out_dir/name``; ``out_dir/files_read`` tells which are done."""
    spark, path, manifest = rows.sparkSession, f"{out_dir}/{name}", f"{out_dir}/files_read/{name}"
    prints = sinks.file_fingerprints(rows.join(files, "source_file", "left_semi"))
    todo = cut(sinks.pending_files(prints, sinks.read_if_exists(spark, manifest)))
    cleaned = (clean(rows.join(todo.select("source_file"), "source_file", "left_semi"))
               .withColumn("folder", cleaning.folder_of(F.col("source_file"))).withColumn("year", F.year("timestamp")).select(*columns))
    if not todo.isEmpty():
        sinks.replace_files(cleaned, todo, path, ["folder", "year"])
        sinks.commit_files(todo, uuid.uuid4().hex, manifest)
    return stored(cleaned, path) if sinks.read_if_exists(spark, path) is not None else cleaned


def ingest_sales_ledger_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Discover, read and clean sales exports of train and holdout; write clean sales by folder and year.

    Files already read with the same content are skipped, and a changed file's lines
    take the place of its old ones; listed files without a header row are reported in ``out_dir/reports/no_header``.
    """
    ws = _ws(spark, data_dir)
    sinks.write_report(wb.sales_header_report(ws.ledger_rows, ws.workbooks, FOLDERS)
                       .where(F.col("status") != "ok"), f"{out_dir}/reports/no_header", "sales files without header")
    files = wb.listed_files(ws.workbooks, "sales", FOLDERS)

    def clean(rows):
        return cleaning.clean_sales_lines(wb.read_sales_ledger(rows, ws.workbooks, FOLDERS))

    return _ingest(ws.ledger_rows, files, clean, out_dir, "clean_sales", SALES_COLUMNS)


def ingest_sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_sales_ledger_job(spark, data_dir, work_dir(spark, "ingest_sales"))


def ingest_screenings_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Discover and clean screening exports of train and holdout; write clean screenings by folder and year."""
    ws = _ws(spark, data_dir)
    files = wb.listed_files(ws.workbooks, "sessions", FOLDERS)

    def clean(rows):
        return cleaning.clean_screenings(wb.read_screenings(rows, ws.workbooks, FOLDERS))

    return _ingest(ws.session_rows, files, clean, out_dir, "clean_screenings", SCREENING_COLUMNS)


def ingest_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_screenings_job(spark, data_dir, work_dir(spark, "ingest_screenings"))


class DuplicateHours(ValueError):
    """A site-hour occurs twice where the merge needs it once."""


def prepare_basket_datasets_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Raw exports to the written basket dataset and its long item and segment tables, per folder.

    A folder's outputs are replaced whole, years that no longer occur included; a
    folder whose hourly sales or occupancy repeat a site-hour fails before
    anything of it is written.
    """
    ws = _ws(spark, data_dir)
    sales = ws.clean_sales.withColumn("folder", cleaning.folder_of(F.col("source_file"))) \
        .withColumn("year", F.year("timestamp"))
    shows = ws.screenings.withColumn("folder", cleaning.folder_of(F.col("source_file"))) \
        .withColumn("year", F.year("timestamp"))
    for folder in FOLDERS:
        hs = ws.hourly_sales.where(F.col("folder") == folder)
        occ = ws.occupancy.where(F.col("folder") == folder)
        for name, table in (("hourly sales", hs), ("hourly occupancy", occ)):
            if hourly.duplicate_keys(table, hourly.BASKET_KEY).limit(1).count():
                raise DuplicateHours(f"{name} of {folder} has a site-hour twice")
        tables = {
            "clean_sales": sales.where(F.col("folder") == folder),
            "clean_screenings": shows.where(F.col("folder") == folder),
            "basket_dataset": ws.baskets_of(folder),
            "basket_items": ws.items_of(folder),
            "basket_segments": ws.segments_of(folder),
        }
        for name, table in tables.items():
            parts = ["year"] if name.startswith("clean") else []
            (table.drop("folder").write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(*parts).parquet(f"{out_dir}/{name}/folder={folder}"))
    return spark.read.parquet(f"{out_dir}/basket_dataset").select(
        "folder", "site", "timestamp", "total_admits", "total_price_aud", "avg_duration_min", "n_classes")


def prepare_basket_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_basket_datasets_job(spark, data_dir, work_dir(spark, "baskets"))


def mine_context_rules_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Mine global and per-segment rules for every requested context and write them with each context's status."""
    ws = _ws(spark, data_dir)
    ws.rules.write.mode("overwrite").partitionBy("context_id").parquet(f"{out_dir}/rules")
    (ws.segment_rules.withColumn("segment", F.concat_ws(" · ", "dimension", "value"))
     .write.mode("overwrite").partitionBy("context_id", "segment").parquet(f"{out_dir}/segment_rules"))
    ws.status_of("train").select("context_id", "status", "baskets").write.mode("overwrite") \
        .parquet(f"{out_dir}/status")
    return stored(ws.rules, f"{out_dir}/rules").select(
        "context_id", "antecedents", "consequents", "support", "confidence", "lift", "leverage", "conviction")


def mine_context_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return mine_context_rules_job(spark, data_dir, work_dir(spark, "rules"))


def export_rules_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Readable rules (item sets as text) written as CSV, one file per context and scope, strongest lift first."""
    rules = analysis.export_rules(spark, data_dir)
    path = f"{out_dir}/rules_export"
    (rules.repartition("context_id", "scope").sortWithinPartitions("context_id", "scope", F.desc("lift"))
     .write.mode("overwrite").option("header", True).partitionBy("context_id", "scope").csv(path))
    columns = [field for field in rules.schema if field.name not in ("context_id", "scope")]
    keys = [field for field in rules.schema if field.name in ("context_id", "scope")]
    return spark.read.schema(StructType(columns + keys)).option("header", True).csv(path).select(*rules.columns)


def export_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_rules_job(spark, data_dir, work_dir(spark, "rules_export"))


def clean_forecast_schedule_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean the training schedule and the plan; write them, and rejected rows to a quarantine table."""
    schedule = replaced(baskets.clean_forecast_schedule(spark, data_dir), f"{out_dir}/schedule")
    sinks.write_report(schedule.where(F.col("status") != "ok"), f"{out_dir}/quarantine/schedule",
                       "rejected schedule rows")
    return schedule


def clean_forecast_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_forecast_schedule_job(spark, data_dir, work_dir(spark, "forecast_schedule"))


def product_share_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each product's share of its class's units."""
    return replaced(forecasting.product_share(spark, data_dir), f"{out_dir}/product_share")


def product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_share_job(spark, data_dir, work_dir(spark, "product_share"))


def stock_plan_from_forecast_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the stock plan of the learned forecasts, one folder per site and class."""
    return replaced(learning.stock_plan_from_forecast(spark, data_dir), f"{out_dir}/stock_plan", "site", "item_class")


def stock_plan_from_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_plan_from_forecast_job(spark, data_dir, work_dir(spark, "stock_plan"))


def prepare_forecast_frames_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Sales and schedule exports to the written forecast frames, targets, daily totals and quarantines."""
    ws = _ws(spark, data_dir)
    ws.revenue_frame.write.mode("overwrite").parquet(f"{out_dir}/revenue_frame")
    ws.demand_frame.write.mode("overwrite").parquet(f"{out_dir}/demand_frame")
    ws.class_demand.write.mode("overwrite").parquet(f"{out_dir}/class_demand")
    forecast.daily_reported_revenue(ws.positional(("train",))).write.mode("overwrite") \
        .parquet(f"{out_dir}/daily_reported_revenue")
    sinks.write_report(baskets.ledger_layout_report(spark, data_dir).where(F.col("status") != "ok"),
                       f"{out_dir}/reports/ledger_layout", "sales files without eight data columns")
    sinks.write_report(ws.train_schedule.where(F.col("status") != "ok"), f"{out_dir}/quarantine/schedule",
                       "rejected schedule rows")
    unparsed = (ws.forecast_ledger.where(F.col("sale_date").isNull() | F.col("hour").isNull())
                .withColumn("status", F.when(F.col("sale_date").isNull(), F.lit("bad_date"))
                            .otherwise(F.lit("bad_hour"))))
    sinks.write_report(unparsed, f"{out_dir}/quarantine/ledger", "ledger rows with unparsed date or hour")
    return spark.read.parquet(f"{out_dir}/revenue_frame")


def prepare_forecast_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_forecast_frames_job(spark, data_dir, work_dir(spark, "forecast_frames"))
