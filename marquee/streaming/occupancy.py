"""Hourly occupancy and audience segments kept current as screening rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning, hourly
from marquee.session import cut, work_dir
from marquee.settings import FOLDERS
from marquee.sources import workbooks as wb
from marquee.sources.tables import stream_pattern
from marquee.streaming.common import current_table, run_to_completion, stage, staged_rows, sums_of_sites, write_changes
from marquee.streaming.ledger import sheet_stream


def _screenings(rows: DataFrame) -> DataFrame:
    books = wb.discover_workbooks(rows)
    return cleaning.clean_screenings(wb.read_screenings(rows, books, FOLDERS))


def occupancy_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Update occupancy and segments of every site-hour that the batch's files reach.

    A file is usable once its header row has arrived; its rows (earlier ones included)
    then count. Other files' screenings in the same hours are kept as sums per file.
    """
    stage(batch, batch_id, f"{out_dir}/staging")
    files = batch.select("source_file").distinct()
    mine = cut(hourly.expand_occupancy(_screenings(staged_rows(spark, f"{out_dir}/staging", files))))
    affected = cut(hourly.with_folder(mine).select("folder", "site", F.col("hour").alias("timestamp")).distinct())
    parts = sums_of_sites(hourly.occupancy_parts(mine, "source_file"), files, affected, f"{out_dir}/file_occupancy")
    write_changes(hourly.occupancy_total(parts), hourly.BASKET_KEY, affected, batch_id, f"{out_dir}/hourly_occupancy")

    segment_key = [*hourly.BASKET_KEY, "dimension", "value"]
    parts = sums_of_sites(hourly.basket_segments(mine, "source_file"), files, affected, f"{out_dir}/file_segments")
    segments = parts.groupBy(*segment_key).agg(F.sum("n").alias("n"))
    write_changes(segments, segment_key, segments.select(*segment_key), batch_id, f"{out_dir}/basket_segments")


def stream_screening_occupancy_job(spark: SparkSession, source_dir: str, out_dir: str, glob: str = "*.parquet",
                                   max_files: int | None = None) -> DataFrame:
    stream = sheet_stream(spark, source_dir, glob, max_files)
    run_to_completion(stream, lambda df, bid: occupancy_batch(spark, df, bid, out_dir), f"{out_dir}/checkpoint")
    table = current_table(spark, f"{out_dir}/hourly_occupancy", hourly.BASKET_KEY)
    if table is None:
        return spark.createDataFrame([], "folder string, site string, timestamp timestamp_ntz, total_admits bigint, "
                                         "screenings_in_show bigint, avg_duration_min double")
    return table.select(*hourly.BASKET_KEY, "total_admits", "screenings_in_show", "avg_duration_min")


def stream_screening_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_screening_occupancy_job(spark, stream_pattern(data_dir, "session_rows"), work_dir(spark, "stream_occupancy"), glob="*")
