"""Whole jobs: restartable ingest without duplicates, and streams equal to the batch tables
whatever the batching and across a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from marquee.plans import baskets, jobs
from marquee.streaming import occupancy


def _split(spark, src_dir, table, parts, out_dir):
    """Write a table as several files, rows split by a hash so files arrive in mixed order."""
    rows = spark.read.parquet(f"{src_dir}/{table}.parquet")
    bucket = F.pmod(F.xxhash64("source_file", "row_no"), F.lit(parts))
    for i in range(parts):
        rows.where(bucket == i).coalesce(1).write.parquet(f"{out_dir}/part{i}")
    return [f"{out_dir}/part{i}" for i in range(parts)]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_ingest_rerun_keeps_each_line_once(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-")
    first = jobs.ingest_sales_ledger_job(spark, small_dir, out)
    again = jobs.ingest_sales_ledger_job(spark, small_dir, out)
    assert again.count() == first.count()
    assert again.groupBy("source_file", "row_no").count().where("count > 1").count() == 0
    expected = baskets.clean_sales_lines(spark, small_dir)
    assert _rows(again, ["source_file", "row_no", "price_aud"]) == _rows(expected, ["source_file", "row_no",
                                                                                    "price_aud"])


def test_occupancy_stream_equals_batch_across_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-")
    parts = _split(spark, small_dir, "session_rows", 3, f"{work}/split")
    landing = f"{work}/landing"
    os.makedirs(landing)
    out = f"{work}/out"
    for p in parts[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + f))
    occupancy.stream_screening_occupancy_job(spark, landing, out, max_files=1)
    for f in os.listdir(parts[2]):
        if f.endswith(".parquet"):
            os.link(os.path.join(parts[2], f), os.path.join(landing, "part2" + f))
    streamed = occupancy.stream_screening_occupancy_job(spark, landing, out, max_files=1)
    batch = baskets.hourly_occupancy(spark, small_dir)
    cols = ["folder", "site", "timestamp", "total_admits", "screenings_in_show", "avg_duration_min"]
    assert _rows(streamed, cols) == _rows(batch, cols)
