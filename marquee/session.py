"""Spark session setup and lineage cutting.

Jobs run on whatever session the caller provides. ``build_session`` gives a
local session with the settings the library assumes: UTC session time, ANSI
mode, adaptive query execution with skew-join splitting, and no web UI.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marquee") -> SparkSession:
    """Create (or reuse) a session configured for the library."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Small inputs split across all cores; large ones are still cut at maxPartitionBytes.
        .config("spark.sql.files.openCostInBytes", str(1 << 20))
        .config("spark.sql.files.maxPartitionBytes", str(128 << 20))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses the session's checkpoint directory (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh folder of its own; a cluster
    session without a shared checkpoint folder is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's written tables."""
    root = checkpoint_root(spark)
    return f"{root}/marquee/{purpose}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, purpose: str) -> str:
    """A folder that later sessions find again (model and context stores).

    Spark gives every session a checkpoint folder of its own inside the configured one;
    stores lie beside those.
    """
    return f"{checkpoint_root(spark).rsplit('/', 1)[0]}/marquee-stores/{purpose}"


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the written table.

    Long chains (cleaning, then hourly tables, then per-context mining) are cut at
    stage boundaries so that later stages neither re-plan nor recompute the whole
    chain, and a lost executor re-reads the written rows instead of the raw input.
    Parquet keeps them small, later steps read only the columns they use, and the
    planner knows the true size of what it joins.
    """
    path = work_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_exists(spark: SparkSession, uri: str, fmt: str = "parquet") -> DataFrame | None:
    """Read a stored table, or ``None`` when nothing has been written there yet."""
    try:
        return spark.read.format(fmt).load(uri)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
