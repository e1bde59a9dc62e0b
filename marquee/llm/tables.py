"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import work_dir


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table (``documents``, ``pages``, ``labels``) of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps read it instead of computing it again, also after an executor is
    lost, and the planner knows its true size.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_group_keeper(rows: DataFrame, key: str | Sequence[str], row_id: str, keeper: str, size: str) -> DataFrame:
    """Add to every row the largest ``row_id`` of its group and the group's size.

    Groups are counted with partial aggregation, and only groups of two or more
    rows are joined back. Both sides of that join come from files, so adaptive
    execution can broadcast the small side or split a group that holds a large
    part of all rows. ``rows`` should be a written table, as it is read twice.
    """
    keys = [key] if isinstance(key, str) else list(key)
    groups = (rows.groupBy(*keys).agg(F.max(row_id).alias(keeper), F.count("*").alias(size))
              .filter(F.col(size) > 1))
    joined = rows.join(written(groups, "groups"), keys, "left")
    return (joined.withColumn(keeper, F.coalesce(keeper, row_id))
            .withColumn(size, F.coalesce(size, F.lit(1).cast("long"))))
