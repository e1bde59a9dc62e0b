"""Dense-vector expressions on ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; 0 when either vector is missing or zero. Not clamped."""
    den = norm(a) * norm(b)
    return F.coalesce(F.when(den > 0, dot(a, b) / den), F.lit(0.0))


def mean_vector(df: DataFrame, keys: list[str], vec: str, out: str = "vector") -> DataFrame:
    """Entry-wise mean of the vectors in each group (any vector length)."""
    exploded = df.select(*keys, F.posexplode(vec).alias("_pos", "_v"))
    per_pos = exploded.groupBy(*keys, "_pos").agg(F.avg("_v").alias("_m"))
    return (per_pos.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct("_pos", "_m"))).alias("_pairs"))
            .select(*keys, F.transform("_pairs", lambda p: p["_m"]).alias(out)))
