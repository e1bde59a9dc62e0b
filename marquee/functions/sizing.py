"""Bounded driver-side lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values a vocabulary may have and still be listed by the driver.
LISTED_VALUES = 200_000


def bounded_values(df: DataFrame, column: str, max_values: int = LISTED_VALUES) -> list:
    """Distinct values of a small vocabulary column (request ids, feature names).

    Fails instead of pulling an unbounded list to the driver.
    """
    rows = df.select(column).distinct().limit(max_values + 1).collect()
    if len(rows) > max_values:
        raise ValueError(f"{column} has more than {max_values} distinct values")
    return sorted(r[0] for r in rows if r[0] is not None)


def explode_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Repeat every row once per value of a small, fixed list (a grid without a join)."""
    return df.withColumn(column, F.explode(F.array(*[F.lit(v) for v in values])))
