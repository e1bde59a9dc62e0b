"""Putting segment rules to use: whether they hold up later, and what to promote to a planned audience."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.mining import pair_lifts

SEGMENT = ["dimension", "value"]
RULE = [*SEGMENT, "antecedent", "consequent", "lift", "confidence"]
PROMOTED_PAIRS = 3


def lift_drift(rules: DataFrame, later_baskets: DataFrame, later_segments: DataFrame, min_lift: float) -> DataFrame:
    """The lift of each segment rule beside its lift in later baskets of the same segment.

    ``later_baskets`` are weighted baskets, ``later_segments`` tell which segments each hour has.
    """
    in_segment = later_baskets.join(later_segments.where(F.col("n") > 0).select("site", "timestamp", *SEGMENT), ["site", "timestamp"])
    known = rules.select(*SEGMENT, "antecedent", "consequent", F.col("lift").alias("train_lift"))
    return pair_lifts(in_segment, known, SEGMENT).select(
        *SEGMENT, "antecedent", "consequent", "train_lift", F.col("lift").alias("holdout_lift"),
        (F.col("lift") - F.col("train_lift")).alias("drift"), F.col("baskets").alias("holdout_baskets"),
        (F.col("lift") >= min_lift).alias("holds"))


def _strength() -> Column:
    """Sorts the strongest rule first; lifts and confidences equal to nine decimals tie."""
    return F.struct(-F.round("lift", 9), -F.round("confidence", 9), *SEGMENT, "antecedent", "consequent")


def _best_pairs(rules: DataFrame, by: list[str], keep: int) -> DataFrame:
    """The strongest rule of each unordered pair of classes, and of those the first ``keep`` by ``by``."""
    pair = [F.least("antecedent", "consequent").alias("_a"), F.greatest("antecedent", "consequent").alias("_b")]
    best = (rules.groupBy(*by, *pair).agg(F.min_by(F.struct(*RULE), _strength()).alias("rule"))
            .select(*by, *[F.col(f"rule.{c}").alias(c) for c in RULE if c not in by]))
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(_strength())))
            .where(F.col("rank") <= keep))


def promotion_plan(occupancy: DataFrame, segments: DataFrame, rules: DataFrame, keep: int = PROMOTED_PAIRS) -> DataFrame:
    """For every hour with a film in show, the ``keep`` pairs of classes that sell best together for its audience.

    A pair among an hour's best is also among the best of the segment that brings it, so
    each segment takes part with ``keep`` rules only, however many it has.
    """
    hour = ["site", "timestamp"]
    index = _best_pairs(rules, SEGMENT, keep).drop("rank")
    chosen = _best_pairs(segments.where(F.col("n") > 0).select(*hour, *SEGMENT).join(index, SEGMENT), hour, keep)
    return (occupancy.where(F.col("screenings_in_show") > 0).select(*hour, F.col("total_admits").alias("expected_admits"))
            .join(chosen, hour, "left")
            .select(*hour, F.coalesce("rank", F.lit(1)).alias("rank"), "expected_admits", *RULE))
