"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Document rates are those of greatest
entropy, counted per word, whose words add up to the targets: every rate is
``exp(tilt)`` of its source. Newton's method finds the tilts in the convex dual
``source_size * exp(tilt) - target * tilt``. Counting entropy per word keeps the mix of
short and long documents inside a source as it was.

Rates become whole copies: every document of a source is taken ``floor(rate)`` times,
and some once more: in the order of a hash of ``doc_id``, those that fit into what is
still missing. Nothing is drawn at random, so reruns agree. A source misses its target by less than the smallest document
that was left out.

A null text has size 0. Rows that repeat a ``doc_id`` are taken alike. Documents without
a source form one source that comes last. An empty table gives an empty result, and
columns other than ``doc_id``, ``text`` and ``source`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import load, written
from marquee.llm.words import WORD_PATTERN

# Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST_COPIES = 2
NEWTON_STEPS = 80
# Places in which a source's documents queue for one more copy.
PLACES = 1 << 14
TURNS = 5


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the number of words of each document."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, share: float = MIX_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target``: ``share`` of all words dealt to the sources by weight.

    A target stops at ``most`` times its source's size, and the excess goes to the others
    by weight. In the order of that stop per unit of weight, the common level is the first
    one that stays under the next stop.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_stop = Window.orderBy("stop", F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(SOURCE_WEIGHTS)))
              .withColumn("stop", most * F.col("source_size") / F.col("weight")))
    everything = Window.partitionBy()
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    wanted = share * F.sum("source_size").over(everything)
    level = (wanted - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))) / F.sum("weight").over(from_here)
    return (totals.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("stop"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least(most * F.col("source_size").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def source_rates(targets: DataFrame) -> DataFrame:
    """Solve the dual for each source and add its ``rate``; a source without words has rate 0."""
    ratio = F.col("target") / F.nullif("source_size", F.lit(0))
    tilt = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0),
                       lambda tilt, _: tilt - 1 + ratio * F.exp(-tilt))
    return targets.withColumn("rate", F.coalesce(F.exp(tilt), F.lit(0.0)))


def _queue(sizes: DataFrame) -> DataFrame:
    """Sizes with a join key that also stands for a missing source, and a place in the queue."""
    return sizes.select("doc_id", "size", _source_key(), F.pmod(F.xxhash64("doc_id"), F.lit(PLACES)).alias("place"))


def _source_key() -> F.Column:
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def document_copies(sizes: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` for each row of ``sizes``, which is read several times.

    A turn takes documents in the order of their places while they fit into what is
    missing; the next turn leaves out those that have become too large for the rest.
    """
    queue = _queue(sizes)
    whole = F.floor(F.col("rate") + 1e-9)
    state = written(
        source_rates(source_targets(sizes)).select(
            _source_key(), "source_size", "target", whole.alias("whole"),
            F.greatest(F.col("target") - whole * F.col("source_size"), F.lit(0.0)).alias("missing"),
            F.expr("cast(array() as array<struct<largest: double, last_place: long>>)").alias("turns")), "rates")
    taken = F.exists("turns", lambda turn: (F.col("size") <= turn["largest"]) & (F.col("place") <= turn["last_place"]))
    so_far = Window.partitionBy("source_key").orderBy("place")
    for _ in range(TURNS):
        fitting = (queue.join(state, "source_key").filter((F.col("size") <= F.col("missing")) & ~taken)
                   .groupBy("source_key", "place").agg(F.sum("size").alias("size"), F.first("missing").alias("missing")))
        served = (fitting.withColumn("served", F.sum("size").over(so_far)).filter("served <= missing")
                  .groupBy("source_key").agg(F.max("place").alias("last_place"), F.max("served").alias("served")))
        turn = F.struct(F.col("missing").alias("largest"), F.coalesce("last_place", F.lit(-1).cast("long")).alias("last_place"))
        state = written(
            state.join(served, "source_key", "left").withColumn("turns", F.array_append("turns", turn))
            .withColumn("missing", F.col("missing") - F.coalesce("served", F.lit(0))).drop("last_place", "served"), "turns")
    return queue.join(state, "source_key").select(
        "doc_id", "size", "source_size", "target",
        (F.col("whole") + (taken & (F.col("whole") < MOST_COPIES)).cast("long")).alias("copies"))


def mixed_sources(documents: DataFrame) -> DataFrame:
    """The mix as a row per document: ``doc_id, size, source_size, target, taken, copies``."""
    copies = document_copies(written(document_sizes(documents), "sizes"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a training mix takes each document."""
    return mixed_sources(load(spark, data_dir, "documents"))
