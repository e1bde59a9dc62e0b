"""Choosing documents by importance resampling towards a target collection.

Every run of up to ``longest`` consecutive words is a feature and falls into one of
``BUCKETS`` buckets by its CRC-32. A bucket's gain tells how much more frequent it is in
the target than in the corpus, and a document weighs the sum of its features' gains.
Weights with a fixed, seeded noise per document (Gumbel noise) are scores whose highest
are a sample without replacement in proportion to the exponential of the weights.

Few words make up most of a text. Those, and the most frequent pairs and longer runs, are
found first and sent to all tasks with their checksums; every other feature's checksum is
computed where it occurs. Both kinds count in exact bucket totals over all texts, so the
list of frequent features changes the speed only, never a result.

Words are runs of digits, ASCII letters and characters beyond ASCII; A to Z count as a to
z. A null text has no words, and its document has weight 0. Documents with fewer than
``LEAST_WORDS`` words are scored but never drawn. Ties go to the smaller ``doc_id``, and a
missing one comes last and counts as an empty one in the noise. Rows that repeat a
``doc_id`` are scored and drawn each. Other columns are ignored. An empty table gives an
empty result; without any target text all features but the corpus's own rare ones lose.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import load, written

BUCKETS = 10_000
GAIN_UNIT = 1000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
# A feature is frequent when it makes up more than this part of all features; there are fewer than its inverse.
FREQUENT = 1 / 8192

_WORD_BYTES = bytes(byte if chr(byte).isalnum() or byte > 127 else 32 for byte in range(256)).lower()
_WEIGHT = "doc_id long, n_words long, n_features long, weight long"

Batches = Iterator[pa.RecordBatch]


class Checksums(dict):
    """CRC-32 by feature: frequent features are looked up, all others computed."""

    def __missing__(self, feature: bytes) -> int:
        return crc32(feature)


def features(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    """The number of words, and all runs of 1 to ``longest`` words with repeats, each joined by a space."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    runs = words
    for length in range(2, longest + 1):
        runs = runs + list(map(b" ".join, zip(*(words[first:] for first in range(length)))))
    return len(words), runs


def _frequent(longest: int) -> Callable[[Batches], Batches]:
    """Features that may be frequent in a partition, with counts that are too low by a known bound at most.

    When the table of counts is full, the rarest half goes, and the count of its most
    frequent member is taken off the others.
    """
    room = round(4 / FREQUENT)

    def run(batches: Batches) -> Batches:
        counts, total, lost = Counter(), 0, 0
        for batch in batches:
            for text in batch.column("text"):
                found = features(text.as_py(), longest)[1]
                counts.update(found)
                total += len(found)
                if len(counts) > room:
                    off = sorted(counts.values())[len(counts) - room // 2]
                    counts = Counter({feature: count - off for feature, count in counts.items() if count > off})
                    lost += off
        kept = [(feature, count) for feature, count in counts.items() if count + lost > total * FREQUENT]
        yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in kept], pa.binary()), pa.array([c for _, c in kept], pa.int64())],
                                         names=["feature", "uses"])

    return run


def frequent_checksums(texts: DataFrame, longest: int = 1) -> Checksums:
    """The checksums of the most frequent features, found in all texts."""
    found = (texts.select("text").mapInArrow(_frequent(longest), "feature binary, uses long")
             .groupBy("feature").agg(F.sum("uses").alias("uses")).orderBy(F.desc("uses"), "feature").limit(round(1 / FREQUENT)))
    return Checksums({bytes(row.feature): crc32(row.feature) for row in found.collect()})


def _bucketed(checksums: Checksums, runs: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(checksums.__getitem__, runs), np.uint32, len(runs)) % np.uint32(buckets)


def bucket_totals(texts: DataFrame, checksums: Checksums, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Batches) -> Batches:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                totals += np.bincount(_bucketed(checksums, features(text.as_py(), longest)[1], buckets), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "uses"])

    totals = np.zeros(buckets, np.int64)
    rows = texts.select("text").mapInArrow(count, "bucket long, uses long").groupBy("bucket").agg(F.sum("uses").alias("uses"))
    for row in rows.collect():  # one row a bucket at most
        totals[row.bucket] = row.uses
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent a bucket is in the target, rounded down.

    One feature is added to each bucket on both sides.
    """
    buckets = len(corpus)
    all_corpus, all_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(GAIN_UNIT * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray, checksums: Checksums, longest: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""

    def weigh(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words, runs = features(text.as_py(), longest)
                rows.append((n_words, len(runs), int(gains[_bucketed(checksums, runs, len(gains))].sum())))
            counted = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(column) for column in counted.T)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return documents.mapInArrow(weigh, _WEIGHT)


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths from the hash of seed and ``doc_id``."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-GAIN_UNIT * F.log(-F.log(chance)))


def with_ranks(scored: DataFrame, least_words: int, percent: int) -> DataFrame:
    """Number the drawn documents 1, 2, 3... in the order of their scores in ``rank``.

    The rows are sorted in ranges, and a range's ranks begin after the rows of those
    before it. Documents that are too short come last and get no rank.
    """
    order = [F.col("short"), F.desc("score"), F.asc_nulls_last("doc_id")]
    rows = written(scored.withColumn("short", F.col("n_words") < least_words).repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()), "scores")
    part, earlier = F.shiftright("place", 33), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row a range.
    ranges = (rows.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if(~F.col("short")).alias("long_enough"))
              .select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
                      F.floor(F.sum("long_enough").over(Window.partitionBy()) * percent / 100).alias("drawn")))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (rows.withColumn("part", part).join(ranges, "part").withColumn("rank", F.when(rank <= F.col("drawn"), rank))
            .drop("part", "place", "short", "before", "drawn"))


def importance_sample(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS,
                      least_words: int = LEAST_WORDS, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every document; ``rank`` is null unless it is drawn.

    ``target`` has the texts to come near to in ``text``.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    checksums = frequent_checksums(texts, longest)
    gains = bucket_gains(bucket_totals(texts, checksums, longest, buckets),
                         bucket_totals(target.select(F.col("text").cast("string").alias("text")), checksums, longest, buckets))
    scored = document_weights(texts, gains, checksums, longest).withColumn("score", F.col("weight") + _noise(seed))
    return with_ranks(scored, least_words, percent)


def importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the tenth of all documents that comes nearest to the benchmark's texts."""
    drawn = importance_sample(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
