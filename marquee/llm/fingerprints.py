"""SimHash fingerprints of whole texts, and a search for near ones.

The terms of a text are its two-word shingles. Each occurrence votes with the 256 bits
of its hash, so a term weighs as often as it occurs; a fingerprint has the bits that
most votes have set. The share of equal bits of two fingerprints follows the angle
between the texts' term counts.

White space and the case of A to Z do not count. A null text is an empty one; a text
without words has the fingerprint of zeros only. Rows with equal ``doc_id`` are ordered
by text. Other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import load, with_group_keeper, written
from marquee.llm.words import mix, shingle_lists, slices

BITS = 256
_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]

_ROW = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def fingerprint(terms: np.ndarray) -> bytes:
    """The majority of each bit over all hashes. Eight votes are counted in the bytes of one number."""
    if not len(terms):
        return bytes(BITS // 8)
    hashes = np.stack([terms ^ np.uint64(part) for part in range(BITS // 64)])
    hashes[1:] = mix(hashes[1:])
    lanes = (hashes[:, None, :] >> _SHIFTS) & _LANES
    sums = np.add.reduceat(lanes, np.arange(0, len(terms), 255), axis=2)
    votes = sums.view(np.uint8).reshape(BITS // 64, 8, -1, 8).sum(axis=2, dtype=np.int64)
    return np.packbits(2 * votes.reshape(-1) > len(terms)).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """The share of equal bits."""
    return 1 - (int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_count() / BITS


def _compare(ids: list[int], texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Compare each text with its edited form and with the one that follows it."""
    edited = [text[:len(text) - len(text) // 2] + after[:len(text) // 2] for text, after in zip(texts, following)]
    own, new, after = ([fingerprint(terms) for terms in shingle_lists(pa.array(column, pa.large_string()))]
                       for column in (texts, edited, following))
    columns = [ids, map(len, texts), [hashlib.sha256(text.encode()).hexdigest() for text in edited],
               [f.hex() for f in own], [f.hex() for f in new], map(likeness, own, new), map(likeness, own, after)]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                      names=[part.split()[0] for part in _ROW.split(", ")])


def _compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows for all documents of a sorted partition but the last, which waits for the next partition.

    That last row carries its own text and the partition's first text.
    """
    from pyspark import TaskContext

    number, first, ids, texts = TaskContext.get().partitionId(), None, [], []

    def with_edge(rows: pa.RecordBatch, text: str | None, head: str | None) -> pa.RecordBatch:
        for name, value, kind in (("part", number, pa.int32()), ("last_text", text, pa.string()), ("first_text", head, pa.string())):
            rows = rows.append_column(name, pa.array([value] * len(rows), kind))
        return rows

    for batch in batches:
        for part in slices(batch, "text"):
            ids += part.column("doc_id").to_pylist()
            texts += [text or "" for text in part.column("text").to_pylist()]
            first = texts[0] if first is None else first
            if len(ids) > 1:
                yield with_edge(_compare(ids[:-1], texts[:-1], texts[1:]), None, None)
                ids, texts = ids[-1:], texts[-1:]
    if ids:
        yield with_edge(_compare(ids, [""], [""]), texts[0], first)


def _compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield _compare(*(batch.column(name).to_pylist() for name in ("doc_id", "last_text", "next_text")))


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and a version edited with the document after it.

    The edited text has its last half of code points replaced by the first ones of the
    next document by ascending ``doc_id``; after the last comes the first. Each text moves
    once, to its place in that order; only one text per partition meets the next partition.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    compared = written(
        rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(_compare_in_order, f"{_ROW}, part int, last_text string, first_text string"), "fingerprints")
    edges = compared.filter("last_text is not null")
    parts = [row.part for row in edges.select("part").sort("part").collect()]
    order = documents.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    heads = edges.select(F.col("part").alias("next_part"), F.col("first_text").alias("next_text"))
    last = (edges.select("part", "doc_id", "last_text").join(order, "part").join(heads, "next_part")
            .select("doc_id", "last_text", "next_text").mapInArrow(_compare_edges, _ROW))
    return compared.filter("last_text is null").drop("part", "last_text", "first_text").union(last)


def near_fingerprints(fingerprints: DataFrame, radius: int, spare: int = 2) -> DataFrame:
    """All pairs of different fingerprints at most ``radius`` bits apart: ``a, b, distance``.

    ``fingerprints`` has hexadecimal strings in ``fingerprint``; equal ones count once.
    The bits are cut into ``radius + spare`` blocks. Two near fingerprints agree in
    ``spare`` blocks at least, so one table for each choice of that many blocks, keyed by
    their values, brings every such pair together.
    """
    blocks = radius + spare
    bits = F.concat(*[F.lpad(F.conv(F.substring("fingerprint", at, 8), 16, 2), 32, "0") for at in range(1, BITS // 4, 8)])
    borders = [round(k * BITS / blocks) for k in range(blocks + 1)]
    block = [F.substring("bits", low + 1, high - low) for low, high in zip(borders, borders[1:])]
    tables = F.array(*[F.concat(F.lit(f"{n}:"), *[block[k] for k in chosen])
                       for n, chosen in enumerate(combinations(range(blocks), spare))])
    keyed = written(fingerprints.select("fingerprint").distinct().withColumn("bits", bits)
                    .select("fingerprint", F.explode(tables).alias("key")), "blocks")
    shared = with_group_keeper(keyed, "key", "fingerprint", "largest", "members").filter("members > 1")
    left = shared.select("key", F.col("fingerprint").alias("a"))
    distance = sum(F.bit_count(F.conv(F.substring("a", at, 8), 16, 10).cast("long")
                               .bitwiseXOR(F.conv(F.substring("b", at, 8), 16, 10).cast("long")))
                   for at in range(1, BITS // 4, 8))
    return (left.join(keyed.withColumnRenamed("fingerprint", "b"), "key").filter("a < b")
            .select("a", "b", distance.alias("distance")).filter(F.col("distance") <= radius).distinct())


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they follow an edit of half the text."""
    return edited_fingerprints(load(spark, data_dir, "documents"))
