"""Exact deduplication by content-defined chunk recipes.

Every text becomes a recipe: the ordered identifiers of its chunks. Chunk borders
depend on the bytes around them only, so equal passages give equal chunks wherever
they stand. An identifier is the first 8 bytes of the chunk's SHA-256; before the
identifiers are relied on, all chunks of the corpus are checked to have one digest
for each. Texts are equal when their recipes are. No text is shuffled: it is read
once, by the task that writes its recipe.

Texts that differ only in the case of A to Z are equal, and a null text equals an
empty one. Of equal texts the one with the largest ``doc_id`` stays. Other columns
are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import load, with_group_keeper, written

MIN_CHUNK, MAX_CHUNK = 2 << 10, 64 << 10
# A border falls where the top bits of a hash of 8 bytes are zero: once in 4096 places.
BORDER_BITS = 12

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_RECIPE = "doc_id long, text_sha256 string, chunk_ids array<long>, chunk_digests array<binary>"


def chunks(text: bytes) -> list[bytes]:
    """Cut a text at borders that depend on its content; a short text is one chunk."""
    if len(text) <= MIN_CHUNK:
        return [text]
    windows = np.ndarray((len(text) - 7,), dtype="<u8", buffer=text, strides=(1,))
    hashes = windows * np.uint64(0x9E3779B97F4A7C15)
    borders = np.flatnonzero(hashes >> np.uint64(64 - BORDER_BITS) == 0) + 8
    out, start = [], 0
    for border in [*borders.tolist(), len(text)]:
        while border - start > MAX_CHUNK:
            out.append(text[start:start + MAX_CHUNK])
            start += MAX_CHUNK
        if border - start >= MIN_CHUNK or border == len(text) > start:
            out.append(text[start:border])
            start = border
    return out


def _write_recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole, ids, digests = [], [], []
        for text in batch.column("text"):
            raw = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(_LOWER)
            parts = chunks(raw)
            digest = hashlib.sha256(raw).digest()
            own = [digest] if len(parts) == 1 else [hashlib.sha256(part).digest() for part in parts]
            whole.append(digest.hex())
            digests.append(own)
            ids.append([int.from_bytes(part[:8], "big", signed=True) for part in own])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(whole, pa.string()), pa.array(ids, pa.list_(pa.int64())),
             pa.array(digests, pa.list_(pa.binary()))],
            names=["doc_id", "text_sha256", "chunk_ids", "chunk_digests"])


def chunk_recipes(documents: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, chunk_ids, chunk_digests`` of every document."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_write_recipes, _RECIPE)


def ambiguous_chunks(recipes: DataFrame) -> DataFrame:
    """Chunk identifiers that stand for more than one chunk."""
    pairs = recipes.select(F.explode(F.arrays_zip("chunk_ids", "chunk_digests")).alias("chunk"))
    digest = F.hex("chunk.chunk_digests")
    return (pairs.groupBy(F.col("chunk.chunk_ids").alias("chunk_id"))
            .agg(F.min(digest).alias("lowest"), F.max(digest).alias("highest"))
            .filter("lowest != highest"))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256, n_chunks``."""
    recipes = written(chunk_recipes(documents), "recipes")
    recipe = "chunk_ids" if ambiguous_chunks(recipes).isEmpty() else "chunk_digests"
    rows = recipes.select("doc_id", "text_sha256", F.size("chunk_ids").alias("n_chunks"), F.col(recipe).alias("recipe"))
    grouped = with_group_keeper(rows, "recipe", "doc_id", "keep_id", "group_size")
    return grouped.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                          "text_sha256", "n_chunks")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each text stays."""
    return exact_duplicates(load(spark, data_dir, "documents"))
