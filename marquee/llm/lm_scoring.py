"""Scoring documents by cross-entropy difference of two language models.

The target model counts the documents chosen as good examples, the background model all
documents. Both are word models of order two with the same smoothing and one vocabulary:
all words of the corpus, and unseen ones in a small corpus. Every word and every pair of neighbouring words has a count of its
own, kept by a 64-bit hash, so the models grow with the corpus. A document's score is the
mean over its words of how much less the target model is surprised than the background
model; higher is closer to the target.

Documents are written in blocks of a few megabytes, and the examples among them are marked
by one bit each, so texts are not moved to find them. A block sends its distinct words and
pairs, as the gaps between their ordered hashes, with its own counts to where all blocks'
counts of them are added up, and gets the sums back. No task holds a whole model, and a word that all documents have costs one entry
per block.

A document's own counts are taken out of both models before it is scored, so the examples
themselves get scores like those of unseen documents. White space and the case of A to Z do
not count. A text without words, or a null one, has score 0. Rows that repeat a ``doc_id``
count and are scored each; other columns are ignored, and an empty table gives an empty
result. Without any example all scores are those of a model that knows nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import load, written
from marquee.llm.words import hash_words, mix, slices

# Weight of the word's own frequency against the counts after the previous word, in words.
BACKOFF = 20.0
ADDED = 0.5
# A smaller corpus is taken to leave the rest of so many words unseen.
LEAST_VOCABULARY = 1 << 18
BLOCK_BYTES = 8 << 20
# Words, and likewise pairs, are dealt to so many shares by the first bits of their hash.
SHARE_BITS = 11
SHARES = 1 << SHARE_BITS

# Documents that one block holds at most: as many as Spark's bitmaps have bits.
BLOCK_DOCUMENTS = 1 << 15
# Places of a block's own rows among those of its shares.
_TEXTS, _MARKS = -2, -1

_BLOCKS = "block long, data binary, doc_ids array<long>"
_USES = "block long, share int, entries binary, uses binary"
_COUNTS = "block long, share int, data binary, entries long, uses long, target_uses long"
_SCORE = "doc_id long, n_words long, target_loss double, background_loss double, score double"


def _batch(schema: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), names=[field.split()[0] for field in schema.split(", ")])


def _write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as compressed blocks."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    short = (batch.slice(at, BLOCK_DOCUMENTS) for batch in batches for at in range(0, len(batch), BLOCK_DOCUMENTS))
    for part in (part for batch in short for part in slices(batch, "text", BLOCK_BYTES)):
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(part)
        yield _batch(_BLOCKS, pa.array([number], pa.int64()), pa.array([out.getvalue().to_pybytes()], pa.binary()),
                     pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())))
        number += 1


def _read_block(data: bytes) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's documents, the document of each word, the words, which of them follow another, and those pairs."""
    part = pa.ipc.open_stream(data).read_next_batch()
    words, bounds = hash_words(part.column("text"))
    after = np.ones(len(words), bool)
    after[bounds[:-1][np.diff(bounds) > 0]] = False
    ends = np.flatnonzero(after)
    return part, np.repeat(np.arange(len(part)), np.diff(bounds)), words, after, mix(words[ends - 1] * np.uint64(3) + words[ends])


def _is_target(marks: bytes | None, size: int) -> np.ndarray:
    """Which of a block's documents are examples, from its bitmap (none without one)."""
    if marks is None:
        return np.zeros(size, bool)
    return np.unpackbits(np.frombuffer(marks, np.uint8), count=size, bitorder="little").astype(bool)


def _gaps(entries: np.ndarray, begins: np.ndarray) -> list[bytes]:
    """Ordered hashes, a share from each of ``begins`` on, as differences in as few bytes each as the share's largest needs.

    The first byte tells how many. A share's first hash counts from where the share begins.
    """
    gaps = np.diff(entries, prepend=np.uint64(0))
    gaps[begins] = entries[begins] & np.uint64((1 << (64 - SHARE_BITS)) - 1)
    widths = [max(1, (int(most).bit_length() + 7) // 8) for most in np.maximum.reduceat(gaps, begins)]
    parts = gaps.astype("<u8").view(np.uint8).reshape(-1, 8)
    ends = [*begins[1:].tolist(), len(entries)]
    return [bytes([width]) + parts[a:b, :width].tobytes() for width, a, b in zip(widths, begins.tolist(), ends)]


def _from_gaps(data: bytes) -> np.ndarray:
    """The hashes of one share, counted from where the share begins."""
    parts = np.frombuffer(data, np.uint8, offset=1).reshape(-1, data[0])
    gaps = np.zeros((len(parts), 8), np.uint8)
    gaps[:, :data[0]] = parts
    return np.cumsum(gaps.view("<u8")[:, 0], dtype=np.uint64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words and pairs in order, with their background and target counts, by share."""
    for batch in batches:
        for block, data, marks in zip(batch.column("block").to_pylist(), batch.column("data"), batch.column("marks").to_pylist()):
            part, text_of, words, after, pairs = _read_block(data.as_py())
            chosen = _is_target(marks, len(part))[text_of]
            for first_share, found, wanted in ((0, words, chosen), (SHARES, pairs, chosen[after])):
                order = np.argsort(found)
                found = found[order]
                begins = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
                if not len(begins):
                    continue
                uses = np.stack([np.diff(np.append(begins, len(found))), np.add.reduceat(wanted[order].astype(np.int64), begins)], axis=1)
                entries = found[begins]
                shares = (entries >> np.uint64(64 - SHARE_BITS)).astype(np.int32)
                cuts = np.flatnonzero(np.diff(shares, prepend=-1))
                spans = zip(cuts.tolist(), [*cuts[1:].tolist(), len(shares)])
                yield _batch(_USES, pa.array(np.full(len(cuts), block)), pa.array(shares[cuts] + np.int32(first_share)),
                             pa.array(_gaps(entries, cuts), pa.binary()),
                             pa.array([_narrow(uses[a:b]) for a, b in spans], pa.binary()))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of a share the counts over all blocks, in the order of the block's entries.

    The share's number of entries and their uses stand in the row of its first block.
    """

    def summed(share: int, rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        blocks, entries, uses = zip(*rows)
        entries = [_from_gaps(own) for own in entries]
        distinct, place = np.unique(np.concatenate(entries), return_inverse=True)
        uses = np.concatenate([_widen(own) for own in uses])
        sums = np.stack([np.bincount(place, uses[:, k], len(distinct)) for k in (0, 1)], axis=1).astype(np.int64)
        counts, others = sums[place], [0] * (len(rows) - 1)
        cuts = np.cumsum([0, *map(len, entries)]).tolist()
        return _batch(_COUNTS, pa.array(blocks, pa.int64()), pa.array([share] * len(rows), pa.int32()),
                      pa.array([_narrow(counts[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                      *(pa.array([int(total), *others], pa.int64()) for total in (len(distinct), *sums.sum(axis=0))))

    current, rows = None, []
    for batch in batches:
        for block, share, entries, uses in zip(*(column.to_pylist() for column in batch.columns)):
            if share != current and rows:
                yield summed(current, rows)
                rows = []
            current = share
            rows.append((block, entries, uses))
    if rows:
        yield summed(current, rows)


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs; the first byte tells how many."""
    width = np.min_scalar_type(int(counts.max())).itemsize
    return bytes([width]) + counts.astype(f"<u{width}").tobytes()


def _widen(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).reshape(-1, 2).astype(float)


def _others(found: np.ndarray, text_of: np.ndarray, counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Background and target counts of each word or pair in the other documents."""
    distinct, place = np.unique(found, return_inverse=True)
    _, own, uses = np.unique(text_of * len(distinct) + place, return_inverse=True, return_counts=True)
    own = uses[own]
    return counts[place] - np.stack([own, own * chosen], axis=1)


def _scored(data: bytes, marks: bytes | None, word_counts: list[bytes], pair_counts: list[bytes], totals: np.ndarray, vocabulary: int) -> pa.RecordBatch:
    part, text_of, words, after, pairs = _read_block(data)
    lengths = np.bincount(text_of, minlength=len(part))
    losses = np.zeros((2, len(part)))
    if len(words):
        chosen = _is_target(marks, len(part))[text_of]
        single = _others(words, text_of, np.concatenate([_widen(c) for c in word_counts]), chosen)
        size = totals - np.stack([lengths[text_of], lengths[text_of] * chosen], axis=1)
        chance = (single + ADDED) / (size + ADDED * vocabulary)
        if len(pairs):
            double = _others(pairs, text_of[after], np.concatenate([_widen(c) for c in pair_counts]), chosen[after])
            chance[after] = (double + BACKOFF * chance[after]) / (single[np.flatnonzero(after) - 1] + BACKOFF)
        for k in (0, 1):
            losses[k] = np.bincount(text_of, -np.log(np.minimum(chance[:, k], 1.0)), len(part)) / np.maximum(lengths, 1)
    background, wanted = losses
    return _batch(_SCORE, part.column("doc_id"), pa.array(lengths.astype(np.int64)), pa.array(wanted), pa.array(background),
                  pa.array(background - wanted))


def _score(totals: np.ndarray, vocabulary: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Score blocks, each followed by its marks, if any, and the counts of its words and pairs in the order of shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, marks, counts = None, None, ([], [])
        for batch in batches:
            for share, data in zip(batch.column("share").to_pylist(), batch.column("data")):
                if share >= 0:
                    counts[share >= SHARES].append(data.as_py())
                elif share == _MARKS:
                    marks = data.as_py()
                else:
                    if block is not None:
                        yield _scored(block, marks, *counts, totals, vocabulary)
                    block, marks, counts = data.as_py(), None, ([], [])
        if block is not None:
            yield _scored(block, marks, *counts, totals, vocabulary)

    return run


def cross_entropy_difference(documents: DataFrame, examples: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` of every document.

    ``examples`` lists in ``doc_id`` the documents that the target model learns from.
    """
    chosen = written(examples.select(F.col("doc_id").cast("long").alias("doc_id")).filter("doc_id is not null").distinct(), "examples")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = written(rows.mapInArrow(_write_blocks, _BLOCKS), "blocks")
    marks = written(blocks.select("block", F.posexplode("doc_ids").alias("place", "doc_id")).join(chosen, "doc_id")
                    .groupBy("block").agg(F.bitmap_construct_agg(F.col("place").cast("long")).alias("marks")), "marks")
    counts = written(blocks.select("block", "data").join(marks, "block", "left").mapInArrow(_count, _USES)
                     .repartition("share").sortWithinPartitions("share").mapInArrow(_add_up, _COUNTS), "counts")
    vocabulary, *totals = (total or 0 for total in counts.filter(F.col("share") < SHARES).agg(
        F.sum("entries"), F.sum("uses"), F.sum("target_uses")).first())
    parts = (blocks.select("block", F.lit(_TEXTS).alias("share"), "data").union(marks.select("block", F.lit(_MARKS), "marks"))
             .union(counts.select("block", "share", "data")))
    return (parts.repartition("block").sortWithinPartitions("block", "share")
            .mapInArrow(_score(np.array(totals), max(vocabulary, LEAST_VOCABULARY)), _SCORE))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close each document is to those labelled as good quality."""
    examples = load(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(load(spark, data_dir, "documents"), examples)
