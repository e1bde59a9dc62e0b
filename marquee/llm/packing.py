"""Packing tokenised documents into training sequences: vector bin packing.

A document becomes token ids and a closing id. Whole sequences are cut off first;
the rest, shorter than a sequence, is packed with others. A sequence has several
limits at once: tokens, segments and tokens that bear loss. The dot-product
heuristic fills it: of the items that still fit, the one whose demands point most
in the direction of the room left comes next.

Items are dealt to tasks by a hash of their document, so every task packs a like
mix of lengths by itself and leaves only its last sequences partly filled.

A null text is an empty one and gives the closing id alone. Repeated rows are
packed each. Other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import load, written

SEQUENCE_TOKENS = 2048
SEQUENCE_SEGMENTS = 256
# Items packed together by one task at most; a task with more packs them in turn.
ITEMS_AT_ONCE = 200_000

VOCABULARY_FILE = "word_bpe_49k.json"
CLOSING_ID = 1

# Texts that are left to the library as a whole: letters that do not change case or compose one
# by one, white space that only Python takes for it, and the mark of a special token.
SPECIAL = re.compile(r"[^\x00-\x1b\x20-\u024f]|<\|")


def _pieces() -> re.Pattern:
    """The vocabulary's own rule for cutting text before merges, for the characters of other texts in lower case.

    Listing their letters and numbers makes it twice as fast as classes for all of Unicode.
    """
    used = sorted(set("".join(map(chr, range(0x250))).lower()))
    letters, numbers = ("".join(c for c in used if unicodedata.category(c)[0] == kind) for kind in "LN")
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^\s{letters}{numbers}]+")


PIECES = _pieces()

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class PieceEncoder:
    """Token ids of texts as little-endian 32-bit numbers, each piece of text encoded once.

    The vocabulary merges only within the pieces that its rule cuts, so the ids of a text
    are those of its pieces in a row. Up to ``remember`` pieces are kept between batches.
    """

    def __init__(self, vocabulary: str, remember: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.remember = remember
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        cut = [None if SPECIAL.search(text) else PIECES.findall(text.lower()) for text in texts]
        new = list({piece for pieces in cut for piece in pieces or ()} - self.known.keys())
        if len(self.known) + len(new) > self.remember:
            self.known.clear()
            new = list({piece for pieces in cut for piece in pieces or ()})
        self.known.update(zip(new, self._encode(new)))
        for text, pieces in zip(texts, cut):
            yield self._encode([text])[0] if pieces is None else b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def piece_encoder(vocabulary: str) -> PieceEncoder:
    """The encoder of this process; its pieces stay known from one task to the next."""
    return PieceEncoder(vocabulary)


def _tokenise(vocabulary: str, closing: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary)
        end = np.array([closing], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = []
                texts = [text or "" for text in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += end
                    for start in range(0, len(ids), 4 * most):
                        piece = ids[start:start + 4 * most]
                        rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return run


def token_pieces(documents: DataFrame, vocabulary_path: str, closing_id: int = CLOSING_ID,
                 most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise every document and cut it into pieces of at most ``most`` tokens.

    ``vocabulary_path`` is a file of the ``tokenizers`` library; it is read here and
    travels with the tasks. Gives ``doc_id, start, length, ids_crc32, doc_tokens``.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_tokenise(vocabulary, closing_id, most), _PIECE)


def fill(demands: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack items under several limits at once.

    ``demands`` has a row per item and a column per limit. Gives each item's bin and
    its turn within the bin. An item that exceeds a limit by itself gets its own bin.
    """
    kinds, kind_of = np.unique(demands, axis=0, return_inverse=True)
    kind_of = kind_of.reshape(-1)
    waiting = defaultdict(list)
    for item in range(len(demands) - 1, -1, -1):
        waiting[kind_of[item]].append(item)
    shares = kinds / limits
    left = np.bincount(kind_of, minlength=len(kinds))
    bins, turns = np.empty(len(demands), np.int64), np.empty(len(demands), np.int64)
    placed, number = 0, 0
    while placed < len(demands):
        room, turn = limits.astype(np.int64), 0
        while True:
            fits = (left > 0) & (kinds <= room).all(axis=1)
            if not fits.any():
                if turn:
                    break
                fits = left > 0
            best = int(np.argmax(np.where(fits, shares @ (room / limits), -1.0)))
            item = waiting[best].pop()
            left[best] -= 1
            bins[item], turns[item] = number, turn
            room, turn, placed = room - kinds[best], turn + 1, placed + 1
            if placed == len(demands) or (room <= 0).any():
                break
        number += 1
    return bins, turns


def _pack(columns: list[str], limits: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(items: pa.Table, before: int) -> tuple[pa.Table, int]:
        demands = np.stack([items.column(name).to_numpy() for name in columns], axis=1)
        bins, turns = fill(demands, np.array(limits))
        order = np.lexsort((turns, bins))
        length = items.column("length").to_numpy()[order]
        bins = bins[order]
        ends = np.cumsum(length)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        offset = ends - length - np.repeat((ends - length)[first], np.diff(np.append(first, len(bins))))
        packed = items.take(pa.array(order)).append_column("sequence_id", pa.array(before + bins))
        return packed.append_column("offset", pa.array(offset)), before + int(bins[-1]) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= ITEMS_AT_ONCE:
                packed, number = pack(pa.Table.from_batches(waiting), number)
                waiting = []
                yield from packed.to_batches()
        if sum(map(len, waiting)):
            yield from pack(pa.Table.from_batches(waiting), number)[0].to_batches()

    return run


def pack_items(items: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Place every item in a sequence: adds ``sequence_id`` and ``offset``.

    ``items`` has ``doc_id, start, length`` and a whole-number column for each name in
    ``limits``, which gives the most a sequence may hold of it. Offsets count
    ``length`` and leave no gap.
    """
    names = list(limits)
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in items.schema)
    return (items.repartition("doc_id").sortWithinPartitions(*items.columns)
            .mapInArrow(_pack(names, list(limits.values())), f"{schema}, sequence_id long, offset long"))


def packed_sequences(documents: DataFrame, vocabulary_path: str, most: int = SEQUENCE_TOKENS,
                     segments: int = SEQUENCE_SEGMENTS) -> DataFrame:
    """Pack whole documents into sequences of at most ``most`` tokens.

    In plain text every token bears loss, so that limit equals the one on tokens.
    Gives a row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, segments, loss_tokens``.
    """
    pieces = written(token_pieces(documents, vocabulary_path, most=most), "pieces")
    items = pieces.withColumn("segments", F.lit(1).cast("long")).withColumn("loss_tokens", F.col("length"))
    packed = pack_items(items, {"length": most, "segments": segments, "loss_tokens": most})
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                         "segments", "loss_tokens")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences, with the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return packed_sequences(load(spark, data_dir, "documents"), vocabulary)
