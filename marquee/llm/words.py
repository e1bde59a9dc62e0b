"""Words of UTF-8 texts as 64-bit hashes, computed for a whole Arrow column at once.

A word is a run of bytes other than the ASCII white space characters; A to Z count
as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODE[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]
_WORDS_AT_ONCE = 1 << 14


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in a row, and where each text begins (and the last ends)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words begin (and the last ends)."""
    raw, bounds = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = IN_WORD[raw]
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[bounds] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(begins), np.uint64)
    powers = np.cumprod(np.full(int((ends - begins).max(initial=0)) + 1, _BASE))
    for at in range(0, len(begins), _WORDS_AT_ONCE):
        first, last = begins[at:at + _WORDS_AT_ONCE], ends[at:at + _WORDS_AT_ONCE]
        lengths = last - first
        starts = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
        codes = _BYTE_CODE[raw[place + np.repeat(first, lengths)]] * powers[place]
        hashes[at:at + _WORDS_AT_ONCE] = np.add.reduceat(codes, starts)
    return mix(hashes), np.searchsorted(begins, bounds)


def shingle_lists(texts: pa.Array, width: int = 2) -> Iterator[np.ndarray]:
    """The shingles of ``width`` words of each text as 64-bit hashes, in order and with repeats.

    A shorter text is its own only shingle; a text without words has none.
    """
    words, bounds = hash_words(texts)

    def joined(words: np.ndarray, width: int) -> np.ndarray:
        out = words[:max(0, len(words) - width + 1)]
        for k in range(1, width):
            out = mix(out * _BASE + words[k:k + len(out)])
        return out

    shingles = joined(words, width)
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if 0 < end - first < width:
            yield mix(joined(words[first:end], end - first) + np.uint64(1))
        else:
            yield shingles[first:max(first, end - width + 1)]


def shingle_sets(texts: pa.Array, width: int = 2) -> Iterator[np.ndarray]:
    """The distinct shingles of ``width`` words of each text as sorted signed hashes."""
    for shingles in shingle_lists(texts, width):
        yield np.unique(shingles.view(np.int64))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice's texts exceed ``most_bytes`` only when it is a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        before = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, before + most_bytes, side="right")))
        yield batch.slice(at, end - at)
        at = end
