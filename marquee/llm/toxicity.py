"""Toxicity scores from a support vector machine with a subsequence string kernel.

The kernel compares two words by the sequences of four letters that both contain, in
order but not necessarily side by side; each gap halves a sequence's weight. So a word
keeps most of its likeness to an insult when letters are inserted, left out or changed.
Accents, case, punctuation and common digits for letters are undone first, and letters
spelled one by one are read as a word.

Labels belong to whole texts, but one sentence can make a text toxic. Training therefore
looks for the telling word of each toxic text's worst sentence, fits the machine to
those words against words of clean texts, and repeats with the words that fooled it.
Nyström landmarks stand for the kernel matrix. As the kernel is a sum over sequences, the
fitted machine folds into one weight per sequence, and a word is scored by adding those up.

A text's score is that of its worst word as a probability. A null or empty text, or one
without letters, gets the lowest score; with no toxic or no clean training text all
scores are 0. Rows that repeat a ``doc_id`` are scored each, labels that disagree both
count, and columns other than ``doc_id`` and ``text`` never influence a score.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import load
from marquee.llm.words import slices

# Texts of each label that the machine is fitted to at most.
TRAINING_TEXTS = 2000
LANDMARKS = 300
TEXTS_AT_ONCE = 100
# Bytes of text that a task scores at a time; the arrays made for them take some forty times as much memory.
SCORED_AT_ONCE = 1 << 18
ROUNDS = 3
TOXIC_FROM = 0.7

GAP_WEIGHT = 0.5
# Places of a sequence's four letters within at most six.
SHAPES = [(*places, GAP_WEIGHT ** (places[2] - 3)) for places in combinations(range(1, 6), 3)]
CODES = 32
_DIGIT_LETTERS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_SPACE, _NOTHING = 255, 254


def _letter_codes() -> np.ndarray:
    """For each character below U+0250 the number of its plain letter."""
    codes = np.full(0x250, _NOTHING, np.uint8)
    for number in range(0x250):
        char = unicodedata.normalize("NFKD", chr(number).lower())[:1]
        char = _DIGIT_LETTERS.get(char, char)
        if char.isspace() or not char:
            codes[number] = _SPACE
        elif "a" <= char <= "z":
            codes[number] = ord(char) - 96
        elif char.isalpha():
            codes[number] = 27
    return codes


_LETTERS = _letter_codes()


@dataclass
class Words:
    """The words of several texts: letters in a row, where words begin, where texts' words begin."""

    letters: np.ndarray
    begins: np.ndarray
    texts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(np.append(self.begins, len(self.letters)))

    def word(self, number: int) -> bytes:
        return self.letters[self.begins[number]:self.begins[number] + self.lengths[number]].tobytes()


def read_words(texts: list[str | None]) -> Words:
    """Plain letters of all texts, cut into words."""
    joined = "\n".join(text or "" for text in texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(points < 0x250, _LETTERS[np.minimum(points, 0x24F)], 28 + points % 4).astype(np.uint8)
    text_ends = np.cumsum([len(text or "") + 1 for text in texts])
    text_of = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))
    used = codes != _NOTHING
    codes, text_of = codes[used], text_of[used]
    letter = codes != _SPACE
    starts = letter & np.append(True, ~letter[:-1])
    word_of = np.cumsum(starts)[letter] - 1
    letters, text_of = codes[letter], text_of[letter]
    begins = np.flatnonzero(np.diff(word_of, prepend=-1))
    if len(begins):
        single = np.diff(np.append(begins, len(letters))) == 1
        spelled = single & np.append(False, single[:-1]) & (np.diff(text_of[begins], prepend=-1) == 0)
        begins = begins[~spelled]
    return Words(letters, begins, np.searchsorted(text_of[begins], np.arange(len(texts) + 1)))


def sequences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each shape: first letters' positions, numbers of the sequences there, and their weight."""
    ends = np.repeat(words.begins + words.lengths, words.lengths)
    codes = words.letters.astype(np.int32)
    room = ends - np.arange(len(codes))
    for b, c, d, weight in SHAPES:
        at = np.flatnonzero(room > d)
        yield at, ((codes[at] * CODES + codes[at + b]) * CODES + codes[at + c]) * CODES + codes[at + d], weight


def _norms(lengths: np.ndarray) -> np.ndarray:
    """The kernel of a word with itself if no sequence repeats, as a square root; it depends on the length only."""
    squares = sum(np.maximum(lengths - shape[2], 0) * shape[3] ** 2 for shape in SHAPES)
    return np.sqrt(np.maximum(squares, 1.0))


def word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each word's sequences, scaled by the word's norm."""
    if not len(words.begins):
        return np.zeros(0)
    sums = np.zeros(len(words.letters))
    for at, numbers, weight in sequences(words):
        sums[at] += weight * weights[numbers]
    return np.add.reduceat(sums, words.begins) / _norms(words.lengths)


def worst_words(words: Words, scores: np.ndarray, none: float) -> np.ndarray:
    """The highest word score of each text; ``none`` for a text without words."""
    out = np.full(len(words.texts) - 1, none)
    filled = np.flatnonzero(np.diff(words.texts))
    if len(filled):
        out[filled] = np.maximum.reduceat(scores, words.texts[filled])
    return out


@dataclass
class Model:
    """Weights of letter sequences, and the line that turns a worst word into log odds."""

    numbers: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def table(self) -> np.ndarray:
        table = np.zeros(CODES ** 4, np.float32)
        table[self.numbers] = self.weights
        return table

    def probabilities(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _kernel_rows(texts: list[bytes], columns: np.ndarray) -> np.ndarray:
    """Each word's weights of the sequences numbered in ``columns``, scaled by its norm."""
    begins = np.cumsum([0, *map(len, texts)])[:-1]
    words = Words(np.frombuffer(b"".join(texts), np.uint8), begins, np.array([0, len(texts)]))
    owner = np.repeat(np.arange(len(texts)), words.lengths)
    rows = np.zeros((len(texts), len(columns)), np.float32)
    for at, numbers, weight in sequences(words):
        place = np.minimum(np.searchsorted(columns, numbers), len(columns) - 1)
        known = columns[place] == numbers
        np.add.at(rows, (owner[at][known], place[known]), weight)
    return rows / _norms(words.lengths)[:, None]


def _fit_machine(rows: np.ndarray, signs: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """A linear machine with squared hinge loss by Newton's method; the last weight is the offset."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())) * len(signs)
    weights = np.zeros(rows.shape[1])
    ridge = np.diag(np.append(np.full(rows.shape[1] - 1, penalty), 1e-6))
    for _ in range(20):
        inside = signs * (rows @ weights) < 1
        near = rows[inside] * share[inside, None]
        new = np.linalg.solve(near.T @ rows[inside] + ridge, near.T @ signs[inside])
        if np.abs(new - weights).max() < 1e-6:
            break
        weights = new
    return weights


def fit(texts: list[str | None], toxic: np.ndarray, toxic_share: float) -> Model | None:
    """Fit the machine to labelled texts. ``toxic_share`` is that of the label among all texts."""
    toxic = np.asarray(toxic, bool)
    blocks = [read_words(texts[k:k + TEXTS_AT_ONCE]) for k in range(0, len(texts), TEXTS_AT_ONCE)]
    if not toxic.any() or toxic.all() or not any(len(words.begins) for words in blocks):
        return None
    rng = np.random.default_rng(1)

    counts = np.zeros((2, CODES ** 4), np.int64)
    for k, words in enumerate(blocks):
        text_of = np.repeat(np.repeat(np.arange(len(words.texts) - 1), np.diff(words.texts)), words.lengths)
        seen = np.unique(np.concatenate([text_of[at] * CODES ** 4 + numbers for at, numbers, _ in sequences(words)]))
        labels = toxic[k * TEXTS_AT_ONCE + seen // CODES ** 4]
        for label in (0, 1):
            counts[label] += np.bincount(seen[labels == label] % CODES ** 4, minlength=CODES ** 4)
    expected = counts.sum(axis=0) * toxic.mean()
    table = (counts[1] - expected) / np.sqrt(expected + 1)

    others = []
    for k, words in enumerate(blocks):
        clean = np.flatnonzero(np.repeat(~toxic[k * TEXTS_AT_ONCE:][:len(words.texts) - 1], np.diff(words.texts)))
        others += [words.word(number) for number in rng.permutation(clean)[:TEXTS_AT_ONCE]]
    fooled: set[bytes] = set()
    for _ in range(ROUNDS):
        telling = []
        for k, words in enumerate(blocks):
            scores = word_scores(words, table)
            order = np.lexsort((scores, np.repeat(np.arange(len(words.texts) - 1), np.diff(words.texts))))
            filled = np.flatnonzero(np.diff(words.texts))
            for text, number in zip(filled, order[words.texts[1:][filled] - 1]):
                telling.append(words.word(number)) if toxic[k * TEXTS_AT_ONCE + text] else fooled.add(words.word(number))
        clean = list(dict.fromkeys([*sorted(fooled), *others]))
        marks = [list(dict.fromkeys(side)) for side in (telling, clean)]
        marks = [side[k] for side in marks for k in rng.permutation(len(side))[:LANDMARKS // 2]]
        columns = np.unique(np.concatenate(
            [numbers for _, numbers, _ in sequences(Words(np.frombuffer(b"".join(marks), np.uint8),
                                                          np.cumsum([0, *map(len, marks)])[:-1], np.array([0, len(marks)])))]))
        if not len(columns):
            return None
        landmarks = _kernel_rows(marks, columns)
        values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
        kept = values > 1e-4 * values.max()
        root = vectors[:, kept] / np.sqrt(values[kept])
        sample = telling + clean
        features = np.vstack([_kernel_rows(sample[k:k + 500], columns) @ landmarks.T for k in range(0, len(sample), 500)]) @ root
        signs = np.append(np.ones(len(telling)), -np.ones(len(clean)))
        machine = _fit_machine(features, signs)
        table = np.zeros(CODES ** 4)
        table[columns] = landmarks.T @ (root @ machine[:-1])

    worst = np.concatenate([worst_words(words, word_scores(words, table), 0.0) for words in blocks])
    balance = np.where(toxic, toxic_share / toxic.mean(), (1 - toxic_share) / (1 - toxic.mean()))
    line = np.zeros(2)
    points = np.stack([worst, np.ones(len(worst))], axis=1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(points @ line, -30, 30)))
        slope = points.T @ (balance * (toxic - chance)) - 1e-2 * line
        curve = (points * (balance * chance * (1 - chance))[:, None]).T @ points + 1e-2 * np.eye(2)
        line = line + np.linalg.solve(curve, slope)
    return Model(columns, table[columns].astype(np.float32), float(line[0]), float(line[1]))


def _score(model: Model | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None if model is None else model.table()
        for batch in batches:
            for part in slices(batch, "text", SCORED_AT_ONCE):
                if table is None:
                    scores = np.zeros(len(part))
                else:
                    words = read_words(part.column("text").to_pylist())
                    scores = model.probabilities(worst_words(words, word_scores(words, table), 0.0))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return run


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Model | None:
    """Fit the machine to at most ``most`` texts of each label, drawn by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are left out.
    """
    known = labels.filter("doc_id is not null and toxic is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.col("toxic") > 0).alias("toxic"))
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    order = (F.xxhash64("doc_id"), "doc_id")
    chosen = known.filter("toxic").orderBy(*order).limit(most).union(known.filter("not toxic").orderBy(*order).limit(most))
    sample = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow())
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return fit(sample.column("text").to_pylist(), sample.column("toxic").to_numpy(), share or 0.0)


def toxicity_scores(documents: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, score, predicted`` for every document, from its whole text."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (rows.mapInArrow(_score(model), "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def is_held_out() -> F.Column:
    """Documents whose labels are never learned from: a third of all, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    documents = load(spark, data_dir, "documents")
    model = train(documents, load(spark, data_dir, "labels").filter(~is_held_out()))
    return toxicity_scores(documents, model).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
