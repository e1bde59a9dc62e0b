"""Finding benchmark passages in documents by winnowing.

A document is contaminated where it repeats ``WINDOW`` consecutive words of a benchmark
item. Of each such window of words only the smallest hash of its k-grams is kept, on both
sides. Equal windows keep equal hashes, so every shared span of a window's length or more
is found, though neighbouring windows mostly share one hash and few are stored. Documents
that share a hash with an item are read again: the windows behind that hash are compared
word by word, and those that agree extend each other to whole shared spans.

Words are runs of digits, ASCII letters and characters beyond ASCII; A to Z count as a to
z. An item of fewer words than a window is a window of its own length. A null text has no
words, and an item without words is never found. Rows that repeat a ``doc_id`` are judged
each by its own text, and rows of a repeated ``item_id`` count as one item. A missing
``item_id`` is written as an empty one. Other columns are ignored. An empty table of
documents gives an empty result, an empty benchmark finds nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import load, written

WINDOW = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    words = F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _starts(length: int) -> Column:
    """Where the windows of ``length`` words begin in ``words``, from 0."""
    last = F.size("words") - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _ahead(column: str, at: Column, steps: int) -> list[Column]:
    return [F.get(F.col(column), at + step) for step in range(steps)]


def with_prints(rows: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """Add ``prints_<length>`` for each length: of every window in ``words`` its smallest k-gram hash.

    k is half the window's length, rounded up, so that a hash seldom recurs by chance and
    still serves several windows in a row.
    """
    rows = rows.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    for length in lengths:
        k = (length + 1) // 2
        # The length is hashed too: windows of different lengths never meet.
        rows = rows.withColumn("grams", F.transform("hashes", lambda _, i: F.xxhash64(F.lit(length), *_ahead("hashes", i, k))))
        smallest = (lambda i: F.least(*_ahead("grams", i, length - k + 1))) if length > k else (lambda i: F.get("grams", i))
        rows = rows.withColumn(f"prints_{length}", F.transform(_starts(length), smallest)).drop("grams")
    return rows.drop("hashes")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``length, print, span, items``: each distinct window of the items and the ids of those that hold it."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             text_words(F.col("text").cast("string")).alias("words")).filter(F.size("words") > 0)
    lengths = range(1, window + 1)
    prints = with_prints(items.withColumn("length", F.least(F.size("words"), F.lit(window))), lengths)
    of_length = reduce(lambda rest, n: F.when(F.col("length") == n, F.col(f"prints_{n}")).otherwise(rest), lengths, F.lit(None))
    return (prints.select("item_id", "length", "words", F.posexplode(of_length).alias("start", "print"))
            .select("item_id", "length", "print", _span(F.col("start"), F.col("length")))
            .groupBy("length", "print", "span").agg(F.array_sort(F.collect_set("item_id")).alias("items")))


def _span(start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ").alias("span")


def _text_rows(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` and ``mark``, which tells rows of one ``doc_id`` apart by their texts."""
    text = F.col("text").cast("string")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("mark"), text.alias("text"))


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["mark"] == right["mark"])


def _suspect_spans(length: int) -> Column:
    """The windows of ``length`` words whose hash is in ``suspect``."""
    starts = F.filter(_starts(length), lambda start: F.array_contains("suspect", F.get(f"prints_{length}", start)))
    return F.transform(starts, lambda start: F.struct(start.alias("start"), F.lit(length).alias("length"), _span(start, length)))


def shared_windows(documents: DataFrame, prints: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """``doc_id, mark, start, length, items`` for each place where a document repeats a benchmark window.

    ``prints`` holds the distinct window hashes of all documents. Only documents with a
    hash of the benchmark are cut into words again, and of those only the windows behind
    such a hash become rows.
    """
    known = windows.select("print").distinct()
    suspects = (prints.select("doc_id", "mark", F.explode("prints").alias("print")).join(known, "print", "left_semi")
                .groupBy("doc_id", "mark").agg(F.collect_set("print").alias("suspect")))
    suspects = written(suspects, "suspects")
    rows = _text_rows(documents)
    found = rows.join(suspects, _same_row(rows, suspects)).select(
        rows["doc_id"], rows["mark"], text_words(F.col("text")).alias("words"), "suspect")
    found = with_prints(found, lengths)
    return (found.select("doc_id", "mark", F.explode(F.concat(*map(_suspect_spans, lengths))).alias("at"))
            .select("doc_id", "mark", "at.*")
            .join(windows.select("length", "span", "items"), ["length", "span"]))


def _covered(places: str) -> Column:
    """How many words a sorted array of ``(start, end)`` covers."""
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(places, nothing, lambda so_far, place: F.struct(
        F.greatest(so_far["end"], place["end"]).alias("end"),
        (so_far["words"] + F.greatest(place["end"] - F.greatest(place["start"], so_far["end"]), F.lit(0))).alias("words")))["words"]


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` of every document.

    ``n_hit`` counts the words that lie in a benchmark window, and ``items`` lists the items
    whose windows occur, in order.
    """
    windows = written(benchmark_windows(benchmark, window), "windows")
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())  # at most ``window`` of them
    rows = with_prints(_text_rows(documents).withColumn("words", text_words(F.col("text"))), lengths)
    distinct = [F.array_distinct(f"prints_{n}") for n in lengths] or [F.array().cast("array<bigint>")]
    prints = written(rows.select("doc_id", "mark", F.size("words").cast("long").alias("n_words"),
                                 F.concat(*distinct).alias("prints")), "prints")
    texts = prints.select("doc_id", "mark", "n_words")
    if not lengths:
        return texts.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    place = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    hits = (shared_windows(documents, prints, windows, lengths).groupBy("doc_id", "mark")
            .agg(F.array_sort(F.collect_set(place)).alias("places"), F.collect_set("items").alias("items"))
            .select("doc_id", "mark", _covered("places").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))
    hits = written(hits, "hits")
    return texts.join(hits, _same_row(texts, hits), "left").select(
        texts["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark, and which items: counts and a digest of their ids."""
    found = contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
