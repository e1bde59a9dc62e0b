"""Near-duplicate detection with bottom-k sketches from one hash function.

A document's set is its distinct shingles of some words as 64-bit hashes; the smallest
``SKETCH_SIZE`` of them are its sketch. Documents are linked when the Jaccard
similarity of their sets is at least 0.8. The steps:

1. Documents with equal sets become one class, so copies cost nothing further.
2. Inverted lists hold, for each retained value, the classes whose sketch has it.
   A class enters only the lists of its rarest values: sketches that agree in
   ``LEAST_SHARED`` values must meet in one of those, so frequent shingles need no list.
3. In each list every class is compared with one leader, the class with the most
   widespread values: the text that the others were probably copied from. Links join
   classes into components. Where a list still spans several components, links between
   them are sought: in short lists among all pairs; in long ones first with a leader
   chosen by full sets, then among pairs that share one of the rare shingles which
   similar sets must share. So no link is lost, while a group of many near copies costs
   about two comparisons each.
4. The sketch of a pair's union estimates its similarity; what could reach the
   threshold is confirmed on the full sets.

At similarity 0.8 a pair is missed with a probability below one in 100,000.
White space and the case of A to Z do not count. Documents without words are linked
with nothing; a null text is an empty one. Rows that repeat a ``doc_id`` count as
copies. Other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.tables import load, with_group_keeper, written
from marquee.llm.words import shingle_sets, slices

SKETCH_SIZE = 32
# Values that the sketches of two similar sets share at least.
LEAST_SHARED = 14
# Similar sets have at least so many of the union sketch's values in common.
LEAST_IN_UNION = 13
# Lists up to this length are compared pair by pair, longer ones by rare shingles.
SHORT_LIST = 16
# Bytes of text that a task turns into sets at a time; the arrays made for them take some twenty times as much memory.
READ_AT_ONCE = 1 << 19
# Bits of one of Spark's bitmaps.
BITMAP_PAGE = 1 << 15
# A sketch is also kept as a bitmap of so many long numbers; its values' low bits choose the bits.
BITMAP_LONGS = 4
SIMILAR = "100 * shared >= 80 * (a_size + b_size - shared)"


def _sketch(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", READ_AT_ONCE):
                sizes, keys, sketches = [], [], []
                for shingles in shingle_sets(part.column("text"), width):
                    sizes.append(len(shingles))
                    keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    sketches.append(shingles[:SKETCH_SIZE])
                ends = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sketches)))],
                    names=["doc_id", "n_shingles", "set_key", "sketch"])

    return run


def _full_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", READ_AT_ONCE):
                sets = list(shingle_sets(part.column("text"), width))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))],
                    names=["doc_id", "shingles"])

    return run


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def set_sketches(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, sketch`` of every document."""
    return _texts(documents).mapInArrow(
        _sketch(width), "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def rare_value_lists(classes: DataFrame) -> DataFrame:
    """``value, doc_id, spread``: each class under those of its retained values that similar classes must share.

    Two sketches with ``t`` common values, both ordered from rare to frequent, have one
    of them among the first ``size - t + 1``. A set small enough that every similar set
    is retained whole shares four fifths of itself at least. Values of one class only
    take places in that order but need no list. ``spread`` is larger for a class whose
    values many others have.
    """
    retained = classes.select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    frequency = written(retained.groupBy("value").agg(F.count("*").alias("uses")).filter("uses > 1"), "frequency")
    shared = (retained.join(frequency, "value").groupBy("doc_id", "n_shingles")
              .agg(F.array_sort(F.collect_list(F.struct("uses", "value"))).alias("values"),
                   F.round(F.sum(F.log2("uses")), 3).alias("spread")))
    size = F.least("n_shingles", F.lit(SKETCH_SIZE))
    whole = F.col("n_shingles") * 10 <= 8 * SKETCH_SIZE
    least = F.when(whole, F.ceil(F.col("n_shingles") * 4 / 5)).otherwise(LEAST_SHARED)
    places = size - least + 1 - (size - F.size("values"))
    return (shared.filter(places > 0)
            .select("doc_id", "spread", F.explode(F.slice("values", F.lit(1), places.cast("int"))).alias("entry"))
            .select("entry.value", "doc_id", "spread"))


def likely_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` whose sizes and union sketch leave a similarity of 0.8 possible."""
    side = lambda name: classes.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"{name}_size"),
                                       F.col("sketch").alias(f"{name}_sketch"))
    union = F.slice(F.array_sort(F.array_union("a_sketch", "b_sketch")), 1, SKETCH_SIZE)
    common = F.array_intersect("a_sketch", "b_sketch")
    estimate = (pairs.join(side("a"), "a").join(side("b"), "b")
                .filter("10 * least(a_size, b_size) >= 8 * greatest(a_size, b_size)")
                .withColumn("union_sketch", union)
                .withColumn("hits", F.size(F.array_intersect("union_sketch", common))))
    return estimate.filter(F.col("hits") * SKETCH_SIZE >= LEAST_IN_UNION * F.size("union_sketch")).select("a", "b")


def _chosen_texts(asked: DataFrame, documents: DataFrame) -> DataFrame:
    """The texts of the documents in ``asked``, a written table of different ids.

    The ids' hashes are sent to the texts as a bitmap of about two bytes an id. So hardly any
    text but those asked for is shuffled where the ids are too many to be sent themselves.
    """
    pages = asked.count() * 16 // BITMAP_PAGE + 1
    page = F.pmod(F.xxhash64("doc_id"), F.lit(pages)).alias("page")
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(BITMAP_PAGE)).alias("place")
    bitmap = asked.select(page, place).groupBy("page").agg(F.bitmap_construct_agg("place").alias("bits"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(place div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return (_texts(documents).select("doc_id", "text", page, place).join(F.broadcast(bitmap), "page")
            .filter(F.getbit(byte, (F.col("place") % 8).cast("int")) == 1).select("doc_id", "text")
            .join(asked, "doc_id", "left_semi"))


def _sets_of(asked: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, shingles`` of the documents in ``asked``, a written table of different ids."""
    return written(_chosen_texts(asked, documents)
                   .mapInArrow(_full_sets(width), "doc_id long, shingles array<long>"), "sets")


def confirmed_links(pairs: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """Those pairs ``a, b`` whose full sets have a similarity of at least 0.8.

    Only the documents that occur in ``pairs`` are read again and give their sets.
    """
    asked = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "asked")
    sets = _sets_of(asked, documents, width)
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", F.size("a_set").alias("a_size"), F.size("b_set").alias("b_size"),
                    F.size(F.array_intersect("a_set", "b_set")).alias("shared"))
            .filter(SIMILAR).select("a", "b"))


def _with_leaders(lists: DataFrame) -> DataFrame:
    """``value, doc_id, leader, members`` for the lists of several classes."""
    tickets = lists.select("value", "doc_id", F.struct("spread", "doc_id").alias("ticket"))
    return (with_group_keeper(tickets, "value", "ticket", "first", "members").filter("members > 1")
            .select("value", "doc_id", F.col("first.doc_id").alias("leader"), "members"))


def _bitmaps(classes: DataFrame) -> DataFrame:
    """``doc_id, slack, bits_0, bits_1...``: each class's sketch as a bitmap.

    ``slack`` is how many values of its sketch a similar class may lack.
    """
    whole = F.col("n_shingles") * 10 <= 8 * SKETCH_SIZE
    least = F.when(whole, F.ceil(F.col("n_shingles") * 4 / 5)).otherwise(LEAST_IN_UNION)
    bits = [F.expr(f"aggregate(sketch, 0L, (bits, v) -> bits | if((shiftright(v, 6) & {BITMAP_LONGS - 1}) = {k}, "
                   "shiftleft(1L, cast(v & 63 as int)), 0L))").alias(f"bits_{k}") for k in range(BITMAP_LONGS)]
    return classes.select("doc_id", (F.size("sketch") - least).alias("slack"), *bits)


def _pairs_in_short_lists(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different components that share a short list and may be similar.

    A bit that only one of two bitmaps has stands for a value that only one sketch has, so
    classes with more such bits than both may lack are no pair. Most that share just a
    common phrase are told apart here, before their sketches are fetched.
    """
    short = (members.filter(F.col("members") <= SHORT_LIST).select("value", "doc_id", "component")
             .join(_bitmaps(classes), "doc_id"))
    other = short.select("value", *(F.col(c).alias(f"b_{c}") for c in short.columns if c != "value"))
    differing = " + ".join(f"bit_count(bits_{k} ^ b_bits_{k})" for k in range(BITMAP_LONGS))
    return (short.join(other, "value")
            .filter(f"doc_id > b_doc_id and component != b_component and {differing} <= slack + b_slack")
            .select(F.col("doc_id").alias("a"), F.col("b_doc_id").alias("b")).distinct())


def _ranked_sets(asked: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, n, alone, spread, values`` of the documents in ``asked``, from their full sets.

    ``alone`` counts the shingles that no other of them has; ``values`` are the rarest of
    the rest, as many as one of them must be in every similar set.
    """
    shingles = _sets_of(asked, documents, width).select(
        "doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    frequency = written(shingles.groupBy("shingle").agg(F.count("*").alias("uses")).filter("uses > 1"), "frequency")
    shared = (shingles.join(frequency, "shingle").groupBy("doc_id", "n")
              .agg(F.array_sort(F.collect_list(F.struct("uses", "shingle"))).alias("values"),
                   F.round(F.sum(F.log2("uses")) / F.col("n"), 6).alias("spread"))
              .withColumn("alone", F.col("n") - F.size("values")))
    places = F.greatest(F.lit(0), F.col("n") - F.ceil(F.col("n") * 4 / 5) + 1 - F.col("alone"))
    return written(shared.withColumn("values", F.slice("values", F.lit(1), places.cast("int"))), "ranked")


def _links_to_centres(members: DataFrame, ranked: DataFrame, classes: DataFrame, documents: DataFrame,
                      width: int) -> DataFrame:
    """Links ``a, b, a_component, b_component`` to the class ``b`` whose full set is the most widespread of a list."""
    spread = written(members.join(ranked.select("doc_id", "spread"), "doc_id"), "spread")
    centres = spread.groupBy("value").agg(F.max(F.struct("spread", "doc_id", "component")).alias("centre"))
    pairs = written(spread.join(centres, "value").filter("component != centre.component")
                    .select(F.col("doc_id").alias("a"), F.col("centre.doc_id").alias("b"),
                            F.col("component").alias("a_component"), F.col("centre.component").alias("b_component"))
                    .distinct(), "central")
    likely = written(likely_pairs(pairs.select("a", "b"), classes), "likely")
    return written(pairs.join(confirmed_links(likely, documents, width), ["a", "b"]), "links")


def _pairs_by_rare_shingles(placed: DataFrame, ranked: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different components whose full sets may be similar.

    With the shingles of both sets in one order, from rare to frequent, the places of a
    shared one bound how many more can follow. In similar sets the first shared shingle
    is early enough in both to leave room for the overlap that the threshold asks.
    """
    entries = written(
        ranked.join(placed, "doc_id")
        .select("doc_id", "component", "n", "alone", F.posexplode("values").alias("place", "entry"))
        .select("entry.shingle", "doc_id", "component", "n", (F.col("n") - F.col("alone") - F.col("place")).alias("room")),
        "entries")
    other = entries.select("shingle", *(F.col(c).alias(f"b_{c}") for c in ("doc_id", "component", "n", "room")))
    return (entries.join(other, "shingle")
            .filter("doc_id > b_doc_id and component != b_component and 9 * least(room, b_room) >= 4 * (n + b_n)")
            .select(F.col("doc_id").alias("a"), F.col("b_doc_id").alias("b")).distinct())


def _links_across(lists: DataFrame, components: DataFrame, classes: DataFrame, documents: DataFrame,
                  width: int) -> DataFrame:
    """Links ``a, b`` that join the components of classes which share a list."""
    placed = written(
        lists.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("value", "doc_id", "members", F.coalesce("component", "doc_id").alias("component")), "placed")
    mixed = (placed.groupBy("value").agg(F.min("component").alias("lowest"), F.max("component").alias("highest"))
             .filter("lowest != highest").select("value"))
    members = written(placed.join(mixed, "value"), "members")

    long_lists = members.filter(F.col("members") > SHORT_LIST)
    asked = written(long_lists.select("doc_id", "component").distinct(), "asked")
    ranked = _ranked_sets(asked, documents, width)
    central = _links_to_centres(long_lists, ranked, classes, documents, width)
    # Components that a centre has joined count as one, so pairs inside them are not compared.
    renamed = connected_components(central.select("a_component", "b_component")).toDF("component", "joined")
    joined = asked.join(renamed, "component", "left").select("doc_id", F.coalesce("joined", "component").alias("component"))

    pairs = written(_pairs_in_short_lists(members, classes).union(_pairs_by_rare_shingles(joined, ranked)).distinct(), "pairs")
    rest = confirmed_links(written(likely_pairs(pairs, classes), "likely"), documents, width)
    return central.select("a", "b").union(rest)


def near_duplicates(documents: DataFrame, width: int = 2) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``, by shingles of ``width`` words.

    ``component_id`` is the smallest ``doc_id`` reachable over links, and only that
    document is kept.
    """
    sketches = written(set_sketches(documents, width), "sketches")
    classes = written(
        sketches.filter("n_shingles > 0").groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first")).select("set_key", "first.*"), "classes")
    lists = written(_with_leaders(written(rare_value_lists(classes), "lists")), "led_lists")

    compared = written(
        lists.filter("doc_id != leader")
        .select(F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")).distinct(), "compared")
    links = written(confirmed_links(written(likely_pairs(compared, classes), "likely"), documents, width), "links")
    led = connected_components(links)
    components = connected_components(led.union(_links_across(lists, led, classes, documents, width)))

    groups = classes.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return (sketches.drop("sketch").join(written(groups, "groups"), "set_key", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each group that stays."""
    return near_duplicates(load(spark, data_dir, "documents"))
