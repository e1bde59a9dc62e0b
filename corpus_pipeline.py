"""The corpus pipeline: from raw documents to packed training sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.exact_dedup import exact_duplicates
from marquee.llm.mixing import mixed_sources
from marquee.llm.near_dedup import near_duplicates
from marquee.llm.packing import VOCABULARY_FILE, packed_sequences
from marquee.llm.tables import load, written
from marquee.llm.toxicity import is_held_out, toxicity_scores, train

# Texts that share only short phrases are no copies of each other.
SHINGLE_WORDS = 5
ROW = "row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``ROW``, a number for each row of a table that is read from Parquet files.

    It follows from the row's file and place, so every reading gives the same number.
    """
    placed = docs.select(*docs.columns, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    paths = sorted(row[0] for row in placed.select("_file").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), "_number long, _file string")
    return placed.join(F.broadcast(files), "_file").select(
        *docs.columns, (F.shiftleft("_number", 40) + F.col("_place")).alias(ROW))


def _by_row(rows: DataFrame) -> DataFrame:
    """Numbered rows with their number as ``doc_id``, as ids may be missing or repeat."""
    return rows.withColumn("doc_id", F.col(ROW)).drop(ROW)


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered rows whose number is not a ``doc_id`` in ``dropped``."""
    numbers = written(dropped.select(F.col("doc_id").alias(ROW)), "dropped")
    return rows.join(numbers, ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier takes for toxic."""
    model = train(docs, load(spark, sf_dir, "labels").filter(~is_held_out()))
    rows = _numbered(docs)
    return _without(rows, toxicity_scores(_by_row(rows), model).filter("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows = _numbered(docs)
    return _without(rows, exact_duplicates(_by_row(rows)).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = _numbered(docs)
    return _without(rows, near_duplicates(_by_row(rows), SHINGLE_WORDS).filter("not kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share of words."""
    rows = _numbered(docs)
    copies = written(mixed_sources(_by_row(rows)).filter("copies > 0")
                     .select(F.col("doc_id").alias(ROW), F.col("copies").cast("int").alias("copies")), "copies")
    return (rows.join(copies, ROW)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into training sequences."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each to what the one before has written."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
