"""Materialising the training order of token sequences.

Documents become one stream of token ids per input partition, cut into sequences of equal
length. A keyed Feistel network permutes the sequence numbers; numbers that leave the range
are sent through it again until they are back inside (cycle-walking), so every sequence gets
one slot and every slot one sequence, without a sort by random numbers or a table of the
order. The same key gives the same order, and ``sequence_at`` names the sequence of a slot.

Range partitions hold neighbouring slots in order. As all records have one size, slot ``s``
starts at byte ``(s - first slot) * stride`` of its shard, and reading resumes anywhere.

A null text gives its closing id only. The last sequence of a partition is filled up with
closing ids. Other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.packing import CLOSING_ID, SEQUENCE_TOKENS, VOCABULARY_FILE, piece_encoder
from marquee.llm.tables import load, written
from marquee.llm.words import mix
from marquee.session import work_dir

ORDER_KEY = 20240501
SHARD_SEQUENCES = 4096
FEISTEL_ROUNDS = 6
RECORDS_AT_ONCE = 1000


def _network(numbers: np.ndarray, bits: int, key: int, backwards: bool) -> np.ndarray:
    half = np.uint64(bits // 2)
    mask = np.uint64((1 << (bits // 2)) - 1)
    keys = mix(np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) + np.uint64(key * 0x9E3779B97F4A7C15 % 2**64))
    left, right = numbers >> half, numbers & mask
    for k in keys[::-1] if backwards else keys:
        if backwards:
            left, right = right ^ (mix(left ^ k) & mask), left
        else:
            left, right = right, left ^ (mix(right ^ k) & mask)
    return (left << half) | right


def permuted(numbers: np.ndarray, total: int, key: int, backwards: bool = False) -> np.ndarray:
    """Permute the numbers below ``total``; ``backwards`` undoes it."""
    bits = max(2, (total - 1).bit_length() + (total - 1).bit_length() % 2)
    out = _network(np.asarray(numbers, np.uint64), bits, key, backwards)
    while len(outside := np.flatnonzero(out >= total)):
        out[outside] = _network(out[outside], bits, key, backwards)
    return out.astype(np.int64)


def sequence_at(slot: int, total: int, key: int = ORDER_KEY) -> int:
    """The number of the sequence that stands at a slot."""
    return int(permuted(np.array([slot]), total, key, backwards=True)[0])


def _cut(vocabulary: str, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        encoder, waiting = piece_encoder(vocabulary), b""
        end = np.array([CLOSING_ID], "<u2").tobytes()

        def rows(sequences: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(sequences), pa.int32()), pa.array(range(number, number + len(sequences)), pa.int64()),
                 pa.array(sequences, pa.binary())], names=["part", "number", "tokens"])

        for batch in batches:
            for at in range(0, len(batch), 500):
                texts = [text or "" for text in batch.column("text").slice(at, 500).to_pylist()]
                stream = b"".join([waiting, *(np.frombuffer(ids, "<u4").astype("<u2").tobytes() + end for ids in encoder.encode(texts))])
                whole = len(stream) - len(stream) % (2 * length)
                sequences = [stream[k:k + 2 * length] for k in range(0, whole, 2 * length)]
                waiting = stream[whole:]
                if sequences:
                    yield rows(sequences)
                    number += len(sequences)
        if waiting:
            yield rows([waiting + end * (length - len(waiting) // 2)])

    return run


def token_sequences(documents: DataFrame, vocabulary_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``part, number, tokens``: sequences of ``length`` ids as little-endian 16-bit numbers.

    The vocabulary must have fewer than 65,536 ids.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    return documents.select(F.col("text").cast("string").alias("text")).mapInArrow(
        _cut(vocabulary, length), "part int, number long, tokens binary")


def in_training_order(sequences: DataFrame, key: int = ORDER_KEY) -> DataFrame:
    """``slot, shard, sequence, tokens`` in range partitions sorted by slot.

    ``sequences`` is a written table of ``token_sequences``; it is read more than once.
    """
    counts = sequences.groupBy("part").count().orderBy("part").collect()
    total = sum(row["count"] for row in counts)
    before = np.zeros(max((row.part for row in counts), default=0) + 1, np.int64)
    before[[row.part for row in counts]] = np.cumsum([0, *(row["count"] for row in counts)])[:-1]

    @F.pandas_udf("sequence long, slot long")
    def placed(parts: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        numbers = before[parts.to_numpy()] + numbers.to_numpy()
        return pd.DataFrame({"sequence": numbers, "slot": permuted(numbers, total, key)})

    return (sequences.withColumn("place", placed("part", "number"))
            .select("place.slot", F.expr(f"place.slot div {SHARD_SEQUENCES}").alias("shard"), "place.sequence", "tokens")
            .repartitionByRange("slot").sortWithinPartitions("slot"))


def write_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write each range partition as one file of fixed-size records, and give its index.

    ``folder`` is a URI that ``pyarrow.fs`` can open from every executor. A file appears
    under its final name only when complete, so a task that runs again replaces it whole.
    Gives ``path, uri, first_slot, sequences, stride, crc32``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        from pyspark import TaskContext

        first, count, stride, check, out = None, 0, 0, 0, None
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for slot, tokens in zip(batch.column("slot").to_pylist(), batch.column("tokens").to_pylist()):
                if out is None:
                    first, stride = slot, len(tokens)
                    store.create_dir(root, recursive=True)
                    path = f"{root}/{first:015d}.bin"
                    partial = f"{path}.{TaskContext.get().taskAttemptId()}"
                    out = store.open_output_stream(partial)
                out.write(tokens)
                check, count = zlib.crc32(tokens, check), count + 1
        if out is not None:
            out.close()
            store.move(partial, path)
            yield pa.RecordBatch.from_pylist([{"path": path, "uri": f"{folder}/{first:015d}.bin", "first_slot": first, "sequences": count, "stride": stride, "crc32": check}])

    return ordered.select("slot", "tokens").mapInArrow(
        write, "path string, uri string, first_slot long, sequences long, stride long, crc32 long")


def read_shards(index: DataFrame, key: int = ORDER_KEY) -> DataFrame:
    """``slot, shard, sequence, tokens`` from the files that ``write_shards`` lists in ``index``.

    ``index`` is a written table. Each file is read by one task and compared with its checksum.
    """
    files, total = index.agg(F.count("*"), F.coalesce(F.sum("sequences"), F.lit(0))).first()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for file in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(file["uri"])
                stride, slot, check = file["stride"], file["first_slot"], 0
                with store.open_input_stream(path) as stream:
                    while data := stream.read(stride * RECORDS_AT_ONCE):
                        check = zlib.crc32(data, check)
                        slots = np.arange(slot, slot + len(data) // stride)
                        slot += len(slots)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(slots), pa.array(slots // SHARD_SEQUENCES), pa.array(permuted(slots, total, key, backwards=True)),
                             pa.array([data[k:k + stride] for k in range(0, len(data), stride)], pa.binary())],
                            names=["slot", "shard", "sequence", "tokens"])
                if check != file["crc32"] or slot != file["first_slot"] + file["sequences"]:
                    raise ValueError(f"{file['uri']} is damaged")

    return (index.repartitionByRange(max(1, files), "first_slot").sortWithinPartitions("first_slot")
            .mapInArrow(read, "slot long, shard long, sequence long, tokens binary"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in training order, written as shards and read back.

    The vocabulary is in ``TOKENIZER_DIR``; the shards go to the shared checkpoint folder.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    ordered = in_training_order(written(token_sequences(load(spark, data_dir, "documents"), vocabulary), "sequences", compression="zstd"))
    return read_shards(written(write_shards(ordered, work_dir(spark, "shards")), "shard_index"))
