import os
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm.packing import VOCABULARY_FILE
from marquee.llm.tables import written
from marquee.llm.training_order import (in_training_order, permuted, read_shards, sequence_at, token_sequences,
                                        training_sequences, write_shards)
from rows import SCHEMA, documents, words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.mark.parametrize("total", [1, 2, 3, 17, 64, 1000, 70_001])
def test_every_slot_gets_one_sequence(total):
    slots = permuted(np.arange(total), total, 7)
    assert sorted(slots) == list(range(total))
    assert (permuted(slots, total, 7, backwards=True) == np.arange(total)).all()
    assert total < 10 or (slots != permuted(np.arange(total), total, 8)).any()


def test_shards_read_back_by_stride(spark, tmp_path):
    texts = [" ".join(words(i, 30 + i)) for i in range(90)] + [None, "", " ".join(words(1, 9000))]
    sequences = written(token_sequences(documents(spark, texts), PATH, 64), "sequences")
    ordered = written(in_training_order(sequences, key=5), "ordered").orderBy("slot")
    rows = ordered.collect()
    total = len(rows)
    assert [row.slot for row in rows] == list(range(total))
    assert all(sequence_at(row.slot, total, 5) == row.sequence for row in rows)

    index = write_shards(ordered, f"file://{tmp_path}/shards").collect()
    read = {}
    for shard in index:
        data = open(shard.path, "rb").read()
        assert len(data) == shard.sequences * shard.stride and zlib.crc32(data) == shard.crc32
        read |= {shard.first_slot + k: data[k * 128:(k + 1) * 128] for k in range(shard.sequences)}
    assert read == {row.slot: bytes(row.tokens) for row in rows}

    tokenizer = Tokenizer.from_file(PATH)
    want = sorted(tuple(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in texts)
    stream = np.concatenate([np.frombuffer(bytes(r.tokens), "<u2") for r in sorted(rows, key=lambda r: r.sequence)]).tolist()
    found, current = [], []
    for token in stream:
        if token == 1:
            found.append(tuple(current))
            current = []
        else:
            current.append(token)
    assert sorted(f for f in found if f) == [w for w in want if w]


def shard_files(spark):
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("marquee/shards/*/*.bin"))


def test_all_documents_are_written_as_shards_and_read_back(spark, tmp_path):
    table = documents(spark, [" ".join(words(i, 900)) for i in range(40)])
    table.write.parquet(f"{tmp_path}/documents.parquet")
    before = shard_files(spark)
    rows = training_sequences(spark, str(tmp_path)).collect()
    assert [row.slot for row in rows] == list(range(len(rows)))
    assert b"".join(path.read_bytes() for path in sorted(shard_files(spark) - before, key=lambda path: path.name)) == b"".join(
        bytes(row.tokens) for row in rows)
    want = in_training_order(written(token_sequences(spark.read.parquet(f"{tmp_path}/documents.parquet"), PATH), "sequences"))
    assert rows == want.orderBy("slot").collect()


def test_damaged_shard_is_not_read(spark, tmp_path):
    sequences = written(token_sequences(documents(spark, ["one two", "three"]), PATH, 64), "sequences")
    index = written(write_shards(in_training_order(sequences), f"file://{tmp_path}/shards"), "shard_index")
    path = Path(index.first().path)
    path.write_bytes(b"?" + path.read_bytes()[1:])  # damaged on purpose for this test
    with pytest.raises(Exception, match="is damaged"):
        read_shards(index).collect()


def test_empty_table(spark):
    sequences = written(token_sequences(spark.createDataFrame([], SCHEMA), PATH), "sequences")
    ordered = in_training_order(sequences)
    assert ordered.collect() == []
    assert read_shards(written(write_shards(ordered, "file:///unused"), "shard_index")).collect() == []
