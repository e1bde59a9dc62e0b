import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from marquee.llm.packing import VOCABULARY_FILE, fill, packed_sequences
from rows import SCHEMA, documents, words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def test_every_token_lies_in_one_piece(spark):
    texts = [" ".join(words(i, 40 * i)) for i in range(120)]
    texts += [None, "", "it's l'été, Ça 12 <|endoftext|> x\x1cy", "ΣΊΣΥΦΟΣ é 日本語  b", "a  b\n\nc", " ".join(words(5, 20_000))]
    tokenizer = Tokenizer.from_file(PATH)
    pieces = packed_sequences(documents(spark, texts), PATH).collect()
    of, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        of[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for piece in sorted(of[i], key=lambda p: p.start):
            part = np.array(ids[at:at + piece.length], "<u4").tobytes()
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += piece.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_limits_hold_at_once():
    rng = np.random.default_rng(3)
    tokens = rng.integers(1, 900, 3000)
    demands = np.stack([tokens, np.ones(3000, int), (tokens * rng.random(3000)).astype(int)], axis=1)
    bins, turns = fill(demands, np.array([2048, 6, 900]))
    used = np.zeros((bins.max() + 1, 3), int)
    np.add.at(used, bins, demands)
    assert (used <= [2048, 6, 900]).all() and len({*zip(bins, turns)}) == 3000
    bound = max(-(-demands.sum(0) // np.array([2048, 6, 900])))
    assert len(used) <= 1.1 * bound
    assert sorted(fill(np.array([[5000, 1, 0], [1, 1, 0]]), np.array([2048, 6, 900]))[0]) == [0, 1]


def test_empty_table(spark):
    assert packed_sequences(spark.createDataFrame([], SCHEMA), PATH).collect() == []
