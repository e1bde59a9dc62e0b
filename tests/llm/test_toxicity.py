import random

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import toxicity
from marquee.llm.toxicity import fit, read_words, toxicity_scores, train, word_scores
from rows import SCHEMA, documents, words

# Made-up mild insults stand for toxic words in these tests.
INSULTS = ["nincompoop", "blockhead", "dunderhead", "scoundrel"]


def text(seed, insult=None, n=60):
    rng = random.Random(seed)
    out = ["".join(rng.choice(["ra", "mi", "to", "len", "sur", "ka", "ved"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    if insult:
        out.insert(rng.randrange(n), insult)
    return " ".join(out)


@pytest.fixture(scope="module")
def texts():
    return [text(i, INSULTS[i % 4] if i % 3 == 0 else None) for i in range(600)]


def test_held_out_accuracy_with_altered_insults(spark, texts):
    labels = spark.createDataFrame([(i, 0, int(i % 3 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    altered = ["nin-com-poop", "bl0ckhead", "dunderxhead", "s c o u n d r e l", "Blöckhead!!", "scoundrrel"]
    docs = dict(enumerate(texts)) | {700 + k: text(900 + k, word) for k, word in enumerate(altered)}
    docs |= {800: None, 801: "", 802: "日本語 привет", 803: "?!", 804: text(5, None, 30_000), 805: text(6, None, 30_000) + " dunderhead"}
    table = documents(spark, docs)
    model = train(table, labels)
    got = {r.doc_id: r for r in toxicity_scores(table.withColumnRenamed("source", "score"), model).collect()}
    assert len(got) == len(docs) and all(0 <= r.score <= 1 for r in got.values())
    held_out = range(400, 600)
    assert np.mean([got[i].predicted == (i % 3 == 0) for i in held_out]) > 0.97
    assert [got[700 + k].predicted for k in range(len(altered))] == [1] * len(altered)
    assert [got[i].predicted for i in range(800, 806)] == [0, 0, 0, 0, 0, 1]


def test_word_scores_add_up_gapped_sequences():
    found = read_words(["Ab.cdé x y", None, "abcde"])
    assert [found.word(k) for k in range(3)] == [bytes([1, 2, 3, 4, 5]), bytes([24, 25]), bytes([1, 2, 3, 4, 5])]
    assert found.texts.tolist() == [0, 2, 2, 3]
    weights = np.zeros(32 ** 4)
    number = lambda *letters: sum(code * 32 ** (3 - k) for k, code in enumerate(letters))
    weights[number(1, 2, 3, 4)], weights[number(1, 2, 3, 5)] = 1, 10
    norm = np.sqrt(2 + 3 * 0.25)
    assert np.allclose(word_scores(found, weights), [6 / norm, 0, 6 / norm])


def test_without_usable_labels(spark):
    docs = documents(spark, ["a text", None])
    none = spark.createDataFrame([(0, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert train(docs, none) is None and fit(["a", "b"], np.array([1, 1]), 0.5) is None
    assert {r.score for r in toxicity_scores(docs, None).collect()} == {0.0}
    assert toxicity_scores(spark.createDataFrame([], SCHEMA), None).collect() == []


def test_texts_are_scored_a_little_at_a_time(monkeypatch):
    sizes, read = [], toxicity.read_words
    monkeypatch.setattr(toxicity, "read_words", lambda texts: sizes.append(sum(map(len, texts))) or read(texts))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(40)), "text": ["plain words " * 2000] * 40})
    model = toxicity.Model(np.array([0]), np.array([1.0], np.float32), 1.0, 0.0)
    parts = list(toxicity._score(model)(iter([batch])))
    assert sum(map(len, parts)) == 40 and sum(sizes) == 40 * 24_000
    assert max(sizes) <= 300_000
