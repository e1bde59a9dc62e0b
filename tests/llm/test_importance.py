import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from marquee.llm.importance import frequent_checksums, importance_sample
from rows import SCHEMA, documents, words


def features(text, longest):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def brute_force(texts, target, longest, buckets, least_words, percent, seed):
    """Count every feature by itself, and sort all documents in one list."""

    def bucket(feature):
        return crc32(feature.encode()) % buckets

    corpus = Counter(bucket(f) for text in texts.values() for f in features(text, longest)[1])
    wanted = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    rows, order = {}, []
    for doc_id, text in texts.items():
        n_words, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (wanted.total() + buckets))))
                     for b in map(bucket, found))
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [n_words, len(found), weight, score, None]
        if n_words >= least_words:
            order.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(order)[:percent * len(order) // 100], 1):
        rows[doc_id][4] = rank
    return {doc_id: tuple(row) for doc_id, row in rows.items()}


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10_000, 10), (2, 50, 33), (3, 7, 100)])
def test_equals_counting_everything(spark, longest, buckets, percent):
    texts = {i * 3: " ".join(words(i, 1 + i * 7 % 60, 90)) for i in range(300)}
    texts |= {1: None, 2: "", 4: " ,. ", 5: "É Über-straße 日本 " * 9, 7: texts[9].upper(), 8: texts[9], 10: "word " * 30_000}
    target = [" ".join(words(i, 40, 60)) for i in range(20)] + [None, "", "É"]
    got = importance_sample(documents(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"),
                            longest, buckets, percent=percent).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == brute_force(texts, target, longest, buckets, 20, percent, 2024)
    assert len(got) == len(texts)


def test_frequent_features_are_found_and_others_computed(spark):
    texts = ["the cat " * 50 + " ".join(words(i, 900, 40_000)) for i in range(60)]
    checksums = frequent_checksums(documents(spark, texts), longest=2)
    assert {b"the", b"cat", b"the cat"} <= set(checksums) and len(checksums) <= 8192
    assert checksums[b"never seen"] == crc32(b"never seen") and b"never seen" not in checksums


def test_odd_tables(spark):
    target = spark.createDataFrame([("one two",)], "text string")
    assert importance_sample(spark.createDataFrame([], SCHEMA), target).collect() == []
    rows = [(None, "a b", 1), (3, "a b", 1), (3, "a b", 2), (3, None, 3)]
    clashing = spark.createDataFrame(rows, "doc_id long, text string, weight int")
    got = importance_sample(clashing, target.limit(0), least_words=2, percent=100).collect()
    assert sorted((r.doc_id or 0, r.n_features) for r in got) == [(0, 2), (3, 0), (3, 2), (3, 2)]
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
