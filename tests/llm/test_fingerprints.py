import hashlib
import random

from marquee.llm.fingerprints import BITS, edited_fingerprints, near_fingerprints
from rows import SCHEMA, documents, words


def test_edits_follow_document_order(spark):
    texts = {7 * i % 101: " ".join(words(i, 60 + i)) for i in range(100)}
    texts |= {200: None, 201: "", 202: "é", 203: "日本", 204: texts[7], 205: " ".join(words(3, 40_000))}
    got = {r.doc_id: r for r in edited_fingerprints(documents(spark, texts)).collect()}
    order = sorted(texts)
    assert sorted(got) == order
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        same = 1 - bin(int(got[i].fingerprint, 16) ^ int(got[after].fingerprint, 16)).count("1") / BITS
        assert abs(got[i].near_next - same) < 1e-9
    assert got[204].fingerprint == got[7].fingerprint
    long = [got[i] for i in order if i < 150]
    assert sum(r.near_edited > r.near_next for r in long) > 0.95 * len(long)


def test_search_finds_every_near_fingerprint(spark):
    rng = random.Random(2)
    values = [rng.getrandbits(BITS) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(BITS), k % 7)) for k, v in enumerate(values)]
    hexes = sorted({f"{v:0{BITS // 4}x}" for v in values})
    want = {(a, b, d) for a in hexes for b in hexes if a < b and (d := (int(a, 16) ^ int(b, 16)).bit_count()) <= 4}
    table = spark.createDataFrame([(h,) for h in hexes + hexes[:3]], "fingerprint string")
    assert {tuple(r) for r in near_fingerprints(table, 4).collect()} == want and len(want) > 20


def test_single_and_empty_tables(spark):
    row = edited_fingerprints(documents(spark, ["one two three"])).first()
    assert row.near_next == 1.0
    assert edited_fingerprints(spark.createDataFrame([], SCHEMA)).collect() == []
