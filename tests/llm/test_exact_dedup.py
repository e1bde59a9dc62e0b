import hashlib
import random

from marquee.llm.exact_dedup import MAX_CHUNK, ambiguous_chunks, chunk_recipes, chunks, exact_duplicates
from rows import SCHEMA, documents, words


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_chunks_join_to_the_text_and_resume_after_an_insertion():
    rng = random.Random(5)
    text = bytes(rng.randrange(256) for _ in range(300_000))
    parts = chunks(text)
    assert b"".join(parts) == text and max(map(len, parts)) <= MAX_CHUNK
    moved = chunks(b"a few bytes more" + text)
    assert len(set(parts) & set(moved)) > 0.9 * len(parts)
    assert chunks(b"") == [b""] and b"".join(chunks(b"x" * 200_000)) == b"x" * 200_000


def test_groups_equal_brute_force(spark):
    long = " ".join(words(1, 30_000))
    texts = ["Same Text", "same text", "SAME TEXT ", "É", "é", None, "", long, long.upper(), long + ".", "a", "b", "same text"]
    got = {r.doc_id: r for r in exact_duplicates(documents(spark, texts).withColumnRenamed("source", "kept")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if lowered(other) == lowered(text)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(lowered(text).encode()).hexdigest()


def test_identifiers_are_verified(spark):
    recipes = chunk_recipes(documents(spark, ["one", "two", "one"]))
    assert ambiguous_chunks(recipes).isEmpty()
    clash = spark.createDataFrame([([7], [bytearray(b"a")]), ([7], [bytearray(b"b")])],
                                  "chunk_ids array<long>, chunk_digests array<binary>")
    assert [r.chunk_id for r in ambiguous_chunks(clash).collect()] == [7]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
