import random
import re

import pytest
from marquee.llm.decontamination import contamination
from rows import SCHEMA, documents, words

ITEM_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    """Compare every window of every item with every place of the text."""
    own, hit, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add("" if item_id is None else str(item_id))
    return len(own), len(hit), sorted(found)


def check(spark, texts, items, window=10):
    table = spark.createDataFrame(items, ITEM_SCHEMA)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(documents(spark, texts), table, window).collect()}
    assert got == {i: brute_force(text, items, window) for i, text in enumerate(texts)}
    return got


@pytest.mark.parametrize("window", [1, 4, 10])
def test_equals_comparing_all_windows(spark, window):
    rng = random.Random(window)
    items = [(i, " ".join(words(1000 + i, 8 + 3 * i))) for i in range(12)]
    items += [(30, items[5][1]), (100, "Lone, word"), (7, "É a-1"), (8, None), (9, " .. "), (None, items[11][1] + " more")]
    texts = [None, "", "...", "lone WORD", "the lone. word", "a 1 é", "é a 1", items[5][1].upper()]
    for i in range(60):
        item = rng.choice(items)[1] or ""
        parts = item.split()
        first = rng.randrange(max(1, len(parts)))
        copied = " ,".join(parts[first:first + rng.choice([3, 9, 10, 11, 30])])
        texts.append(" ".join(words(i, rng.randrange(20))) + " " + copied + "\n" + " ".join(words(i + 99, rng.randrange(20))))
    got = check(spark, texts, items, window)
    assert any(hit for _, hit, _ in got.values()) and not all(hit for _, hit, _ in got.values())


def test_repeated_words_and_long_texts(spark):
    items = [(1, "a " * 30), (2, "a b " * 10), (3, " ".join(words(3, 40)))]
    check(spark, ["a " * 9, "a " * 10, "b a " * 40, " ".join(words(5, 30_000)) + " " + items[2][1], "a " * 500 + "b"], items)


def test_odd_tables(spark):
    items = spark.createDataFrame([(1, "one two three")], ITEM_SCHEMA)
    empty = spark.createDataFrame([], ITEM_SCHEMA)
    assert contamination(spark.createDataFrame([], SCHEMA), items).collect() == []
    assert [tuple(r) for r in contamination(documents(spark, ["one two three"]), empty).collect()] == [(0, 3, 0, [])]
    rows = [(None, "One two three!"), (None, "other"), (5, "one two three"), (5, "one two three"), (5, "two")]
    clashing = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, words int, items string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, *r["items"]) for r in contamination(clashing, items).collect())
    assert got == [(0, 1, 0), (0, 3, 3, "1"), (5, 1, 0), (5, 3, 3, "1"), (5, 3, 3, "1")]
