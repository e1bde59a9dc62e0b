import re
import tracemalloc

import pyarrow as pa

from marquee.llm.components import connected_components
from marquee.llm.near_dedup import _chosen_texts, _full_sets, _pairs_in_short_lists, _sketch, near_duplicates, set_sketches
from rows import SCHEMA, documents, words


def shingles(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(found)} if len(found) == 1 else set(zip(found, found[1:]))


def brute_force(texts):
    sets = [shingles(text) for text in texts]
    component = list(range(len(texts)))
    changed = True
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(component[i], component[j])
            changed |= component[i] != component[j]
            component[i] = component[j] = low
    return [(len(s), c) for s, c in zip(sets, component)]


def edited(seed, base, changes):
    text = list(base)
    for k, word in enumerate(words(seed, changes, 10_000)):
        text[(seed * 31 + k * 17) % len(text)] = word
    return " ".join(text)


def test_components_equal_brute_force(spark):
    """Groups of near copies, chains, a passage that all share, short and odd texts."""
    common = " ".join(words(99, 12))
    texts = [None, "", " \t ", "word", "Word", "word word", "word word word", "a b c d e", "A b c d  e", "a b c d f",
             " ", "x y z"]
    for group in range(12):
        base = words(group, 30 + 25 * group, 5000)
        texts += [edited(7 * group + k, base, k % 5) + " " + common for k in range(9)]
        chain = list(base)
        for k in range(6):
            chain[k * 4:k * 4 + 3] = words(1000 + 10 * group + k, 3, 9000)
            texts.append(" ".join(chain))
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    want = brute_force(texts)
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == want
    assert all(got[i].kept == (got[i].component_id == i) for i in got)


def test_large_group_with_borderline_copies(spark):
    """Many copies of one text, half of them about as far from it as the threshold allows."""
    base = words(5, 120, 5000)
    texts = [edited(k, base, (0, 1, 2, 5, 6, 7, 8)[k % 7]) for k in range(90)]
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [component for _, component in brute_force(texts)]
    assert 1 < len(set(got.values())) < len(texts)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(3, 39), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 3 for i in range(5, 40)}}


def test_a_shared_phrase_alone_makes_no_pair(spark):
    """Of texts that share a list, only those whose sketches may agree enough are compared."""
    base = words(3, 200, 5000)
    texts = [edited(k, base, k) for k in range(3)] + [" ".join(words(50 + k, 200, 5000)) for k in range(8)] + ["a b c d e f", "a b c d e f g", "a b x y z"]
    classes = set_sketches(documents(spark, texts), 2)
    members = classes.selectExpr("1L as value", "doc_id", "14L as members", "doc_id as component")
    got = {tuple(row) for row in _pairs_in_short_lists(members, classes).collect()}
    assert {(1, 0), (2, 0), (2, 1), (12, 11)} <= got
    assert len(got) < 10


def test_chosen_texts_are_exactly_those_asked_for(spark):
    texts = {k * 7 - 300: f"text {k}" for k in range(100)}
    asked = spark.createDataFrame([(k * 7 - 300,) for k in range(0, 100, 3)] + [(5,)], "doc_id long")
    got = dict(_chosen_texts(asked, documents(spark, texts)).collect())
    assert got == {k * 7 - 300: f"text {k}" for k in range(0, 100, 3)}
    assert _chosen_texts(asked.limit(0), documents(spark, texts)).count() == 0


def test_sets_of_many_texts_take_little_memory():
    # Made-up texts of 5 MB in all.
    texts = [" ".join(f"word{(301 * k + i) % 50021}" for i in range(250)) for k in range(2500)]
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    for task in (_sketch(5), _full_sets(5)):
        tracemalloc.start()
        rows = sum(len(part) for part in task(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == len(texts)
        assert peak < 24 << 20
