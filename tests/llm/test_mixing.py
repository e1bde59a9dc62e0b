from collections import defaultdict

from marquee.llm.mixing import document_sizes, mixed_sources, source_targets
from rows import SCHEMA, documents, words


def brute_force_targets(sizes):
    """Deal by weight, stop full sources, and deal what is left over again."""
    names = sorted((name for name in sizes if name is not None)) + [None] * (None in sizes)
    weights = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[name] for name in full)
        open_weight = sum(weights[name] for name in names if name not in full)
        targets = {name: 2 * sizes[name] if name in full else left * weights[name] / open_weight for name in names}
        above = {name for name in names if targets[name] > 2 * sizes[name]}
        if not above:
            return targets
        full |= above


def table(spark):
    texts = {i: " ".join(words(i, 3 + (i * 37) % 90)) for i in range(600)}
    texts |= {600: None, 601: "", 602: " ".join(words(1, 900)), 603: " one word "}
    names = ["b", "a", None, "z", "Z", "é", "b", "b", "b", "b"]
    return documents(spark, texts, [names[i % 10] for i in range(len(texts))])


def test_targets_equal_repeated_dealing(spark):
    rows = source_targets(document_sizes(table(spark))).collect()
    want = brute_force_targets({r.source: r.source_size for r in rows})
    assert len(rows) == 6
    for row in rows:
        assert abs(row.target - want[row.source]) < 1e-6 * (1 + row.target)


def test_words_taken_reach_the_targets(spark):
    docs = table(spark)
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = mixed_sources(docs).collect()
    taken, target = defaultdict(int), {}
    for row in rows:
        taken[source[row.doc_id]] += row.taken
        target[source[row.doc_id]] = row.target
        assert 0 <= row.taken <= 2 * row.size
    assert len(rows) == len(source)
    for name in target:
        assert abs(taken[name] - target[name]) <= 0.03 * target[name] + 5
    assert sorted(rows) == sorted(mixed_sources(docs.repartition(7)).collect())
    assert {r.doc_id: r.size for r in rows if r.doc_id >= 600} == {600: 0, 601: 0, 602: 900, 603: 1}


def test_empty_and_wordless_tables(spark):
    assert mixed_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [r.taken for r in mixed_sources(documents(spark, [None, " "])).collect()] == [0, 0]
