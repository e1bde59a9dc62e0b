import numpy as np
import pytest

from marquee.llm.lm_scoring import ADDED, BACKOFF, LEAST_VOCABULARY, _from_gaps, _gaps, cross_entropy_difference
from rows import SCHEMA, documents, words


def brute_force(texts, chosen, i):
    """Losses of text ``i`` with all other texts' exact counts."""
    vocabulary = max(LEAST_VOCABULARY, len({word for text in texts for word in (text or "").lower().split()}))
    out = []
    for own in (sorted(set(chosen) - {i}), [k for k in range(len(texts)) if k != i]):
        single, pairs, total = {}, {}, 0
        for k in own:
            text = (texts[k] or "").lower().split()
            total += len(text)
            for n, word in enumerate(text):
                single[word] = single.get(word, 0) + 1
                if n:
                    pairs[text[n - 1], word] = pairs.get((text[n - 1], word), 0) + 1
        text, loss = (texts[i] or "").lower().split(), []
        for n, word in enumerate(text):
            chance = (single.get(word, 0) + ADDED) / (total + ADDED * vocabulary)
            if n:
                chance = (pairs.get((text[n - 1], word), 0) + BACKOFF * chance) / (single.get(text[n - 1], 0) + BACKOFF)
            loss.append(-np.log(chance))
        out.append(np.mean(loss) if loss else 0.0)
    return out


def test_losses_equal_exact_counts_and_separate_domains(spark):
    texts = [" ".join(words(i, 80, 60 if i % 2 else 600)) for i in range(60)] + [None, "", " \n", "One", " ".join(f"z{word}" for word in words(1, 50_000, 50))]
    chosen = list(range(1, 50, 2))
    examples = spark.createDataFrame([(k,) for k in [*chosen, 1, None]], "doc_id long")
    got = {r.doc_id: r for r in cross_entropy_difference(documents(spark, texts).withColumnRenamed("lang", "score"), examples).collect()}
    assert len(got) == len(texts)
    for i in [0, 1, 2, 3, 51, 52, 60, 61, 62, 63]:
        assert np.allclose([got[i].target_loss, got[i].background_loss], brute_force(texts, chosen, i), atol=1e-9)
    unseen = [got[i].score for i in range(50, 60)]
    assert min(unseen[1::2]) > max(unseen[::2])


def test_rare_words_keep_their_own_counts_in_a_large_vocabulary(spark):
    """A million words that occur once must not make unseen words look known."""
    texts = [" ".join(f"w{k}" for k in range(i * 50_000, (i + 1) * 50_000)) for i in range(20)] + ["never seen before", "w1 w2 w3"]
    chosen = [0, 1]
    examples = spark.createDataFrame([(k,) for k in chosen], "doc_id long")
    got = {r.doc_id: r for r in cross_entropy_difference(documents(spark, texts), examples).collect()}
    for i in (0, 5, 20, 21):
        assert np.allclose([got[i].target_loss, got[i].background_loss], brute_force(texts, chosen, i), atol=1e-9)


def test_no_examples_and_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert len(cross_entropy_difference(documents(spark, ["a b", None]), none).collect()) == 2
    assert cross_entropy_difference(spark.createDataFrame([], SCHEMA), none).collect() == []


def test_ordered_hashes_survive_as_gaps():
    """Both ends of a share, neighbours and a share with a single hash come back unchanged."""
    begin, size = [3 << 53, 900 << 53], 1 << 53
    shares = [[0, 1, 2, 700, size - 1], [size - 1]]
    entries = np.array([start + place for start, share in zip(begin, shares) for place in share], np.uint64)
    packed = _gaps(entries, np.array([0, 5]))
    assert [_from_gaps(data).tolist() for data in packed] == shares


def test_texts_are_not_shuffled_to_find_the_examples(spark):
    """Examples beyond what the planner broadcasts must not bring whole texts into the plan's joins."""
    texts = documents(spark, [" ".join(words(i, 40)) for i in range(20)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    joined = []
    join = type(texts).join
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(texts), "join", lambda left, *rest, **named: joined.append(left.columns) or join(left, *rest, **named))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            got = {r.doc_id: r.target_loss for r in cross_entropy_difference(texts, texts.filter("doc_id < 5")).collect()}
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert joined and not any("text" in columns for columns in joined)
    assert len(got) == 20
