import numpy as np
import pytest
from marquee.llm.whitening import whitened_embeddings, whitening_report

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(n, width=12):
    rng = np.random.default_rng(n)
    return (rng.normal(size=(n, width)) @ rng.normal(size=(width, width)) * 0.1).astype(np.float32)


def table(spark, lists):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 0)
                                  for i, v in enumerate(lists)], SCHEMA).repartition(3)


def dense(x):
    """Variances and unit directions by falling variance, from the whole matrix at once."""
    y = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(y.T @ y / len(x))
    return y, variances[::-1], directions[:, ::-1]


def test_equals_the_dense_computation(spark):
    good = vectors(300)
    good[100:200] = good[7]  # a vector that a third of all rows share
    bad = [None, [], [None] * 12, [*good[0][:11], None], [*good[0][:11], np.nan], [np.inf, *good[0][1:]], good[0][:5]]
    rows = {r.vec_id: r for r in whitened_embeddings(table(spark, [*good, *bad]), components=5).collect()}
    assert sorted(rows) == list(range(300))
    x = np.floor(64 * good.astype(float)) + 1_000_000
    y, variances, directions = dense(x)
    whole = x.astype(int)
    deviation = ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    got = np.array([rows[i].whitened for i in range(300)])
    want = y @ directions[:, :5] / np.sqrt(variances[:5])
    want *= np.sign((got * want).sum(axis=0))
    assert np.abs(got - want).max() < 1e-9
    assert [rows[i].deviation for i in range(300)] == deviation.tolist()
    assert np.allclose(rows[0].explained, variances[:5] / variances.sum(), rtol=1e-9)
    assert {r.n for r in rows.values()} == {300} and 0 <= rows[0].identity_error < 1e-9


def test_distinct_vectors_can_count_once(spark):
    good = vectors(50)
    once, repeated = (whitened_embeddings(table(spark, lists), 3, count_copies=False) for lists in (good, [*good, *[good[0]] * 30]))
    want = {r.vec_id: np.abs(r.whitened) for r in once.collect()}
    got = repeated.collect()
    assert len(got) == 80 and all(r.n == 50 for r in got)
    for row in got:
        assert np.allclose(np.abs(row.whitened), want[row.vec_id if row.vec_id < 50 else 0], atol=1e-9)


def test_components_without_variance_are_left_out(spark):
    flat = vectors(40)
    flat[:, 3:] = flat[:, :1]
    rows = whitened_embeddings(table(spark, flat)).collect()
    assert len(rows) == 40 and {len(r.whitened) for r in rows} == {3}
    assert rows[0].identity_error < 1e-6


@pytest.mark.parametrize("lists", [[], [None, []], [[0.5, 0.25]], [[0.5, 0.25]] * 4])
def test_nothing_to_whiten(spark, lists):
    assert whitened_embeddings(table(spark, lists)).collect() == []


def test_report_has_a_row_per_component(spark, tmp_path):
    table(spark, [*vectors(90, 40), None]).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = whitening_report(spark, str(tmp_path)).collect()
    assert len(rows) == 90 * 32
    assert {r.component for r in rows} == set(range(1, 33))
    first = np.array([r.whitened for r in rows if r.component == 1])
    assert abs(first.mean()) < 1e-9 and abs((first ** 2).mean() - 1) < 1e-9
