"""Chart summaries and sampling checked against brute-force computations on rows built here."""

import datetime as dt
import math

import numpy as np
import pytest

from marquee.operators import forecast, recommend, reports

VALUES = [0.1, 0.35, 0.35, 0.5, 0.72, 0.9, 0.91, None, -0.2, 0.6]


def _scores(spark):
    return spark.createDataFrame([(v,) for v in VALUES], "s double")


def test_histogram_bins(spark):
    got = {r.bin: r for r in reports.score_histogram(_scores(spark), "s", 20).collect()}
    vals = np.array([v for v in VALUES if v is not None])
    lo, hi = vals.min(), vals.max()
    w = (hi - lo) / 20
    expected = [0] * 20
    for v in vals:
        expected[min(int(math.floor((v - lo) / w)) + 1, 20) - 1] += 1
    assert [got[i]["count"] for i in range(1, 21)] == expected
    assert got[1].lower == pytest.approx(lo) and got[20].upper == pytest.approx(hi)


def test_density_matches_brute_force(spark):
    vals = np.array([v for v in VALUES if v is not None])
    n = len(vals)
    h = vals.std(ddof=1) * n ** (-0.2)
    xs = np.linspace(vals.min() - 3 * h, vals.max() + 3 * h, 200)
    dens = np.array([np.exp(-0.5 * ((x - vals) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi)) for x in xs])
    got = sorted(reports.score_density(_scores(spark), "s", 200).collect(), key=lambda r: r.point)
    assert len(got) == 200
    peak = dens.max()
    for r, x, d in zip(got, xs, dens):
        assert r.x == pytest.approx(x)
        assert abs(r.density - d) <= max(0.001 * d, 0.001 * peak)


def test_density_needs_two_distinct_values(spark):
    df = spark.createDataFrame([(0.5,), (0.5,)], "s double")
    assert reports.score_density(df, "s").count() == 0


def test_quartiles_interpolate_and_order_by_median(spark):
    rows = [("A", v) for v in [0.1, 0.2, 0.3, 0.4]] + [("B", v) for v in [0.05, 0.06]] + [("C", 0.9)]
    df = spark.createDataFrame(rows, "partner_class string, product_score double")
    got = {r.partner_class: r for r in reports.score_quartiles(df).collect()}
    a = np.array([0.1, 0.2, 0.3, 0.4])
    assert (got["A"].q1, got["A"].median, got["A"].q3) == pytest.approx(tuple(np.percentile(a, [25, 50, 75])))
    assert [p for p, _ in sorted((r.order, r.partner_class) for r in got.values())] == [1, 2, 3]
    assert got["B"].order == 1 and got["C"].order == 3


def test_busy_quartile_chart_keeps_seven_most_frequent(spark):
    rows = [(f"P{i:02d}", 0.01 * j) for i in range(12) for j in range(i + 1)]
    df = spark.createDataFrame(rows, "partner_class string, product_score double")
    kept = {r.partner_class for r in reports.score_quartiles(df).collect()}
    assert kept == {f"P{i:02d}" for i in range(5, 12)}


def test_similar_items_are_the_top_of_the_cosines(spark):
    vecs = spark.createDataFrame(
        [(1, "class", f"I{i}", [float(i % 3), float(i % 5), 1.0]) for i in range(12)],
        "context_id bigint, level string, item string, vector array<double>")
    cos = recommend.item_cosine(vecs)
    got = recommend.similar_items(vecs, 4, block_items=3).collect()
    all_pairs = {}
    for r in cos.collect():
        all_pairs.setdefault(r.item_a, []).append((-r.cosine, r.item_b))
    for item, cands in all_pairs.items():
        expected = [b for _, b in sorted(cands)[:4]]
        mine = [r.neighbour for r in sorted((r for r in got if r.item == item), key=lambda r: r.rank)]
        assert mine == expected


def test_sample_is_repeatable_without_replacement(spark):
    base = dt.date(2024, 10, 1)
    rows = [("s", base + dt.timedelta(days=d), h, t, 1.0, 1.0, 0.0)
            for d in range(30) for h in range(9, 20) for t in ("revenue", "POPCORN")]
    df = spark.createDataFrame(rows, "site string, session_date date, hour int, target string, actual double, "
                                     "predicted double, residual double")
    one = forecast.sample_predictions(df).collect()
    two = forecast.sample_predictions(df).collect()
    assert sorted(one) == sorted(two)
    counts = {}
    for r in one:
        counts[r.target] = counts.get(r.target, 0) + 1
    assert counts == {"revenue": 200, "POPCORN": 100}
    assert len(set(one)) == len(one)
