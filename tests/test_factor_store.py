"""The factor store when several contexts ask for the same audience."""

from marquee.functions.dates import whole_hour
from marquee.operators.learn import AlsParams, als_factors, basket_ids


def test_contexts_with_equal_criteria_get_full_factors(spark, tmp_path):
    rows = [(context, level, "site_1", f"2024-01-{day:02d} 10:00:00", f"{level} {item}", float(1 + (day * item) % 3))
            for context in (1, 2, 3) for level in ("class", "product") for day in range(1, 15) for item in range(4)]
    interactions = spark.createDataFrame(
        rows, "context_id bigint, level string, site string, timestamp string, item string, rating double"
    ).selectExpr("context_id", "level", "site", "cast(timestamp as timestamp_ntz) timestamp", "item", "rating")
    keys = spark.createDataFrame([(1, "same"), (2, "same"), (3, "other")], "context_id bigint, context_key string")
    params = AlsParams(max_iter=2)
    for _ in range(2):  # the second call reads the store
        got = als_factors(spark, interactions, keys, str(tmp_path), params).collect()
        assert len(got) == 3 * 2 * 4 == len({(r.context_id, r.level, r.item) for r in got})
        by_context = {c: {(r.level, r.item): r.factors for r in got if r.context_id == c} for c in (1, 2)}
        assert by_context[1] == by_context[2]


def test_hours_that_are_no_hours(spark):
    cells = spark.createDataFrame([("17",), ("9.0",), ("inf",), ("99999999999",), ("Result",), (None,)], "cell string")
    assert [r[0] for r in cells.coalesce(1).select(whole_hour(cells.cell)).collect()] == [17, 9, None, None, None, None]


def test_baskets_are_numbered_without_gaps(spark):
    rows = [(f"site_{site}", hour, item) for site in range(7) for hour in range(30) for item in ("a", "b")]
    ratings = spark.createDataFrame(rows, "site string, hour int, item string").selectExpr(
        "site", "timestamp_ntz '2024-01-01' + make_interval(0, 0, 0, 0, hour) timestamp", "item")
    got = basket_ids(ratings.repartition(5)).collect()
    users = {(r.site, r.timestamp): r.user for r in got}
    assert len(got) == len(rows) and [users[key] for key in sorted(users)] == list(range(7 * 30))
    assert basket_ids(ratings.limit(0)).collect() == []
