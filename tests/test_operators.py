"""Boundary cases of the operators, worked out by hand, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marquee.operators import cleaning, forecast, hourly, mining, segments

T = dt.datetime


def _ledger(spark, rows):
    cols = ["source_file", "row_no", "transaction_date", "transaction_hour", "combo_indicator", "combo_item",
            "item_class", "vista_item", "quantity_text", "price_text"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in cols))


def test_quantity_coercion(spark):
    f = "train/site_001/f.xlsx"
    rows = [(f, i, "01.02.2024", "10", None, None, "POPCORN", "BOX", q, "5")
            for i, q in enumerate([None, "0", "-2", "2.9"])]
    got = cleaning.sales_lines_unpriced(_ledger(spark, rows)).orderBy("row_no").select("quantity").collect()
    assert [r[0] for r in got] == [1, 1, 1, 2]


def test_price_cascade(spark):
    f = "train/site_001/f.xlsx"
    spec = [("DRINKS", "COLA", "2", "10.00"), ("DRINKS", "COLA", "1", "7.00"), ("DRINKS", "COLA", "3", None),
            ("DRINKS", "COLA NO ICE", "1", "0"), ("DRINKS", "JUICE", "1", "8.00"), ("DRINKS", "WATER", "1", "9.00"),
            ("DRINKS", "TEA", "1", None), ("FOOD - VJUNIOR", "MEAL", "1", "12.00"), ("POPCORN", "BOX", "2", None)]
    rows = [(f, i, "01.02.2024", "10", None, None, c, p, q, pr) for i, (c, p, q, pr) in enumerate(spec)]
    got = cleaning.impute_prices(cleaning.sales_lines_unpriced(_ledger(spark, rows))).orderBy("row_no").collect()
    assert [r["price_aud"] for r in got] == [10, 7, 15, 5, 8, 9, 6, 12, 13]
    assert [r["price_source"] for r in got] == ["given", "given", "product", "base_name", "given", "given",
                                                "class_median", "given", "global_median"]


def test_chips_median_counts_earlier_fills(spark):
    f = "train/site_001/f.xlsx"
    spec = [("SNACK - CHIPS", "A", "1", "4"), ("SNACK - CHIPS", "B", "1", "6"), ("SNACK - CHIPS", "C", "1", None)]
    rows = [(f, i, "01.02.2024", "10", None, None, c, p, q, pr) for i, (c, p, q, pr) in enumerate(spec)]
    got = cleaning.impute_prices(cleaning.sales_lines_unpriced(_ledger(spark, rows))).orderBy("row_no").collect()
    assert got[2]["price_aud"] == 5 and got[2]["price_source"] == "chips_median"


def test_duration_categories(spark):
    df = spark.createDataFrame([(m,) for m in [89, 90, 120, 121, 160, 161]], "m int")
    got = df.select(cleaning.basket_duration_category(F.col("m")).alias("b"),
                    cleaning.forecast_duration_category(F.col("m")).alias("f")).collect()
    assert [r.b for r in got] == ["short", "short", "short", "medium", "medium", "long"]
    assert [r.f for r in got] == ["Short", "Medium", "Long", "Long", "Long", "Long"]


def test_slots(spark):
    df = spark.createDataFrame([(T(2024, 1, 1, h),) for h in [8, 9, 18, 21, 22]], "ts timestamp_ntz")
    got = [r[0] for r in df.select(cleaning.slot_of(F.col("ts"))).collect()]
    assert got == [None, "morning", "evening_3", "night_6", None]


def _screenings(spark, rows):
    return spark.createDataFrame(
        [("train/site_001/s.xlsx", i, "site_001", ts, "English", "ACTION", "M", a, d, "short", "evening_3")
         for i, (ts, d, a) in enumerate(rows)],
        "source_file string, row_no bigint, site string, timestamp timestamp_ntz, language string, genre string, "
        "rating string, admits bigint, duration_min int, duration_category string, slot string")


def test_occupancy_by_hour(spark):
    s = _screenings(spark, [(T(2024, 1, 1, 18), 120, 10), (T(2024, 1, 1, 19), 90, 30)])
    got = hourly.hourly_occupancy(hourly.expand_occupancy(s)).orderBy("timestamp").collect()
    assert [r.timestamp.hour for r in got] == [17, 18, 19, 20]
    assert [r.total_admits for r in got] == [10, 40, 40, 30]
    assert [r.avg_duration_min for r in got] == [0, 120, 97.5, 90]


def test_zero_runtime_gives_arrival_hour_only(spark):
    s = _screenings(spark, [(T(2024, 1, 1, 18), 0, 5)])
    got = hourly.expand_occupancy(s).collect()
    assert [(r.hour.hour, r.in_show) for r in got] == [(17, False)]


def test_run_hours_do_not_wrap(spark):
    sched = spark.createDataFrame(
        [("plan/site_001/p.xlsx", 1, "site_001", dt.date(2025, 4, 1), 23, "English", "ACTION", "M", 120, "Long",
          10, "ok")],
        "source_file string, row_no bigint, site string, session_date date, session_hour int, language string, "
        "genre string, rating string, duration_min int, duration_category string, admits bigint, status string")
    got = forecast.expand_run_hours(sched).orderBy("position").collect()
    assert [(r.hour, r.admits) for r in got] == [(23, 10), (24, 0), (25, 0)]
    assert got[1].language is None


def test_recency_tiers(spark):
    newest = T(2024, 12, 31, 12)
    ages = [91, 92, 183, 366, 731]
    df = spark.createDataFrame([("s", newest - dt.timedelta(days=a)) for a in ages] + [("s", newest)],
                               "site string, timestamp timestamp_ntz")
    got = {r.age_days: r.recency for r in segments.recency_weights(df).collect()}
    assert [got[a] for a in ages] == [1.0, 0.8, 0.6, 0.4, 0.2]
    observed = segments.recency_weights(df, tiers=((float("inf"), 0.2),)).collect()
    assert {r.recency for r in observed} == {0.2}


def test_basket_weights(spark):
    sel = spark.createDataFrame([(1, "s", T(2024, 1, 1, h)) for h in range(4)],
                                "context_id bigint, site string, timestamp timestamp_ntz")
    contents = spark.createDataFrame([("s", T(2024, 1, 1, h), u, ["POPCORN"]) for h, u in enumerate([2, 3, 5, 50])],
                                     "site string, timestamp timestamp_ntz, units bigint, items array<string>")
    rec = spark.createDataFrame([("s", T(2024, 1, 1, h), r) for h, r in enumerate([0.2, 0.2, 0.5, 1.0])],
                                "site string, timestamp timestamp_ntz, recency double")
    w = mining.basket_weights(mining.weighted_baskets(sel, contents, rec, 8)).orderBy("timestamp").collect()
    assert [(r.timestamp.hour, r.weight) for r in w] == [(1, 1), (2, 2), (3, 8)]


def _baskets(spark, spec):
    rows = []
    n = 0
    for items, times in spec:
        for _ in range(times):
            rows.append((1, "s", T(2024, 1, 1) + dt.timedelta(hours=n), sorted(items), 1))
            n += 1
    return spark.createDataFrame(rows, "context_id bigint, site string, timestamp timestamp_ntz, "
                                       "items array<string>, weight int")


def test_rule_metrics(spark):
    b = _baskets(spark, [(["A", "B"], 3), (["A"], 1), (["C"], 4)])
    rules = mining.association_rules(mining.frequent_itemsets(b), min_confidence=0.05, min_lift=1.2)
    got = {(tuple(r.antecedents), tuple(r.consequents)): r for r in rules.collect()}
    ab = got[(("A",), ("B",))]
    assert (ab.support, ab.confidence, ab.lift, ab.leverage, ab.conviction) == pytest.approx(
        (0.375, 0.75, 2.0, 0.1875, 2.5))
    ba = got[(("B",), ("A",))]
    assert ba.confidence == 1.0 and ba.conviction is None


def test_weighted_itemsets_equal_fpgrowth_on_repeated_rows(spark):
    from pyspark.ml.fpm import FPGrowth
    import random
    rnd = random.Random(7)
    classes = ["A", "B", "C", "D", "E"]
    rows = []
    for i in range(60):
        items = sorted(rnd.sample(classes, rnd.randint(1, 4)))
        rows.append((1, "s", T(2024, 1, 1) + dt.timedelta(hours=i), items, rnd.randint(1, 4)))
    b = spark.createDataFrame(rows, "context_id bigint, site string, timestamp timestamp_ntz, items array<string>, "
                                    "weight int")
    mine = {tuple(r.itemset): r.support for r in mining.frequent_itemsets(b, min_support=0.05).collect()}
    repeated = b.select(F.explode(F.array_repeat("items", F.col("weight"))).alias("items"))
    total = repeated.count()
    model = FPGrowth(itemsCol="items", minSupport=0.05).fit(repeated)
    theirs = {tuple(sorted(r.items)): r.freq / total for r in model.freqItemsets.collect()}
    assert set(mine) == set(theirs)
    for k, v in mine.items():
        assert v == pytest.approx(theirs[k])


def test_support_never_rises_as_a_set_grows(spark):
    b = _baskets(spark, [(["A", "B", "C"], 5), (["A", "B"], 3), (["B", "C"], 2), (["A"], 2)])
    sets = {frozenset(r.itemset): r.support for r in mining.frequent_itemsets(b).collect()}
    for s, v in sets.items():
        for t, w in sets.items():
            if s < t:
                assert w <= v


def test_stock_rounding(spark):
    totals = spark.createDataFrame([("s", "POPCORN", 5)], "site string, item_class string, units bigint")
    shares = spark.createDataFrame([("POPCORN", "A", 50.0), ("POPCORN", "B", 50.0)],
                                   "item_class string, product_name string, percentage double")
    assert [r.quantity for r in forecast.stock_plan(totals, shares).collect()] == [2, 2]


def test_error_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "actual double, predicted double")
    m = forecast.error_metrics(df).collect()[0]
    assert (m.mae, m.rmse, m.r2) == pytest.approx((2 / 3, math.sqrt(4 / 3), -1.0))
    const = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "actual double, predicted double")
    assert forecast.error_metrics(const).collect()[0].r2 == 1.0
