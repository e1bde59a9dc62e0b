"""A caller's own question: every part of it counts, and its bundles are written."""

import datetime as dt
from dataclasses import replace

import pytest
from exports import day, sales_file, session_file, write_folder
from marquee.operators import learn
from marquee.plans.requests import ForecastQuestion, PairingQuestion, asked_hours, recommend_on_request_job, summed_forecast
from pyspark.sql import functions as F

CHIPS, WATER, ICE = "SNACK - CHIPS", "DRINKS", "ICE CREAMS - OTHER"
BASE = PairingQuestion(" popcorn", {"genre": ["drama ", "WAR"]}, min_support=0.05, min_confidence=0.1, min_lift=0.5, rank_by="lift",
                       bundle=(1, 1))


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    """Drama hours sell popcorn with drinks, mostly long ago; war hours with chips, ice cream and drinks lately."""
    folder = tmp_path_factory.mktemp("asked")
    lines, screenings = [], []
    for n in range(60):
        genre, classes, date = [("DRAMA", ["POPCORN", WATER], dt.date(2023, 1, 1)), ("DRAMA", ["POPCORN", CHIPS, ICE], dt.date(2023, 2, 1)),
                                ("WAR", ["POPCORN", CHIPS, ICE, WATER], dt.date(2024, 6, 1)), ("WAR", [WATER], dt.date(2024, 7, 1)),
                                ("HORROR", ["POPCORN", ICE], dt.date(2024, 8, 1)), ("HORROR", [CHIPS], dt.date(2024, 9, 1))][n % 6]
        date = day(date + dt.timedelta(days=n // 6))
        screenings.append((date, 12, "English", genre, "M", 59, 10))
        lines += [(date, "12", c, f"{c} {size}", str(k + 1), "5") for c in classes for k, size in enumerate(("BIG", "SMALL", "TINY")) if (n + k) % 5]
    data = write_folder(spark, folder / "data", sales_file("train/site_001/Inventory Transaction Data 2024.xlsx", lines),
                        session_file("train/site_001/Movie_sessions.xlsx", screenings))
    fit = learn.fit_als
    learn.fit_als = lambda ratings, rank, params: fit(ratings, 3, learn.AlsParams(max_iter=2))
    count = iter(range(100))

    def run(**changes):
        out = str(folder / f"out{next(count)}")
        rows = recommend_on_request_job(spark, data, replace(BASE, **changes), out).collect()
        bundles = spark.read.parquet(f"{out}/bundles").collect()
        return sorted(rows, key=lambda r: (r.class_rank or 0, r.sku_rank or 0)), sorted(bundles, key=lambda r: r["rank"])

    yield run
    learn.fit_als = fit


def partners(rows):
    return {r.partner_class: (r.partner_support, r.partner_confidence, r.partner_lift) for r in rows}


def test_every_part_of_the_question_counts(answer):
    rows, bundles = answer()
    base = partners(rows)
    assert set(base) == {CHIPS, WATER, ICE} and {r.target_class for r in rows} == {"POPCORN"} and {r.status for r in rows} == {"ok"}
    lifts = [r.partner_lift for r in rows]
    assert lifts == sorted(lifts, reverse=True)
    assert {b["shape"] for b in bundles} == {"1->1"} and len(bundles) == 10
    assert partners(answer(audience={"Genre": ["drama"]})[0]) != base
    assert partners(answer(audience={})[0]) != base
    assert partners(answer(recency=False)[0]) != base
    assert answer(min_lift=lifts[0] + 1e-6)[0][0].status == "no_partners"
    assert answer(min_support=0.9)[0][0].status == "no_partners"
    assert answer(min_confidence=1.01)[0][0].status == "no_partners"
    by_support = [r.partner_support for r in answer(rank_by="support")[0]]
    assert by_support == sorted(by_support, reverse=True)
    fewer, _ = answer(partners=1, products=2)
    assert [(r.partner_class, r.sku_rank) for r in fewer] == [(rows[0].partner_class, 1), (rows[0].partner_class, 2)]
    assert set(partners(answer(target=CHIPS.lower())[0])) == {"POPCORN", WATER, ICE}
    shaped = answer(bundle=(2, 2), bundles=3)[1]
    assert [b["rank"] for b in shaped] == [1, 2, 3] and all(b.combo_base_items.count(", ") == b.combo_add_on_items.count(", ") == 1 for b in shaped)


def test_questions_without_an_answer(answer):
    for changes, status in (({"target": "nachos"}, "no_partners"), ({"audience": {"Genre": ["opera"]}}, "unmatched"),
                            ({"audience": {"Genre": ["drama"], "Language": ["Hindi"]}}, "unmatched")):
        rows, bundles = answer(**changes)
        assert [(r.status, r.partner_class, r["product"]) for r in rows] == [(status, None, None)]
    assert bundles == []


HOURS = [("s1", "2025-04-11", 12, 10), ("s1", "2025-04-11", 13, 20), ("s1", "2025-04-12", 12, 30), ("s2", "2025-04-12", 20, 40), ("s2", "2025-04-13", 21, 50)]


def planned(spark, rows, columns):
    return spark.createDataFrame(rows, f"site string, session_date string, hour int, {columns}").withColumn("session_date", F.col("session_date").cast("date"))


def test_each_bound_of_a_forecast_question(spark):
    hours = planned(spark, HOURS, "total_admits long")
    screenings = planned(spark, [("s1", "2025-04-11", 12, "Drama ", "English"), ("s1", "2025-04-12", 12, "DRAMA", "Hindi"),
                                 ("s1", "2025-04-12", 12, "WAR", "ENGLISH"), ("s2", "2025-04-12", 20, "WAR", None)], "genre string, language string")

    def asked(**bounds):
        return sorted(r.total_admits for r in asked_hours(hours, screenings, ForecastQuestion(**bounds)).collect())

    assert asked() == [10, 20, 30, 40, 50]
    assert asked(sites=["s2"]) == [40, 50]
    assert asked(first_date="2025-04-12") == [30, 40, 50] and asked(last_date="2025-04-12") == [10, 20, 30, 40]
    assert asked(first_hour=13) == [20, 40, 50] and asked(last_hour=12) == [10, 30]
    assert asked(genres=[" drama"]) == [10, 30] and asked(languages=["english"]) == [10, 30]
    assert asked(genres=["war"], languages=["hindi"]) == [30]  # different screenings of one hour


def test_sums_over_the_asked_hours(spark):
    hours = planned(spark, HOURS[:4], "total_admits long")
    revenue = planned(spark, [(*key, 100 * admits) for *key, admits in HOURS], "total_session_revenue long")
    units = planned(spark, [(*key, c, admits) for *key, admits in HOURS for c in ("POPCORN", "DRINKS")], "item_class string, units long")
    rows = summed_forecast(hours, revenue, units, [" popcorn ", "Nachos"]).collect()
    assert sorted(map(tuple, rows), key=str) == [("s1", "NACHOS", 3, 60, 6000, None), ("s1", "POPCORN", 3, 60, 6000, 60),
                                                 ("s2", "NACHOS", 1, 40, 4000, None), ("s2", "POPCORN", 1, 40, 4000, 40)]
    assert sorted((r.site, r.item_class, r.units) for r in summed_forecast(hours, revenue, units, []).collect()) == [
        ("s1", "DRINKS", 60), ("s1", "POPCORN", 60), ("s2", "DRINKS", 40), ("s2", "POPCORN", 40)]
