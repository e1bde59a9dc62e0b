"""Forecast models: saved once, found by later sessions, and judged on months they never saw."""

import datetime as dt
import math

import pytest
from exports import day, sales_file, session_file, write_folder
from marquee.operators import learn
from marquee.plans import backtest
from marquee.plans.workspace import Workspace

SMALL_TREES = learn.TreeParams(max_iter=2, max_depth=2, min_instances_per_node=1)


def test_monthly_errors(spark):
    rows = [("2025-01-03", "revenue", 100.0, 110.0), ("2025-01-31", "revenue", 50.0, 20.0), ("2025-02-01", "revenue", 10.0, 10.0),
            ("2025-01-03", "POPCORN", 0.0, 3.0)]
    predictions = spark.createDataFrame(rows, "session_date string, target string, actual double, predicted double")
    predictions = predictions.withColumn("session_date", predictions.session_date.cast("date"))
    got = {(str(r.month), r.target): tuple(r)[2:] for r in backtest.monthly_errors(predictions, {"revenue": 70.0, "POPCORN": 4.0}).collect()}
    assert got["2025-01-01", "revenue"] == pytest.approx((2, 150, 130, math.sqrt((900 + 400) / 2), 20, math.sqrt(500), 0.5))
    assert got["2025-02-01", "revenue"] == (1, 10, 10, 60, 0, 0, 1)
    assert got["2025-01-01", "POPCORN"] == (1, 0, 3, 4, 3, 3, 0)


def exports(spark, folder, holdout_price="8"):
    """Three months of training, and a holdout with a stray schedule; revenue follows the admits."""
    lines, screenings = [], []
    for n in range(90):
        date, admits = day(dt.date(2024, 7, 1) + dt.timedelta(days=n)), 10 + 10 * (n % 3)
        screenings.append((date, 12, "English", "DRAMA", "M", 59, admits))
        lines += [(date, "12", "POPCORN", "BOX", str(admits), str(2 * admits)), (date, "12", "VREWARDS", "CARD", "1", "1")]
    later = [("05.01.2025", "12", "POPCORN", "BOX", "30", "60"), ("06.02.2025", "12", "VREWARDS", "CARD", "1", holdout_price)]
    shows = [("05.01.2025", 12, "English", "DRAMA", "M", 59, 30), ("06.02.2025", 12, "English", "OPERA", "M", 59, 10)]
    return write_folder(
        spark, folder,
        sales_file("train/site_001/Inventory Transaction Data 2024.xlsx", lines)
        + sales_file("holdout/site_001/Inventory Transaction Data Jan 2025.xlsx", later),
        session_file("train/site_001/Movie_sessions.xlsx", screenings)
        + session_file("holdout/site_001/Movie_sessions_Jan2025.xlsx", shows)
        + session_file("holdout/site_001/Movie_sessions_Jan2025 (draft).xlsx", [("07.03.2025", 12, "English", "DRAMA", "M", 59, 30)]))


def test_later_sessions_score_without_fitting(spark, tmp_path, monkeypatch, fresh_stores):
    monkeypatch.setattr(learn, "TreeParams", lambda: SMALL_TREES)
    folder = exports(spark, tmp_path / "data")
    first = sorted(backtest.backtest_holdout_forecasts_job(spark, folder, str(tmp_path / "first")).collect())
    assert [(str(r.month)[:7], r.target, r.rows, r.actual_total) for r in first] == [
        ("2025-01", "POPCORN", 1, 30.0), ("2025-01", "revenue", 1, 60.0), ("2025-02", "revenue", 1, 8.0)]
    assert all(r.mae <= r.rmse + 1e-9 and 0 <= r.within_10pct <= 1 for r in first)
    assert first[1].baseline_rmse == pytest.approx(60 - 41)  # mean of 21, 41 and 61
    drift = {r.feature: r.status for r in spark.read.parquet(str(tmp_path / "first/reports/feature_drift")).collect()}
    assert drift == {"Genre_OPERA": "dropped"}

    def refuse(*_):
        raise AssertionError("a saved model is fitted again")

    monkeypatch.setattr(learn, "regressor_pipeline", refuse)
    Workspace.forget()
    place = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(place.rsplit("/", 1)[0])  # what a new session does
    assert spark.sparkContext.getCheckpointDir() != place
    changed = exports(spark, tmp_path / "data", holdout_price="9")
    again = sorted(backtest.backtest_holdout_forecasts_job(spark, changed, str(tmp_path / "again")).collect())
    assert again[:2] == first[:2] and (again[2].actual_total, again[2].predicted_total) == (9.0, first[2].predicted_total)
