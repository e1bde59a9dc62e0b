"""Forecast-side queries: ledger targets, schedule features, training frames,
deterministic stand-in forecasts with their error reports, slices and stock plans.

The stand-in forecast (training mean per site, weekday and hour) makes every
report exactly checkable; ``marquee.plans.learning`` produces the same tables
from boosted-tree models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import forecast
from marquee.plans.workspace import Workspace
from marquee.settings import ForecastParams


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.shared(spark, data_dir)


def daily_reported_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.daily_reported_revenue(_ws(spark, data_dir).positional(("train",)))


def reconcile_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.reconcile_daily_revenue(_ws(spark, data_dir).positional(("train", "holdout")))


def ledger_hour_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).hour_revenue


def class_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).class_demand


def demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).demand_summary


def expand_run_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hours of the training schedule and of the plan."""
    ws = _ws(spark, data_dir)
    return ws.train_run_hours.unionByName(ws.plan_run_hours)


def schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly features of the training schedule and of the plan, told apart by ``folder``."""
    ws = _ws(spark, data_dir)
    return (ws.train_features.select(F.lit("train").alias("folder"), "*")
            .unionByName(ws.plan_features.select(F.lit("plan").alias("folder"), "*")))


def revenue_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).revenue_frame


def demand_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).demand_frame


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return forecast.align_features(ws.train_features, ws.plan_features)


def standin_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).standin_predictions


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).residuals


def revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.revenue_metrics(_ws(spark, data_dir).residuals)


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.class_metrics(_ws(spark, data_dir).residuals)


def accuracy_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.accuracy_band(_ws(spark, data_dir).residuals, ForecastParams().band)


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.sample_predictions(_ws(spark, data_dir).residuals, ForecastParams())


def product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).product_share


def filter_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return forecast.filter_forecast(ws.standin_predictions, ws.plan_hours, ForecastParams())


def forecast_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    params = ForecastParams()
    return forecast.forecast_kpis(forecast.filter_forecast(ws.standin_predictions, ws.plan_hours, params), params)


def class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.class_totals(_ws(spark, data_dir).standin_predictions, ForecastParams())


def hour_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.hour_breakdown(_ws(spark, data_dir).standin_predictions, ForecastParams())


def attribute_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.attribute_distribution(_ws(spark, data_dir).plan_run_hours, ForecastParams())


def class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.class_mix(_ws(spark, data_dir).standin_predictions)


def stock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    totals = forecast.class_totals(ws.standin_predictions, ForecastParams())
    return forecast.stock_plan(totals, ws.product_share)
