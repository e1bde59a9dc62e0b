"""Backtest of the saved forecast models on months they never saw, to decide when to retrain."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numeric import round_half_even
from marquee.operators import cleaning, forecast, learn
from marquee.operators.forecast import HOUR_KEY
from marquee.plans import learning
from marquee.plans.workspace import Workspace
from marquee.session import cut, work_dir
from marquee.settings import ForecastParams
from marquee.sources import workbooks as wb
from marquee.sources.sinks import replaced, write_report

FOLDER = "holdout"


class HourlyActuals(NamedTuple):
    """What happened: features and revenue of every scheduled hour, and units of those with food sales."""

    features: DataFrame
    revenue: DataFrame
    demand: DataFrame
    units: DataFrame


def hourly_actuals(ws: Workspace, folder: str = FOLDER) -> HourlyActuals:
    """The training frames' rules applied to the listed exports of another folder."""
    sessions = ws.session_rows.join(wb.listed_files(ws.workbooks, "sessions", [folder]), "source_file", "left_semi")
    schedule = cleaning.clean_forecast_schedule(wb.read_schedule_table(sessions, [folder]))
    features = ws._keep(forecast.schedule_features(forecast.expand_run_hours(schedule)))
    ledger = ws._keep(cleaning.clean_forecast_ledger(ws.positional((folder,))))
    revenue = forecast.revenue_frame(features, forecast.ledger_hour_revenue(ledger))
    return HourlyActuals(features, revenue, forecast.demand_frame(revenue, forecast.demand_summary(ledger)), forecast.class_demand(ledger))


def predicted_hours(revenue_model: PipelineModel, class_models: dict[str, PipelineModel], features: list[str],
                    actuals: HourlyActuals) -> DataFrame:
    """``site, session_date, hour, target, actual, predicted``: revenue unrounded, units in whole numbers.

    Class models get the predicted revenue in whole dollars, as in a forecast of the plan.
    """
    hours = learn.wide_frame(actuals.revenue, actuals.features, features).withColumnRenamed("revenue", "actual")
    hours = (revenue_model.transform(hours).drop("features").withColumnRenamed("prediction", "predicted")
             .withColumn("revenue", round_half_even(F.col("predicted"))))
    hours = hours.join(actuals.demand.select(*HOUR_KEY, F.lit(True).alias("has_demand")), HOUR_KEY, "left")
    hours = cut(hours)
    units = actuals.units.select("site", F.col("sale_date").alias("session_date"), "hour", F.col("item_class").alias("target"),
                                 F.col("units").alias("actual"))
    classes = (learn.scored_targets(hours.where("has_demand"), class_models, HOUR_KEY).join(units, [*HOUR_KEY, "target"], "left")
               .select(*HOUR_KEY, "target", F.coalesce("actual", F.lit(0.0)).alias("actual"), round_half_even(F.col("prediction")).alias("predicted")))
    return hours.select(*HOUR_KEY, F.lit("revenue").alias("target"), "actual", "predicted").unionByName(classes)


def monthly_errors(predictions: DataFrame, training_means: dict[str, float], band: float = ForecastParams().band) -> DataFrame:
    """Totals and errors per month and target, beside the error of always predicting the training mean."""
    means = predictions.sparkSession.createDataFrame(list(training_means.items()), "target string, mean double")
    actual, predicted = F.col("actual"), F.col("predicted")
    within = F.abs(predicted - actual) <= band * F.abs(actual)
    return (predictions.join(means, "target").groupBy(F.trunc("session_date", "month").alias("month"), "target")
            .agg(F.count("*").alias("rows"), F.sum(actual).alias("actual_total"), F.sum(predicted).alias("predicted_total"),
                 F.sqrt(F.avg((actual - F.col("mean")) ** 2)).alias("baseline_rmse"), F.avg(F.abs(actual - predicted)).alias("mae"),
                 F.sqrt(F.avg((actual - predicted) ** 2)).alias("rmse"), F.avg(within.cast("double")).alias("within_10pct")))


def backtest_holdout_forecasts_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write monthly errors of the saved models on the holdout exports, and the features they lack or gain there.

    Models that an earlier session saved for the training data are loaded, and only fitted
    where there are none. The holdout never changes them.
    """
    ws = Workspace.shared(spark, data_dir)
    saved = learning.saved_models(ws)
    actuals = hourly_actuals(ws)
    write_report(forecast.align_features(ws.train_features, actuals.features).where(F.col("status") != "kept"),
                 f"{out_dir}/reports/feature_drift", "schedule features added or dropped")
    revenue_model, manifest = saved["revenue"]
    classes = {c: model for c, (model, _) in saved.items() if c != "revenue"}
    predictions = predicted_hours(revenue_model, classes, manifest["features"], actuals)
    errors = monthly_errors(predictions, {target: m["training_mean"] for target, (_, m) in saved.items()})
    return replaced(errors, f"{out_dir}/monthly_errors")


def backtest_holdout_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_holdout_forecasts_job(spark, data_dir, work_dir(spark, "backtest"))
