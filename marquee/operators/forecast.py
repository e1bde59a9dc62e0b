"""Forecast-side tables: ledger targets, schedule features, training frames,
stand-in predictions, error metrics, forecast slices and stock plans.

Schedule features are kept long, (site, date, hour, feature, value); only model
fitting pivots them, over the saved feature vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


from marquee.functions.dates import day_first_date, monday_zero_weekday
from marquee.functions.numeric import cents, dollars, r2_score, round_half_even
from marquee.functions.text import as_double
from marquee.operators.cleaning import site_of
from marquee.settings import BASKET_CLASSES, ForecastParams

HOUR_KEY = ["site", "session_date", "hour"]
TOTAL_ADMITS = "Total Admits"


def subtotal_rows(positional: DataFrame) -> DataFrame:
    """The ledger's own daily subtotal rows ('Result' in the hour cell)."""
    return positional.where(F.col("transaction_date").isNotNull()
                            & (F.col("transaction_date") != "Overall Result")
                            & F.coalesce(F.lower(F.col("transaction_hour")).contains("result"), F.lit(False)))


def daily_reported_revenue(positional: DataFrame) -> DataFrame:
    return subtotal_rows(positional).select(
        "source_file", "row_no", site_of(F.col("source_file")).alias("site"),
        day_first_date(F.col("transaction_date")).alias("report_date"),
        as_double(F.col("price_text")).alias("reported_revenue"),
        as_double(F.col("quantity_text")).alias("reported_units"))


def reconcile_daily_revenue(positional: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Each subtotal row against the sum of its file's lines of the same date text."""
    subs = subtotal_rows(positional)
    lines = (positional.where(F.col("transaction_date").isNotNull()
                              & ~F.coalesce(F.lower(F.col("transaction_hour")).contains("result"), F.lit(False)))
             .where(day_first_date(F.col("transaction_date")).isNotNull())
             .groupBy("source_file", "transaction_date")
             .agg(dollars(F.coalesce(F.sum(cents(as_double(F.col("price_text")))), F.lit(0))).alias("computed")))
    out = (subs.join(lines, ["source_file", "transaction_date"], "left")
           .select("source_file", "row_no", site_of(F.col("source_file")).alias("site"),
                   day_first_date(F.col("transaction_date")).alias("report_date"),
                   as_double(F.col("price_text")).alias("reported"),
                   F.coalesce(F.col("computed"), F.lit(0.0)).alias("computed")))
    diff = F.col("reported") - F.col("computed")
    return (out.withColumn("difference", diff)
            .withColumn("matches", F.coalesce(F.abs(diff) < F.lit(tolerance), F.lit(False))))


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("sale_date").isNotNull() & F.col("hour").isNotNull())


def ledger_hour_revenue(ledger: DataFrame) -> DataFrame:
    """Non-combo revenue of all classes per site, date and hour (sums in cents)."""
    return (_dated(ledger).groupBy("site", "sale_date", "hour")
            .agg(dollars(F.coalesce(F.sum(cents(F.col("line_total"))), F.lit(0))).alias("revenue")))


def class_demand(ledger: DataFrame) -> DataFrame:
    """Units per site, date, hour and food class: the per-class demand targets."""
    food = _dated(ledger).where(F.col("food_class") & F.col("item_class").isNotNull())
    return (food.groupBy("site", "sale_date", "hour", "item_class")
            .agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("units")))


def demand_summary(ledger: DataFrame) -> DataFrame:
    food = _dated(ledger).where(F.col("food_class"))
    return (food.groupBy("site", "sale_date", "hour")
            .agg(dollars(F.coalesce(F.sum(cents(F.col("line_total"))), F.lit(0))).alias("total_session_revenue"),
                 F.coalesce(F.sum(F.when(F.col("item_class").isNotNull(), F.col("units"))),
                            F.lit(0.0)).alias("total_units")))


def expand_run_hours(schedule: DataFrame) -> DataFrame:
    """Accepted screenings expanded to hours s .. s + runtime // 60 (no wrap past midnight)."""
    ok = schedule.where(F.col("status") == "ok")
    last = F.floor(F.col("duration_min") / F.lit(60)).cast("int")
    expanded = ok.select("source_file", "row_no", "site", "session_date", "session_hour", "admits", "language",
                         "genre", "rating", "duration_category",
                         F.posexplode(F.sequence(F.lit(0), last)).alias("position", "_offset"))
    first = F.col("position") == 0
    return expanded.select(
        "source_file", "row_no", "site", "session_date",
        (F.col("session_hour") + F.col("_offset")).alias("hour"), "position",
        F.when(first, F.col("admits")).otherwise(F.lit(0).cast("long")).alias("admits"),
        *[F.when(first, F.col(c)).alias(c) for c in ("language", "genre", "rating", "duration_category")])


def calendar(df: DataFrame, date_col: str = "session_date") -> DataFrame:
    return (df.withColumn("weekday", monday_zero_weekday(F.col(date_col)))
            .withColumn("month", F.month(F.col(date_col))))


FEATURE_PREFIXES = (("Lang_", "language"), ("Genre_", "genre"), ("Rating_", "rating"),
                    ("Duration_", "duration_category"))


def schedule_features(run_hours: DataFrame) -> DataFrame:
    """Long hourly features: 'Total Admits' always, attribute counts when above 0."""
    admits = (run_hours.groupBy(*HOUR_KEY)
              .agg(F.sum("admits").alias("value"))
              .withColumn("feature", F.lit(TOTAL_ADMITS)))
    entries = F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(p), F.col(c))) for p, c in FEATURE_PREFIXES])
    attrs = (run_hours.where(F.col("position") == 0)
             .select(*HOUR_KEY, F.explode(entries).alias("feature"))
             .where(F.col("feature").isNotNull())
             .groupBy(*HOUR_KEY, "feature").agg(F.count(F.lit(1)).alias("value")))
    return calendar(admits.unionByName(attrs)).select(*HOUR_KEY, "weekday", "month", "feature", "value")


def hour_frame(features: DataFrame) -> DataFrame:
    """One row per scheduled site-hour with its total admits and calendar."""
    return (features.where(F.col("feature") == TOTAL_ADMITS)
            .select(*HOUR_KEY, "weekday", "month", F.col("value").alias("total_admits")))


def revenue_frame(features: DataFrame, hour_revenue: DataFrame) -> DataFrame:
    rev = hour_revenue.select("site", F.col("sale_date").alias("session_date"), "hour", "revenue")
    return (hour_frame(features).join(rev, HOUR_KEY, "left")
            .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0.0))))


def demand_frame(rev_frame: DataFrame, summary: DataFrame) -> DataFrame:
    s = summary.withColumnRenamed("sale_date", "session_date")
    return rev_frame.join(s, HOUR_KEY).select(*HOUR_KEY, "weekday", "month", "total_admits", "revenue",
                                              "total_session_revenue", "total_units")


def feature_order(features: DataFrame) -> DataFrame:
    """Distinct features of a schedule in model order: Total Admits, others by name, DayOfWeek, Month."""
    names = features.select("feature").distinct()
    extra = features.sparkSession.createDataFrame([("DayOfWeek",), ("Month",)], "feature string")
    key = (F.when(F.col("feature") == TOTAL_ADMITS, F.lit(0))
           .when(F.col("feature") == "DayOfWeek", F.lit(2)).when(F.col("feature") == "Month", F.lit(3))
           .otherwise(F.lit(1)))
    order = Window.orderBy(key, F.col("feature"))
    return names.unionByName(extra).distinct().withColumn("position", F.row_number().over(order))


def align_features(train_features: DataFrame, plan_features: DataFrame) -> DataFrame:
    """Training feature list against the plan's: kept, added (zero in the plan) or dropped."""
    t = feature_order(train_features).select("feature", "position")
    p = plan_features.select("feature").distinct().withColumn("_in_plan", F.lit(True))
    p = p.unionByName(train_features.sparkSession.createDataFrame(
        [("DayOfWeek", True), ("Month", True)], "feature string, _in_plan boolean")).distinct()
    status = (F.when(F.col("position").isNull(), F.lit("dropped"))
              .when(F.col("_in_plan").isNull(), F.lit("added")).otherwise(F.lit("kept")))
    return t.join(p, "feature", "full").select("feature", status.alias("status"), "position")


def standin_predictions(rev_frame: DataFrame, dem_frame: DataFrame, demand: DataFrame,
                        plan_hours: DataFrame, classes: Sequence[str],
                        params: ForecastParams = ForecastParams()) -> DataFrame:
    """Training means per site, weekday and hour, for revenue and for each class's units.

    Frames: 'history' (revenue_frame rows) and 'plan' (planned site-hours).
    Class means count absent classes as 0 over the training demand hours.
    """
    train_end = F.lit(params.train_end).cast("date")
    group = ["site", "weekday", "hour"]
    rev_means = (rev_frame.where(F.col("session_date") <= train_end)
                 .groupBy(*group).agg(F.avg("revenue").alias("_rev")))
    train_dem = dem_frame.where(F.col("session_date") <= train_end)
    n_hours = train_dem.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    class_sums = (demand.withColumnRenamed("sale_date", "session_date")
                  .join(train_dem.select(*HOUR_KEY, "weekday"), HOUR_KEY)
                  .groupBy(*group, "item_class").agg(F.sum("units").alias("_s")))
    frames = (rev_frame.select(F.lit("history").alias("frame"), *HOUR_KEY, "weekday")
              .unionByName(plan_hours.select(F.lit("plan").alias("frame"), *HOUR_KEY, "weekday")))
    targets = frames.withColumn("target", F.explode(F.array(*[F.lit(t) for t in ["revenue", *classes]])))
    pred = (F.when(F.col("target") == "revenue", F.col("_rev"))
            .otherwise(F.when(F.col("_n").isNotNull(), F.coalesce(F.col("_s"), F.lit(0.0)) / F.col("_n"))))
    return (targets.join(rev_means, group, "left").join(n_hours, group, "left")
            .join(class_sums.withColumnRenamed("item_class", "target"), [*group, "target"], "left")
            .select("frame", *HOUR_KEY, "target", pred.alias("pred"),
                    round_half_even(pred).cast("long").alias("pred_rounded")))


def in_validation(df: DataFrame, params: ForecastParams) -> DataFrame:
    return df.where(F.col("session_date").between(F.lit(params.valid_start).cast("date"),
                                                  F.lit(params.valid_end).cast("date")))


def residuals(preds: DataFrame, rev_frame: DataFrame, dem_frame: DataFrame, demand: DataFrame,
              params: ForecastParams = ForecastParams()) -> DataFrame:
    """Actual versus predicted per validation site-hour and target (revenue unrounded, classes rounded)."""
    hist = preds.where((F.col("frame") == "history") & F.col("pred").isNotNull())
    rev = (in_validation(rev_frame, params).select(*HOUR_KEY, F.col("revenue").alias("actual"))
           .join(hist.where(F.col("target") == "revenue"), HOUR_KEY)
           .select(*HOUR_KEY, "target", "actual", F.col("pred").alias("predicted")))
    units = demand.select(F.col("sale_date").alias("session_date"), "site", "hour",
                          F.col("item_class").alias("target"), "units")
    cls = (in_validation(dem_frame, params).select(*HOUR_KEY)
           .join(hist.where(F.col("target") != "revenue"), HOUR_KEY)
           .join(units, [*HOUR_KEY, "target"], "left")
           .select(*HOUR_KEY, "target", F.coalesce(F.col("units"), F.lit(0.0)).alias("actual"),
                   F.col("pred_rounded").cast("double").alias("predicted")))
    return (rev.unionByName(cls).withColumn("residual", F.col("actual") - F.col("predicted")))


def error_metrics(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """rows, MAE, RMSE and R² of (actual, predicted) per group."""
    err = F.col("actual") - F.col("predicted")
    agg = [F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"),
           F.sqrt(F.avg(err * err)).alias("rmse"), F.sum(err * err).alias("_ss_res"),
           (F.var_pop("actual") * F.count(F.lit(1))).alias("_ss_tot")]
    grouped = df.groupBy(*group) if group else df.groupBy()
    return (grouped.agg(*agg)
            .withColumn("r2", r2_score(F.col("_ss_res"), F.col("_ss_tot")))
            .drop("_ss_res", "_ss_tot"))


def revenue_metrics(resid: DataFrame) -> DataFrame:
    return error_metrics(resid.where(F.col("target") == "revenue")).select("rows", "rmse", "mae", "r2")


def class_metrics(resid: DataFrame) -> DataFrame:
    per = (error_metrics(resid.where(F.col("target") != "revenue"), ["target"])
           .withColumnRenamed("target", "item_class").select("item_class", "rows", "mae", "rmse", "r2"))
    mean = per.agg(F.lit("MEAN").alias("item_class"), F.sum("rows").alias("rows"), F.avg("mae").alias("mae"),
                   F.avg("rmse").alias("rmse"), F.avg("r2").alias("r2")).where(F.col("rows").isNotNull())
    return per.unionByName(mean)


def accuracy_band(resid: DataFrame, band: float = 0.1) -> DataFrame:
    within = F.abs(F.col("predicted") - F.col("actual")) <= F.lit(band) * F.abs(F.col("actual"))
    return resid.groupBy("target").agg(F.count(F.lit(1)).alias("rows"),
                                       F.avg(within.cast("double")).alias("within_10pct"))


def sample_predictions(resid: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    """A repeatable random sample without replacement: seeded hash order, first n per target.

    The larger limit is a constant, so every task passes on that many rows of a target at most.
    """
    order = Window.partitionBy("target").orderBy(F.xxhash64(F.lit(params.seed), *HOUR_KEY, "target"), *HOUR_KEY)
    n = F.when(F.col("target") == "revenue", F.lit(params.sample_revenue)).otherwise(F.lit(params.sample_class))
    most = max(params.sample_revenue, params.sample_class)
    return resid.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= most).where(F.col("_r") <= n).drop("_r")


def product_share(ledger: DataFrame) -> DataFrame:
    """Each product's share of its basket class's units over the ledger (percentages sum to 100)."""
    per = (ledger.where(F.col("item_class").isin(list(BASKET_CLASSES)))
           .groupBy("item_class", "product_name")
           .agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("units")))
    total = F.sum("units").over(Window.partitionBy("item_class"))
    return per.withColumn("percentage", F.when(total != 0, F.lit(100.0) * F.col("units") / total))


def units_column(item_class: str) -> str:
    """Column name of a class's units in a wide slice: 'DRINKS - LARGE' -> 'drinks_large_units'."""
    import re
    return re.sub(r"[^a-z0-9]+", "_", item_class.lower()).strip("_") + "_units"


def plan_slice(preds: DataFrame, params: ForecastParams) -> DataFrame:
    plan = preds.where(F.col("frame") == "plan")
    return plan.where(F.col("session_date").between(F.lit(params.slice_start).cast("date"),
                                                    F.lit(params.slice_end).cast("date"))
                      & F.col("hour").isin(list(params.slice_hours)))


def filter_forecast(preds: DataFrame, plan_hours: DataFrame, params: ForecastParams = ForecastParams(),
                    attribute_hours: DataFrame | None = None) -> DataFrame:
    """Forecast rows of a date range, hour set and class set, one wide row per site-hour.

    ``attribute_hours`` (site, session_date, hour), when given, keeps only the
    hours with a screening of the wanted genre or language.
    """
    sl = plan_slice(preds, params)
    wanted = ["revenue", *params.slice_classes]
    cols = [F.max(F.when(F.col("target") == "revenue", F.col("pred_rounded"))).alias("revenue")]
    cols += [F.max(F.when(F.col("target") == c, F.col("pred_rounded"))).alias(units_column(c))
             for c in params.slice_classes]
    wide = sl.where(F.col("target").isin(wanted)).groupBy(*HOUR_KEY).agg(*cols)
    out = wide.join(plan_hours.select(*HOUR_KEY, "total_admits"), HOUR_KEY, "left")
    if attribute_hours is not None:
        out = out.join(attribute_hours.select(*HOUR_KEY).distinct(), HOUR_KEY, "left_semi")
    return out.select(*HOUR_KEY, "total_admits", "revenue", *[units_column(c) for c in params.slice_classes])


def forecast_kpis(sliced: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    units = sum((F.coalesce(F.col(units_column(c)), F.lit(0)) for c in params.slice_classes), F.lit(0))
    return sliced.agg(F.count(F.lit(1)).alias("hours"), F.sum("revenue").alias("revenue"),
                      F.sum("total_admits").alias("admits"), F.sum(units).cast("long").alias("units"))


def class_totals(preds: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    sl = plan_slice(preds, params).where(F.col("target") != "revenue")
    per = (sl.groupBy("site", F.col("target").alias("item_class"))
           .agg(F.sum(F.coalesce(F.col("pred_rounded"), F.lit(0))).cast("long").alias("units")))
    order = Window.partitionBy("site").orderBy(F.desc("units"), F.asc("item_class"))
    return per.withColumn("rank", F.row_number().over(order))


def hour_breakdown(preds: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    one = preds.where((F.col("frame") == "plan") & (F.col("target") != "revenue")
                      & (F.col("session_date") == F.lit(params.breakdown_date).cast("date"))
                      & (F.col("hour") == params.breakdown_hour) & F.col("pred_rounded").isNotNull())
    order = Window.partitionBy("site").orderBy(F.desc("units"), F.asc("item_class"))
    return (one.select("site", F.col("target").alias("item_class"), F.col("pred_rounded").alias("units"))
            .withColumn("rank", F.row_number().over(order)))


def attribute_distribution(run_hours: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    first = run_hours.where((F.col("position") == 0)
                            & F.col("session_date").between(F.lit(params.slice_start).cast("date"),
                                                            F.lit(params.slice_end).cast("date"))
                            & F.col("hour").isin(list(params.slice_hours)))
    entries = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
                        for a in ("language", "genre", "rating")])
    return (first.select("site", F.inline(entries)).where(F.col("value").isNotNull())
            .groupBy("site", "attribute", "value").agg(F.count(F.lit(1)).alias("screenings")))


def class_mix(preds: DataFrame) -> DataFrame:
    plan = preds.where((F.col("frame") == "plan") & (F.col("target") != "revenue"))
    units = F.coalesce(F.col("pred_rounded"), F.lit(0))
    periods = F.array(
        F.struct(F.lit("date").alias("period_type"), F.date_format("session_date", "yyyy-MM-dd").alias("period")),
        F.struct(F.lit("hour").alias("period_type"), F.col("hour").cast("string").alias("period")))
    per = (plan.select("site", F.col("target").alias("item_class"), units.alias("u"), F.inline(periods))
           .groupBy("site", "period_type", "period", "item_class").agg(F.sum("u").cast("long").alias("units")))
    total = F.sum("units").over(Window.partitionBy("site", "period_type", "period"))
    return per.withColumn("share", F.when(total != 0, F.col("units") / total))


def stock_plan(totals: DataFrame, shares: DataFrame) -> DataFrame:
    """Class totals split into per-product quantities by share, each rounded half-even on its own."""
    q = round_half_even(F.col("percentage") / F.lit(100.0) * F.col("class_total")).cast("long")
    joined = (totals.select("site", "item_class", F.col("units").alias("class_total"))
              .join(shares.select("item_class", "product_name", "percentage"), "item_class")
              .withColumn("quantity", q))
    order = Window.partitionBy("site", "item_class").orderBy(F.desc("quantity"), F.asc("product_name"))
    return joined.withColumn("rank", F.row_number().over(order)).select(
        "site", "item_class", "product_name", "percentage", "class_total", "quantity", "rank")


