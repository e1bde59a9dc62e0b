"""Queries and jobs on learned models: ALS item factors per context, learned
recommendations and their holdout scores, boosted-tree revenue and class-demand
forecasts, their validation, and stock plans from the forecasts.

Fitted models live in a store under the session's checkpoint folder, keyed by
the request, the parameters and a fingerprint of the data, so reruns reuse them
and new data refits them.
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numeric import round_half_even
from marquee.functions.sizing import bounded_values
from marquee.operators import evaluate, forecast, learn, mining, recommend
from marquee.operators import segments as seg
from marquee.operators.forecast import HOUR_KEY
from marquee.plans.workspace import Workspace
from marquee.session import cut, read_if_exists, store_dir, work_dir
from marquee.settings import EvalParams, ForecastParams, RecParams


log = logging.getLogger("marquee")


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.shared(spark, data_dir)


# --- recommendation with learned factors -------------------------------------------------------------

def context_keys(ws: Workspace) -> DataFrame:
    """Per context: a key equal for equal criteria sets (order and repeats ignored), parameters and data."""
    crit = seg.criteria(ws.requests)
    canonical = (crit.groupBy("context_id")
                 .agg(F.to_json(F.array_sort(F.collect_set(F.struct("dimension", "criterion")))).alias("_criteria")))
    version = learn.content_version(ws.weighted_default, ["site", "timestamp", "items", "weight"], ["context_id"])
    params = json.dumps(asdict(ws.rule_params), sort_keys=True)
    key = F.substring(F.md5(F.concat_ws("|", F.coalesce(F.col("_criteria"), F.lit("[]")), F.lit(params),
                                        F.coalesce(F.col("version"), F.lit("empty")))), 1, 16)
    return (ws.contexts.select("context_id").join(canonical, "context_id", "left")
            .join(version, "context_id", "left").select("context_id", key.alias("context_key")))


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-weighted units per context, level, selected training basket and item."""
    ws = _ws(spark, data_dir)
    return ws.interactions


def _factors(ws: Workspace) -> DataFrame:
    if "_factor_table" not in ws.__dict__:
        keys = context_keys(ws)
        ws.__dict__["_factor_table"] = learn.als_factors(ws.spark, ws.interactions, keys,
                                                         store_dir(ws.spark, "als"))
    return ws.__dict__["_factor_table"]


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned item factors per context and level (classes rank 60, products rank 50)."""
    return _factors(_ws(spark, data_dir))


def _learned(ws: Workspace, params: RecParams = RecParams()):
    vectors = learn.factor_vectors(_factors(ws))
    partners = recommend.partner_classes(ws.rules, ws.contexts, vectors, params)
    products = recommend.partner_products(partners, vectors, ws.contexts, ws.product_classes, params)
    return partners, products


def learned_recommendations(ws: Workspace) -> DataFrame:
    partners, products = _learned(ws)
    table = recommend.decision_table(partners, products, ws.contexts, ws.status_of("train"))
    return table.select("context_id", "target_class", "partner_class", "class_rank", "partner_support",
                        "partner_confidence", "partner_lift", "partner_class_score", "product", "sku_rank",
                        "product_score", "status")


def recommend_for_context_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the flat recommendation table (by context), the partner table and products per partner.

    A context without partners, or a partner without products, keeps a row whose ``note``
    tells why it is empty.
    """
    ws = _ws(spark, data_dir)
    flat = learned_recommendations(ws)
    flat.write.mode("overwrite").partitionBy("context_id").parquet(f"{out_dir}/recommendations")
    written = spark.read.parquet(f"{out_dir}/recommendations").withColumn(
        "context_id", F.col("context_id").cast("long"))
    note = F.when(F.col("status") != "ok", F.col("status")).alias("note")
    partners = written.select("context_id", "target_class", "partner_class", "class_rank", "partner_support", "partner_confidence",
                              "partner_lift", "partner_class_score", F.when(F.col("partner_class").isNull(), note).alias("note")).distinct()
    partners.write.mode("overwrite").partitionBy("context_id").parquet(f"{out_dir}/partners")
    products = written.select("context_id", "partner_class", "product", "sku_rank", "product_score", note)
    products.write.mode("overwrite").partitionBy("context_id", "partner_class").parquet(f"{out_dir}/products")
    return written.select(*flat.columns)


def recommend_for_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_for_context_job(spark, data_dir, work_dir(spark, "recommend"))


def evaluate_recommendations_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    k = EvalParams().k
    partners, products = _learned(ws)
    lists = recommend.ranked_list(partners, products, k)
    metrics = evaluate.holdout_metrics(lists, ws.selection_of("holdout"), ws.contexts, ws.items_of("holdout"),
                                       ws.status_of("holdout"), k)
    run = json.dumps({"k": k, "rules": asdict(ws.rule_params), "recommend": asdict(RecParams())}, sort_keys=True)
    metrics.withColumn("run_parameters", F.lit(run)).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics").drop("run_parameters")


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_recommendations_job(spark, data_dir, work_dir(spark, "evaluate"))


STORED = ("rules", "segment_rules", "combos")


def materialize_contexts_job(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Store rules, segment rules, combos and factors of every usable context under its key.

    Keys already in the store's manifest are reused. A context whose factors cannot be
    fitted is logged and gets status 'failed', and nothing is stored for it; the others are.
    """
    ws = _ws(spark, data_dir)
    keyed = cut(context_keys(ws).join(ws.status_of("train").select("context_id", "status", "baskets"), "context_id"))
    todo = keyed.where(F.col("status") == "ok")
    manifest = read_if_exists(spark, f"{store}/manifest")
    if manifest is not None:
        todo = todo.join(manifest.select("context_key"), "context_key", "left_anti")
    # Contexts with equal criteria share a key; one of them stands for all.
    chosen = cut(todo.groupBy("context_key").agg(F.min("context_id").alias("context_id")))
    failures: dict[str, str] = {}
    if not chosen.isEmpty():
        ratings = ws.interactions.join(chosen.select("context_id"), "context_id", "left_semi")
        factors = learn.als_factors(spark, ratings, chosen, store_dir(spark, "als"), failures=failures)
        for key, message in failures.items():
            log.warning("factors of context %s failed: %s", key, message)
        chosen = chosen.where(~F.col("context_key").isin(list(failures)))
        tables = {"rules": ws.rules, "segment_rules": ws.segment_rules, "combos": mining.top_combos(ws.rules, 10), "factors": factors}
        counts = chosen.select("context_key")
        for name, table in tables.items():
            mine = table.join(chosen, "context_id")
            (mine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("context_key").parquet(f"{store}/{name}"))
            if name in STORED:
                counts = counts.join(mine.groupBy("context_key").agg(F.count("*").alias(name)), "context_key", "left")
        counts.fillna(0, list(STORED)).write.mode("append").parquet(f"{store}/manifest")
        manifest = spark.read.parquet(f"{store}/manifest")
    counts = (manifest.groupBy("context_key").agg(*[F.max(c).alias(c) for c in STORED]) if manifest is not None
              else spark.createDataFrame([], "context_key string, rules bigint, segment_rules bigint, combos bigint"))
    failed = F.col("context_key").isin(list(failures)) & (F.col("status") == "ok")
    return (keyed.withColumn("status", F.when(failed, F.lit("failed")).otherwise(F.col("status"))).join(counts, "context_key", "left")
            .select("context_id", "context_key", "status", "baskets",
                    *[F.when(F.col("status") == "ok", F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).alias(c) for c in STORED]))


def materialize_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_contexts_job(spark, data_dir, store_dir(spark, "contexts"))


# --- forecasting models -----------------------------------------------------------------------------------

def feature_list(ws: Workspace) -> list[str]:
    order = forecast.feature_order(ws.train_features).orderBy("position").collect()
    return [r["feature"] for r in order]


def model_inputs(features: list[str]) -> list[str]:
    return learn.model_inputs(features)


def _once(ws: Workspace, name: str, build):
    """What ``build`` gives, made once per workspace."""
    if name not in ws.__dict__:
        ws.__dict__[name] = build()
    return ws.__dict__[name]


def _forecast_store(ws: Workspace) -> str:
    """Where the models of these training tables and parameters are; any other training data has another place."""
    def place():
        tables = [(ws.revenue_frame, [*HOUR_KEY, "revenue"]), (ws.train_features, [*HOUR_KEY, "feature", "value"]),
                  (ws.demand_frame, HOUR_KEY), (ws.class_demand, ["site", "sale_date", "hour", "item_class", "units"])]
        versions = [learn.content_version(table, columns).first()["version"] for table, columns in tables]
        key = learn.stable_key(versions, asdict(learn.TreeParams()), asdict(ForecastParams()))
        return f"{store_dir(ws.spark, 'forecast')}/{key}"
    return _once(ws, "_forecast_store", place)


def _save(ws: Workspace, path: str, train: DataFrame, inputs: list[str], label: str, features: list[str], target: str):
    """Fit one model, save it with its features and the mean of what it learned, and load it as later sessions do."""
    model = learn.regressor_pipeline(inputs, label, learn.TreeParams()).fit(train)
    learn.save_bundle(ws.spark, model, path, features, target, {"label": label, "training_mean": train.agg(F.avg(label)).first()[0]})
    return learn.load_bundle(ws.spark, path)


def _split(df: DataFrame, params: ForecastParams):
    train = df.where(F.col("session_date") <= F.lit(params.train_end).cast("date"))
    valid = df.where(F.col("session_date").between(F.lit(params.valid_start).cast("date"),
                                                   F.lit(params.valid_end).cast("date")))
    return train, valid


def _revenue_training(ws: Workspace):
    def build():
        names = feature_list(ws)
        return names, cut(learn.wide_frame(ws.revenue_frame, ws.train_features, names))
    return _once(ws, "_revenue_training", build)


def revenue_model(ws: Workspace):
    """The saved revenue model of this data (fitted and saved on first use) and its report."""
    path = f"{_forecast_store(ws)}/revenue"
    names, wide = _revenue_training(ws)
    params = ForecastParams()
    train, valid = _split(wide, params)
    bundle = learn.load_bundle(ws.spark, path)
    if bundle is None:
        bundle = _save(ws, path, train, model_inputs(names), "revenue", names, "revenue")
    return bundle, wide, train, valid


def _report(name: str, label: str, train: DataFrame, scored: DataFrame, rounded: bool) -> DataFrame:
    mean = train.agg(F.avg(label)).scalar()
    pred = round_half_even(F.col("prediction")) if rounded else F.col("prediction")
    err = F.col(label) - pred
    base = F.col(label) - mean
    return scored.agg(
        F.lit(name).alias("model"), F.lit(train.count()).cast("long").alias("rows_train"),
        F.count(F.lit(1)).alias("rows_valid"), F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        forecast_r2(F.sum(err * err), F.var_pop(label) * F.count(F.lit(1))).alias("r2"))


def forecast_r2(ss_res, ss_tot):
    from marquee.functions.numeric import r2_score
    return r2_score(ss_res, ss_tot)


def train_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees from hourly schedule features to revenue, with validation error and a mean baseline."""
    ws = _ws(spark, data_dir)
    (model, manifest), wide, train, valid = revenue_model(ws)
    return _report("revenue", "revenue", train, model.transform(valid), rounded=False)


def _class_training(ws: Workspace):
    return _once(ws, "_class_training", lambda: _class_frame(ws))


def _class_frame(ws: Workspace):
    names = feature_list(ws)
    classes = ws.demand_classes
    targets = (ws.class_demand.groupBy("site", F.col("sale_date").alias("session_date"), "hour")
               .pivot("item_class", classes).agg(F.first("units")))
    frame = learn.wide_frame(ws.demand_frame, ws.train_features, names)
    frame = frame.join(targets, ["site", "session_date", "hour"], "left")
    frame = frame.select(*[c for c in frame.columns if c not in classes],
                         *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(f"units_{i}")
                           for i, c in enumerate(classes)])
    return names, classes, cut(frame)


def class_models(ws: Workspace):
    """Saved class-demand models, one per food class (fitted concurrently on first use)."""
    names, classes, frame = _class_training(ws)
    params = ForecastParams()
    train, valid = _split(frame, params)
    root = f"{_forecast_store(ws)}/classes"
    inputs = model_inputs(names) + ["revenue"]

    def job(i, c):
        def run():
            path = f"{root}/class_{i}"
            bundle = learn.load_bundle(ws.spark, path)
            if bundle is None:
                bundle = _save(ws, path, train, inputs, f"units_{i}", names + ["revenue"], c)
            return c, bundle
        return run

    bundles = dict(learn.fit_many([job(i, c) for i, c in enumerate(classes)], workers=8))
    return bundles, names, frame, train, valid


def saved_models(ws: Workspace) -> dict:
    """All saved models of this training data with their manifests, by target; fitted first where none are saved."""
    root = _forecast_store(ws)
    places = {"revenue": f"{root}/revenue"} | {c: f"{root}/classes/class_{i}" for i, c in enumerate(ws.demand_classes)}
    found = {target: learn.load_bundle(ws.spark, path) for target, path in places.items()}
    if found["revenue"] is None:
        found["revenue"] = revenue_model(ws)[0]
    return found if None not in found.values() else found | class_models(ws)[0]


def train_class_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-tree regressor per food class, from schedule features plus hourly revenue."""
    ws = _ws(spark, data_dir)
    bundles, names, frame, train, valid = class_models(ws)
    reports = []
    for c, (model, manifest) in sorted(bundles.items()):
        label = manifest["label"]
        reports.append(_report(c, label, train, model.transform(valid), rounded=True)
                       .withColumnRenamed("model", "item_class"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select("item_class", "rows_train", "rows_valid", "baseline_rmse", "mae", "rmse", "r2")


TUNING_GRID = {
    "maxDepth": [2, 3, 4, 5],
    "maxIter": [10, 20, 30],
    "stepSize": [0.05, 0.1, 0.2],
    "subsamplingRate": [0.7, 0.85, 1.0],
}


def tune_models(spark: SparkSession, data_dir: str, candidates: int = 10) -> DataFrame:
    """Randomised search over tree depth, trees, learning rate and row sampling; folds are calendar quarters."""
    import random
    ws = _ws(spark, data_dir)
    names, wide = _revenue_training(ws)
    params = ForecastParams()
    train, _ = _split(wide, params)
    quarter = (F.year("session_date") * 4 + F.quarter("session_date") - 1).alias("_quarter")
    present = bounded_values(train.select(quarter), "_quarter", 400)
    if len(present) < 2:
        raise ValueError("date-ordered cross-validation needs training dates in at least two quarters")
    fold_of = F.create_map(*[x for i, q in enumerate(present) for x in (F.lit(q), F.lit(i))])
    folded = train.withColumn("fold", fold_of[F.year("session_date") * 4 + F.quarter("session_date") - 1]
                              .cast("int"))
    n_folds = len(present)
    pipe = learn.regressor_pipeline(model_inputs(names), "revenue", learn.TreeParams())
    gbt = pipe.getStages()[-1]
    grid = ParamGridBuilder()
    for name, values in TUNING_GRID.items():
        grid = grid.addGrid(gbt.getParam(name), values)
    rnd = random.Random(ForecastParams().seed)
    maps = rnd.sample(grid.build(), candidates)
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=maps, foldCol="fold", numFolds=n_folds,
                        evaluator=RegressionEvaluator(labelCol="revenue", metricName="rmse"), parallelism=8)
    fitted = cv.fit(folded)
    rows = []
    for i, (pm, rmse) in enumerate(zip(maps, fitted.avgMetrics)):
        text = json.dumps({p.name: v for p, v in pm.items()}, sort_keys=True)
        rows.append((i + 1, text, float(rmse)))
    best = min(rows, key=lambda r: (r[2], r[0]))[0]
    return spark.createDataFrame([(c, p, r, c == best) for c, p, r in rows],
                                 "candidate int, params string, cv_rmse double, best boolean")


def learning_curve(spark: SparkSession, data_dir: str, iterations: int = 500) -> DataFrame:
    """Training RMSE of the revenue model after each boosting iteration."""
    ws = _ws(spark, data_dir)
    names, wide = _revenue_training(ws)
    train, _ = _split(wide, ForecastParams())
    tree = learn.TreeParams(max_iter=iterations, max_depth=3)
    model = learn.regressor_pipeline(model_inputs(names), "revenue", tree).fit(train)
    assembled = model.stages[0].transform(train)
    losses = model.stages[-1].evaluateEachIteration(assembled, "squared")
    return spark.createDataFrame([(i, float(v) ** 0.5) for i, v in enumerate(losses)],
                                 "iteration int, train_rmse double")


def _plan_frame(ws: Workspace, names: list[str]) -> DataFrame:
    return learn.wide_frame(forecast.hour_frame(ws.plan_features), ws.plan_features, names)


def predict_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue forecast of the planned schedule, rounded half-even to whole dollars."""
    ws = _ws(spark, data_dir)
    (model, manifest), *_ = revenue_model(ws)
    scored = model.transform(_plan_frame(ws, manifest["features"]))
    return scored.select("site", "session_date", "hour", "total_admits",
                         round_half_even(F.col("prediction")).cast("long").alias("total_session_revenue"))


def predict_class_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per food class for each planned site-hour, fed with the predicted revenue."""
    ws = _ws(spark, data_dir)
    revenue = predict_revenue(spark, data_dir)
    bundles, names, *_ = class_models(ws)
    base = (_plan_frame(ws, names).join(revenue.select("site", "session_date", "hour", "total_session_revenue"),
                                        ["site", "session_date", "hour"])
            .withColumn("revenue", F.col("total_session_revenue").cast("double")))
    scored = learn.scored_targets(base, {c: model for c, (model, _) in sorted(bundles.items())}, [*HOUR_KEY, "total_session_revenue"])
    return scored.select(*HOUR_KEY, F.col("target").alias("item_class"), F.col("total_session_revenue").alias("predicted_revenue"),
                         round_half_even(F.col("prediction")).cast("long").alias("units"))


def forecast_schedule_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Plan exports to written hourly revenue and per-class unit forecasts, with quarantine and drift reports."""
    ws = _ws(spark, data_dir)
    ws.plan_schedule.where(F.col("status") != "ok").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    forecast.align_features(ws.train_features, ws.plan_features).where(F.col("status") != "kept") \
        .write.mode("overwrite").parquet(f"{out_dir}/feature_drift")
    predict_revenue(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/predicted_revenue")
    predict_class_demand(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/predicted_item_sales")
    return spark.read.parquet(f"{out_dir}/predicted_item_sales")


def forecast_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_schedule_job(spark, data_dir, work_dir(spark, "forecast"))


def validation_residuals(ws: Workspace) -> DataFrame:
    """Actual and predicted values of the validation hours; class models get both actual and predicted revenue."""
    (rmodel, _), wide, _, rvalid = revenue_model(ws)
    rev = rmodel.transform(rvalid).select(*HOUR_KEY, F.lit("actual").alias("feed"), F.lit("revenue").alias("target"),
                                          F.col("prediction").alias("predicted"), F.col("revenue").alias("actual"))
    bundles, names, frame, _, cvalid = class_models(ws)
    fed = rmodel.transform(cvalid).drop("features", "revenue").withColumn("revenue", round_half_even(F.col("prediction"))).drop("prediction")
    both = cvalid.withColumn("feed", F.lit("actual")).unionByName(fed.withColumn("feed", F.lit("predicted")))
    classes = learn.scored_targets(both, {c: model for c, (model, _) in sorted(bundles.items())}, [*HOUR_KEY, "feed"],
                                   {c: manifest["label"] for c, (_, manifest) in bundles.items()})
    out = rev.unionByName(classes.withColumn("predicted", round_half_even(F.col("prediction"))).drop("prediction"))
    return out.withColumn("residual", F.col("actual") - F.col("predicted"))


def validate_forecasts_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    resid = validation_residuals(ws)
    resid.write.mode("overwrite").parquet(f"{out_dir}/residuals")
    written = spark.read.parquet(f"{out_dir}/residuals")
    within = (F.abs(F.col("predicted") - F.col("actual")) <= F.lit(ForecastParams().band) * F.abs(F.col("actual")))
    metrics = (forecast.error_metrics(written, ["target", "feed"])
               .join(written.groupBy("target", "feed").agg(F.avg(within.cast("double")).alias("within_10pct")),
                     ["target", "feed"])
               .select("target", "feed", "rows", "mae", "rmse", "r2", "within_10pct"))
    metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def validate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_forecasts_job(spark, data_dir, work_dir(spark, "validate"))


def model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved forecast model reloaded, with its ordered inputs and target."""
    ws = _ws(spark, data_dir)
    (rmodel, rman), *_ = revenue_model(ws)
    bundles, *_ = class_models(ws)
    rows = [("revenue", rman["target"], json.dumps(rman["features"]), len(rman["features"]),
             len(rmodel.stages))]
    for c, (m, man) in sorted(bundles.items()):
        rows.append((c, man["target"], json.dumps(man["features"]), len(man["features"]), len(m.stages)))
    return spark.createDataFrame(rows, "model string, target string, features string, n_features int, "
                                       "stages int")


def stock_plan_from_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned class forecasts of the planned slice split into per-product stock quantities."""
    ws = _ws(spark, data_dir)
    preds = predict_class_demand(spark, data_dir).select(
        F.lit("plan").alias("frame"), "site", "session_date", "hour", F.col("item_class").alias("target"),
        F.col("units").cast("double").alias("pred"), F.col("units").alias("pred_rounded"))
    totals = forecast.class_totals(preds, ForecastParams())
    return forecast.stock_plan(totals, ws.product_share)
