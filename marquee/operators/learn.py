"""Model fitting with Spark ML: implicit ALS item factors and boosted-tree forecasts.

Fits are distributed Spark ML jobs. The only driver-side loops are over model
instances (one ALS per context and level, one regressor per class), which run
concurrently from a thread pool; every fit reads a filtered, already
materialised DataFrame, and only model metadata comes back to the driver.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.numbering import with_row_numbers
from marquee.session import read_if_exists

BASKET = ["site", "timestamp"]


@dataclass(frozen=True)
class AlsParams:
    class_rank: int = 60
    product_rank: int = 50
    max_iter: int = 20
    reg_param: float = 0.1
    alpha: float = 1.0
    seed: int = 42


def content_version(df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """An order-free fingerprint of a table's content (row count and hash sum), per group."""
    h = F.xxhash64(*columns)
    agg = [F.count(F.lit(1)).alias("_n"), F.sum(h.cast("decimal(38,0)")).alias("_h")]
    grouped = df.groupBy(*group).agg(*agg) if group else df.agg(*agg)
    return grouped.select(*group, F.concat_ws(":", F.col("_n").cast("string"), F.col("_h").cast("string"))
                          .alias("version"))


def stable_key(*parts) -> str:
    """Deterministic short key of JSON-able parts (criteria, parameters, data version)."""
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.md5(text.encode("utf-8")).hexdigest()[:16]


def basket_ids(ratings: DataFrame) -> DataFrame:
    """Add dense integer user ids, one for each basket that has ratings."""
    users = with_row_numbers(ratings.select(*BASKET).distinct(), "user", *BASKET)
    return ratings.join(users.withColumn("user", F.col("user").cast("int")), BASKET)


def item_ids(ratings: DataFrame) -> DataFrame:
    """Dense integer ids per level over the item vocabulary."""
    vocab = ratings.select("level", "item").distinct()
    return vocab.withColumn("item_id", (F.row_number().over(Window.partitionBy("level").orderBy("item")) - 1)
                            .cast("int"))


def fit_als(ratings: DataFrame, rank: int, params: AlsParams) -> ALSModel:
    als = ALS(rank=rank, maxIter=params.max_iter, regParam=params.reg_param, implicitPrefs=True,
              alpha=params.alpha, seed=params.seed, userCol="user", itemCol="item_id", ratingCol="rating",
              coldStartStrategy="drop")
    return als.fit(ratings)


def als_factors(spark: SparkSession, interactions: DataFrame, context_keys: DataFrame, store: str,
                params: AlsParams = AlsParams(), workers: int = 4, failures: dict[str, str] | None = None) -> DataFrame:
    """Item factors per context and level from implicit ALS (baskets are users).

    ``context_keys`` has context_id and context_key (criteria and data version).
    Contexts with equal criteria share a model: it is fitted once, saved under
    ``store/<key>/<level>`` without a context, and reused when already there.

    A failed fit ends the job, unless ``failures`` is given: then its context_key and
    message are put there, and the other contexts' factors are returned.
    """
    ids = item_ids(interactions)
    rated = basket_ids(interactions).join(ids, ["level", "item"])
    versions = content_version(interactions, ["site", "timestamp", "item", "rating"], ["context_id", "level"])
    rows = versions.join(context_keys, "context_id").collect()  # one for each context and level
    wanted = [(r["context_id"], r["level"], stable_key("shared", r["context_key"], r["version"], asdict(params))) for r in rows]
    jobs = {(level, key): context_id for context_id, level, key in wanted}
    key_of = {r["context_id"]: r["context_key"] for r in rows}
    rated = rated.select("context_id", "level", "user", "item_id", "item", "rating").persist()

    def run(job):
        (level, key), context_id = job
        path = f"{store}/{key}/{level}"
        if read_if_exists(spark, f"{path}/factors") is not None:
            return f"{path}/factors"
        part = rated.where((F.col("context_id") == context_id) & (F.col("level") == level))
        rank = params.class_rank if level == "class" else params.product_rank
        model = fit_als(part.select("user", "item_id", "rating"), rank, params)
        model.write().overwrite().save(f"{path}/model")
        names = part.select("item_id", "item").distinct()
        (model.itemFactors.withColumnRenamed("id", "item_id").join(names, "item_id")
         .select(F.lit(key).alias("model_key"), F.lit(level).alias("level"), "item", F.col("features").alias("factors"))
         .write.mode("overwrite").parquet(f"{path}/factors"))
        return f"{path}/factors"

    def run_or_note(job):
        if failures is None:
            return run(job)
        try:
            return run(job)
        except Exception as error:
            failures[key_of[job[1]]] = str(error)

    try:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            paths = [path for path in pool.map(run_or_note, jobs.items()) if path]
    finally:
        rated.unpersist()
    if not paths:
        return spark.createDataFrame([], "context_id bigint, level string, item string, factors array<float>")
    factors = spark.read.schema("model_key string, level string, item string, factors array<float>").parquet(*paths)
    wanted = [row for row in wanted if key_of[row[0]] not in (failures or {})]
    contexts = spark.createDataFrame(wanted, "context_id bigint, level string, model_key string")
    return contexts.join(factors, ["model_key", "level"]).select("context_id", "level", "item", "factors")


def factor_vectors(factors: DataFrame) -> DataFrame:
    """Learned factors in the (context_id, level, item, vector) shape the ranking operators take."""
    return factors.select("context_id", "level", "item", F.col("factors").cast("array<double>").alias("vector"))


# --- forecasting models ---------------------------------------------------------------------------

CALENDAR_FEATURES = ("hour", "weekday", "month")


CALENDAR_NAMES = {"DayOfWeek": "weekday", "Month": "month"}


def input_column(position: int) -> str:
    """Model input column of the feature at ``position`` of the saved feature list.

    Positional names keep features apart that differ only in case (schedule
    values are used as given), which column names could not.
    """
    return f"feat_{position}"


def model_inputs(feature_names: Sequence[str]) -> list[str]:
    """Input columns in model order: every saved feature, then the hour of day."""
    return [CALENDAR_NAMES.get(n, input_column(i)) for i, n in enumerate(feature_names)] + ["hour"]


def wide_frame(frame: DataFrame, features: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Join the long schedule features to a frame as one column per saved feature (0 when absent).

    The feature vocabulary is the saved training list, so the frame has a fixed,
    bounded set of columns and plans the same way for training and scoring;
    features outside the list are dropped.
    """
    keys = ["site", "session_date", "hour"]
    wanted = [(i, n) for i, n in enumerate(feature_names) if n not in CALENDAR_NAMES]
    lookup = F.broadcast(features.sparkSession.createDataFrame(
        [(n, i) for i, n in wanted], "feature string, _pos int"))
    long = features.join(lookup, "feature")
    wide = long.groupBy(*keys).agg(*[F.max(F.when(F.col("_pos") == i, F.col("value"))).alias(input_column(i))
                                     for i, _ in wanted])
    cols = [F.coalesce(F.col(input_column(i)), F.lit(0)).cast("double").alias(input_column(i)) for i, _ in wanted]
    return (frame.join(wide, keys, "left")
            .select(*[c for c in frame.columns], *cols))


@dataclass(frozen=True)
class TreeParams:
    max_iter: int = 50
    max_depth: int = 3
    step_size: float = 0.05
    subsampling_rate: float = 0.8
    min_instances_per_node: int = 5
    seed: int = 42


def regressor_pipeline(inputs: Sequence[str], label: str, params: TreeParams) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                       maxIter=params.max_iter, maxDepth=params.max_depth, stepSize=params.step_size,
                       subsamplingRate=params.subsampling_rate,
                       minInstancesPerNode=params.min_instances_per_node, seed=params.seed)
    return Pipeline(stages=[assembler, gbt])


def save_bundle(spark: SparkSession, model: PipelineModel, path: str, features: Sequence[str], target: str,
                extra: dict | None = None):
    """Save a fitted pipeline with a manifest of its ordered inputs and target."""
    model.write().overwrite().save(f"{path}/model")
    manifest = {"features": list(features), "target": target, **(extra or {})}
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").write.mode("overwrite").json(
        f"{path}/manifest")


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, dict] | None:
    found = read_if_exists(spark, f"{path}/manifest", "json")
    if found is None:
        return None
    manifest = json.loads(found.first()["manifest"])
    return PipelineModel.load(f"{path}/model"), manifest


def scored_targets(frame: DataFrame, models: Mapping[str, PipelineModel], keys: Sequence[str],
                   actuals: Mapping[str, str] | None = None) -> DataFrame:
    """``keys, target, prediction`` (and ``actual``) for every row and model, from one pass over ``frame``.

    ``actuals`` names each target's column of true values.
    """
    entries = []
    for i, (target, model) in enumerate(models.items()):
        frame = model.transform(frame).drop("features").withColumnRenamed("prediction", f"_prediction_{i}")
        actual = [F.col(actuals[target]).cast("double").alias("actual")] if actuals else []
        entries.append(F.struct(F.lit(target).alias("target"), F.col(f"_prediction_{i}").alias("prediction"), *actual))
    return frame.select(*keys, F.inline(F.array(*entries)))


def fit_many(jobs, workers: int = 4):
    """Run independent fits concurrently (each is its own set of Spark jobs)."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda j: j(), jobs))
