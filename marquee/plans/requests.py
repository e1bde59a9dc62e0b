"""Recommendations and forecasts for questions that the caller makes up, outside any table of requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.sizing import explode_values
from marquee.functions.text import norm_upper
from marquee.operators import forecast, learn, mining, recommend, segments
from marquee.operators.forecast import HOUR_KEY
from marquee.plans import learning
from marquee.plans.workspace import Workspace
from marquee.session import cut, store_dir, work_dir
from marquee.settings import RecParams
from marquee.sources.sinks import replaced

REQUESTS = "context_id long, label string, target_class string, dimension string, value string"


@dataclass(frozen=True)
class PairingQuestion:
    """What sells well together with ``target`` while a certain audience is in the house?

    ``audience`` maps dimensions (Genre, Slot, Language, Rating, Duration) to wanted values:
    any value of a dimension will do, and all dimensions must hold. Without any, all hours
    count. ``recency`` lets recent hours weigh more. Rules count from the three minimums on.
    ``rank_by`` is similarity, lift, confidence or support. ``bundle`` gives how many classes
    are bought and how many are offered with them. Case and padding of names don't matter.
    """

    target: str
    audience: Mapping[str, Sequence[str]] = field(default_factory=dict)
    recency: bool = True
    min_support: float = 0.01
    min_confidence: float = 0.05
    min_lift: float = 1.2
    rank_by: str = "similarity"
    partners: int = 5
    products: int = 3
    bundle: tuple[int, int] = (2, 1)
    bundles: int = 10

    def rows(self) -> list[tuple]:
        """The question as rows of a request table."""
        wanted = [(dimension, value) for dimension, values in self.audience.items() for value in values]
        return [(0, self.target, self.target, dimension, value) for dimension, value in wanted or [(None, None)]]


WITH_POPCORN = PairingQuestion(
    " popcorn ", {"Genre": ["comedy", "ACTION"], "Language": ["English"]}, recency=False, min_support=0.02, min_confidence=0.1,
    min_lift=0.1, rank_by="lift", partners=3, products=2, bundle=(2, 2))


def recommend_on_request_job(spark: SparkSession, data_dir: str, question: PairingQuestion, out_dir: str) -> DataFrame:
    """Answer a question with partner classes and their products, and write them and the bundles of its shape.

    Without an answer there is one row whose ``status`` tells why.
    """
    ws = Workspace.shared(spark, data_dir)
    asked = spark.createDataFrame(question.rows(), REQUESTS)
    context = segments.contexts(asked)
    selection, _, status = segments.filter_context(asked, ws.baskets, ws.segments, ("train",))
    selection = cut(selection)
    recency = ws.recency(question.recency)

    weighted = mining.weighted_baskets(selection, ws.contents, recency, ws.rule_params.weight_cap)
    sets = mining.frequent_itemsets(weighted, min_support=question.min_support)
    rules = mining.association_rules(sets, min_confidence=question.min_confidence, min_lift=question.min_lift)
    # Both directions of a rule have the same lift but for rounding errors; those must not decide ranks.
    rules = cut(rules.withColumn("lift", F.round("lift", 9)))

    ratings = cut(recommend.interactions(selection, ws.items_of("train"), recency, ws.product_classes))
    keys = context.select("context_id", F.lit("on request").alias("context_key"))
    vectors = learn.factor_vectors(learn.als_factors(spark, ratings, keys, store_dir(spark, "als")))
    sizes = RecParams(top_classes=question.partners, skus_per_class=question.products, rank_by=question.rank_by)
    partners = recommend.partner_classes(rules, context, vectors, sizes)
    products = recommend.partner_products(partners, vectors, context, ws.product_classes, sizes)

    replaced(mining.top_combos(rules, question.bundles, [question.bundle]).drop("context_id"), f"{out_dir}/bundles")
    return replaced(recommend.decision_table(partners, products, context, status).select(
        "target_class", "partner_class", "class_rank", "partner_support", "partner_confidence", "partner_lift",
        "partner_class_score", "product", "sku_rank", "product_score", "status"), f"{out_dir}/recommendations")


def recommend_on_request(spark: SparkSession, data_dir: str, question: PairingQuestion = WITH_POPCORN) -> DataFrame:
    """Partners and products for one made-up question; by default, what to sell with popcorn to a comedy or action audience."""
    return recommend_on_request_job(spark, data_dir, question, work_dir(spark, "on_request"))


@dataclass(frozen=True)
class ForecastQuestion:
    """How much will be sold in some hours of the planned schedule?

    An empty list restricts nothing, nor does a missing bound; bounds are inclusive. With
    genres, an hour counts only if a screening of one of them starts in it, and likewise
    with languages; the two may be different screenings. Case and padding don't matter.
    """

    sites: Sequence[str] = ()
    first_date: str | None = None
    last_date: str | None = None
    first_hour: int = 0
    last_hour: int = 47
    classes: Sequence[str] = ()
    genres: Sequence[str] = ()
    languages: Sequence[str] = ()


EASTER_AFTERNOONS = ForecastQuestion(
    first_date="2025-04-11", last_date="2025-04-27", first_hour=12, last_hour=20, classes=[" popcorn ", "Snack - Chips", "DRINKS"],
    genres=["drama", "MUSICAL"], languages=["English"])


def _among(column: str, values: Sequence[str]) -> Column:
    return norm_upper(F.col(column)).isin([" ".join(value.split()).upper() for value in values])


def asked_hours(hours: DataFrame, screenings: DataFrame, question: ForecastQuestion) -> DataFrame:
    """The planned site-hours that a question is about. ``screenings`` has the hours in which each one starts."""
    if question.sites:
        hours = hours.where(F.col("site").isin(list(question.sites)))
    if question.first_date:
        hours = hours.where(F.col("session_date") >= F.lit(question.first_date).cast("date"))
    if question.last_date:
        hours = hours.where(F.col("session_date") <= F.lit(question.last_date).cast("date"))
    hours = hours.where(F.col("hour").between(question.first_hour, question.last_hour))
    for attribute, values in (("genre", question.genres), ("language", question.languages)):
        if values:
            hours = hours.join(screenings.where(_among(attribute, values)), HOUR_KEY, "left_semi")
    return hours


def summed_forecast(hours: DataFrame, revenue: DataFrame, units: DataFrame, classes: Sequence[str]) -> DataFrame:
    """One row per site and wanted class (all forecast ones without any): sums over ``hours``, each hour's revenue once."""
    sites = (hours.join(revenue.select(*HOUR_KEY, "total_session_revenue"), HOUR_KEY).groupBy("site")
             .agg(F.count("*").alias("hours"), F.sum("total_admits").alias("admits"), F.sum("total_session_revenue").alias("revenue")))
    sold = (units.join(hours.select(*HOUR_KEY), HOUR_KEY, "left_semi")
            .groupBy("site", norm_upper(F.col("item_class")).alias("item_class")).agg(F.sum("units").alias("units")))
    if not classes:
        return sites.join(sold, "site").select("site", "item_class", "hours", "admits", "revenue", "units")
    wanted = sorted({" ".join(name.split()).upper() for name in classes})
    return (explode_values(sites, "item_class", wanted).join(sold, ["site", "item_class"], "left")
            .select("site", "item_class", "hours", "admits", "revenue", "units"))


def forecast_on_request_job(spark: SparkSession, data_dir: str, question: ForecastQuestion, out_dir: str) -> DataFrame:
    """Answer a question from the learned forecasts, and write the answer and the stock that it takes per product."""
    ws = Workspace.shared(spark, data_dir)
    hours = cut(asked_hours(forecast.hour_frame(ws.plan_features), ws.plan_run_hours.where("position = 0"), question))
    answer = replaced(summed_forecast(hours, learning.predict_revenue(spark, data_dir), learning.predict_class_demand(spark, data_dir),
                                      question.classes), f"{out_dir}/forecast")
    replaced(forecast.stock_plan(answer.where("units is not null"), ws.product_share), f"{out_dir}/stock")
    return answer


def forecast_on_request(spark: SparkSession, data_dir: str, question: ForecastQuestion = EASTER_AFTERNOONS) -> DataFrame:
    """Revenue, visitors and units for one made-up question; by default, English drama and musical afternoons around Easter."""
    return forecast_on_request_job(spark, data_dir, question, work_dir(spark, "forecast_on_request"))
