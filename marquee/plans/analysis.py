"""Context, mining and recommendation queries over the training and holdout baskets.

Recommendation queries here rank with the deterministic stand-in item vectors
(basket counts by trading slot); ``marquee.plans.learning`` runs the same
ranking on learned factors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.sizing import bounded_values
from marquee.operators import evaluate, mining, recommend, reports
from marquee.operators import segments as seg
from marquee.plans.workspace import Workspace
from marquee.settings import EvalParams, RecParams


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.shared(spark, data_dir)


# --- segments and contexts ----------------------------------------------------------------------

def product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).product_classes


def recency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).recency(True)


def segment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).catalog


def filter_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets selected by every requested context, in the train and holdout folders."""
    return _ws(spark, data_dir).selection


def context_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each context's status per folder: ok, unmatched or no_baskets, with its basket count."""
    return _ws(spark, data_dir)._filter[2]


def context_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return seg.context_summary(ws.selection_of("train"), ws.contexts, ws.items_of("train"))


def segment_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return seg.segment_composition(ws.selection_of("train"), ws.resolution.where(F.col("folder") == "train"),
                                   ws.status_of("train"), ws.segments_of("train"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return seg.monthly_trend(ws.selection_of("train"), ws.contexts, ws.items_of("train"))


def copurchased_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return seg.copurchased_classes(ws.selection_of("train"), ws.contexts, ws.items_of("train"))


def top_products_in_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.top_products_in_class(_ws(spark, data_dir).product_counts, 10)


def normalized_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.normalized_frequency(_ws(spark, data_dir).product_counts)


def segment_explorer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return reports.explorer_domains(ws.baskets_of("train"), ws.items_of("train"), ws.catalog)


# --- mining ----------------------------------------------------------------------------------------

def basket_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.basket_weights(_ws(spark, data_dir).weighted_default)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).itemsets


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).rules


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).segment_rules


def top_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.top_combos(_ws(spark, data_dir).rules, 10)


def strongest_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return mining.strongest_pairing(ws.global_rules(recency=False, min_lift=0.1), ws.targets)


def export_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global and per-segment rules of every context as readable text."""
    ws = _ws(spark, data_dir)
    metrics = ["support", "confidence", "lift", "leverage", "conviction"]
    glob = ws.rules.select("context_id", F.lit("global").alias("scope"),
                           F.array_join("antecedents", ", ").alias("antecedents"),
                           F.array_join("consequents", ", ").alias("consequents"), *metrics)
    per_segment = ws.segment_rules.select(
        "context_id", F.concat_ws(" · ", "dimension", "value").alias("scope"),
        F.col("antecedent").alias("antecedents"), F.col("consequent").alias("consequents"), *metrics)
    return glob.unionByName(per_segment)


# --- stand-in recommendation ------------------------------------------------------------------------

def standin_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).standin_vectors


def item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.item_cosine(_ws(spark, data_dir).standin_vectors)


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.similar_items(_ws(spark, data_dir).standin_vectors, RecParams().neighbours)


def _partners(ws: Workspace, params: RecParams = RecParams()) -> DataFrame:
    return recommend.partner_classes(ws.rules, ws.contexts, ws.standin_vectors, params)


def _products(ws: Workspace, partners: DataFrame, params: RecParams = RecParams()) -> DataFrame:
    return recommend.partner_products(partners, ws.standin_vectors, ws.contexts, ws.product_classes, params)


def partner_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _partners(_ws(spark, data_dir))


def partner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return _products(ws, _partners(ws))


def hybrid_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return recommend.hybrid_product_rank(_partners(ws), ws.standin_vectors, ws.contexts, ws.product_classes,
                                         seg.normalized_frequency(ws.product_counts))


def resort_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    partners = _partners(ws)
    return recommend.resort_partners(partners, _products(ws, partners))


def _ranked(ws: Workspace, k: int) -> DataFrame:
    partners = _partners(ws)
    return recommend.ranked_list(partners, _products(ws, partners), k)


def ranked_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(_ws(spark, data_dir), EvalParams().k)


def _holdout_metrics(ws: Workspace, lists: DataFrame, k: int) -> DataFrame:
    return evaluate.holdout_metrics(lists, ws.selection_of("holdout"), ws.contexts, ws.items_of("holdout"),
                                    ws.status_of("holdout"), k)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    k = EvalParams().k
    return _holdout_metrics(ws, _ranked(ws, k), k)


def compare_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    k = EvalParams().k
    metrics = _holdout_metrics(ws, _ranked(ws, k), k)
    counts = evaluate.target_basket_counts(ws.selection_of("holdout"), ws.contexts, ws.items_of("holdout"))
    return evaluate.compare_contexts(metrics, ws.contexts, counts)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    k = EvalParams().k
    metrics = _holdout_metrics(ws, _ranked(ws, k), k)
    pairing = mining.strongest_pairing(ws.global_rules(recency=False, min_lift=0.1), ws.targets)
    return evaluate.overview_kpis(ws.targets, ws.baskets_of("train"), pairing, metrics, ws.contexts)


def _decisions(ws: Workspace) -> DataFrame:
    if "_decision_table" not in ws.__dict__:
        partners = _partners(ws)
        table = recommend.decision_table(partners, _products(ws, partners), ws.contexts, ws.status_of("train"))
        ws.__dict__["_decision_table"] = ws._keep(table)
    return ws.__dict__["_decision_table"]


def decision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decisions(_ws(spark, data_dir)).drop("class_rank", "sku_rank")


def scenario_pair(ws: Workspace) -> tuple[int, int]:
    """The two smallest context ids that share a target class."""
    ids = (ws.contexts.groupBy("target").agg(F.sort_array(F.collect_list("context_id")).alias("ids"))
           .where(F.size("ids") >= 2).select(F.slice("ids", 1, 2).alias("pair")))
    pairs = sorted(tuple(r["pair"]) for r in ids.collect())
    if not pairs:
        raise ValueError("no two contexts share a target class")
    return pairs[0]


def _scenario(ws: Workspace, context_id: int, top: int, skus: int) -> tuple[DataFrame, DataFrame]:
    params = RecParams(top_classes=top, skus_per_class=skus)
    partners = _partners(ws, params).where(F.col("context_id") == context_id)
    return partners, _products(ws, partners, params)


def scenario_partner_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    a, b = scenario_pair(ws)
    return reports.scenario_partner_diff(_scenario(ws, a, 3, 3)[0], _scenario(ws, b, 3, 3)[0])


def scenario_product_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    a, b = scenario_pair(ws)
    pa, prod_a = _scenario(ws, a, 3, 2)
    pb, prod_b = _scenario(ws, b, 3, 2)
    return reports.scenario_product_diff(reports.scenario_partner_diff(pa, pb), prod_a, prod_b)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_histogram(_decisions(_ws(spark, data_dir)), "partner_class_score", 20)


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_density(_decisions(_ws(spark, data_dir)), "partner_class_score", 200)


def score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    plain = bounded_values(ws.contexts.where(F.col("n_dims") == 0), "context_id")
    rows = _decisions(ws).where((F.col("status") == "ok") & (F.col("context_id") == (plain[0] if plain else -1)))
    return reports.score_quartiles(rows)
