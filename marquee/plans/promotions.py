"""What segment rules are worth later, and the promotion plan of the coming month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import hourly, mining, promotions
from marquee.plans.workspace import Workspace
from marquee.session import work_dir
from marquee.sources.sinks import replaced


def segment_lift_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which audience segments' pairings hold up: every segment rule with its lift in the holdout months."""
    ws = Workspace.shared(spark, data_dir)
    contents = mining.basket_contents(ws.items_of("holdout"))
    recency = ws.baskets_of("holdout").selectExpr("site", "timestamp", "1.0D recency")
    later = mining.weighted_baskets(ws.everyone("holdout"), contents, recency, ws.rule_params.weight_cap)
    return promotions.lift_drift(ws.overall_segment_rules, later, ws.segments_of("holdout"), ws.rule_params.min_lift)


def plan_promotions_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the promotion plan, a folder per site: three pairs of classes for every planned hour."""
    ws = Workspace.shared(spark, data_dir)
    plan = promotions.promotion_plan(hourly.hourly_occupancy(ws.plan_expanded), hourly.basket_segments(ws.plan_expanded),
                                     ws.overall_segment_rules)
    return replaced(plan, f"{out_dir}/promotion_plan", "site")


def plan_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_promotions_job(spark, data_dir, work_dir(spark, "promotions"))
