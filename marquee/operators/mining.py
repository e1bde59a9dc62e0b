"""Weighted association-rule mining over item-class baskets.

Spark's FPGrowth has no weights, no length limit and only single-item
consequents, so mining is expressed with DataFrame operations: identical
baskets are collapsed first (their weights summed, with map-side partial
aggregation), every distinct basket emits its subsets, and subset weights are
summed per group. With the eleven basket classes a group has at most 2,047
distinct baskets however many rows it covers, so the hot groups cost no more
than the small ones. The group columns (context, segment) are ordinary keys:
one job mines every context at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.settings import RuleParams

BASKET = ["site", "timestamp"]


def basket_contents(train_items: DataFrame) -> DataFrame:
    """Per training basket: total class units and the sorted classes present."""
    classes = train_items.where((F.col("level") == "class") & (F.col("qty") > 0))
    return (classes.groupBy(*BASKET)
            .agg(F.sum("qty").alias("units"), F.sort_array(F.collect_list("item")).alias("items")))


def weighted_baskets(selection: DataFrame, contents: DataFrame, recency: DataFrame,
                     cap: int = 8) -> DataFrame:
    """Every selected basket with items and weight = clamp(rint(units x recency), 0, cap), zeros kept."""
    weight = F.least(F.greatest(F.rint(F.col("units") * F.col("recency")), F.lit(0.0)),
                     F.lit(float(cap))).cast("int")
    return (selection.select("context_id", *BASKET)
            .join(contents, BASKET)
            .join(recency.select(*BASKET, "recency"), BASKET, "left")
            .withColumn("recency", F.coalesce(F.col("recency"), F.lit(1.0)))
            .select("context_id", *BASKET, "items", "units", weight.alias("weight")))


def basket_weights(weighted: DataFrame) -> DataFrame:
    return weighted.where(F.col("weight") > 0).select("context_id", *BASKET, "items", "weight")


def _combinations_sql(items: str, k: int) -> str:
    """SQL for all k-element combinations of a sorted array, in lexicographic order."""
    body = "array(" + ", ".join(f"{items}[i{j}]" for j in range(k)) + ")"
    for j in reversed(range(k)):
        lower = "0" if j == 0 else f"i{j - 1} + 1"
        body = (f"transform(filter(sequence(0, size({items}) - 1), i{j} -> i{j} >= {lower}), "
                f"i{j} -> {body})")
    for _ in range(k - 1):
        body = f"flatten({body})"
    return body


def subsets(items: str, max_len: int = 0) -> Column:
    """All non-empty subsets of an array column (at most ``max_len`` elements when > 0)."""
    if max_len and max_len > 0:
        parts = [_combinations_sql(items, k) for k in range(1, max_len + 1)]
        return F.expr(parts[0] if len(parts) == 1 else "concat(" + ", ".join(parts) + ")")
    return F.expr(
        f"transform(sequence(1, cast(shiftleft(1, size({items})) - 1 as int)), "
        f"m -> filter({items}, (x, i) -> (shiftright(m, i) & 1) = 1))")


def frequent_itemsets(baskets: DataFrame, group: Sequence[str] = ("context_id",),
                      min_support: float = 0.01, max_len: int = 0) -> DataFrame:
    """Weighted frequent class sets per group: support = weight of baskets holding the set / total weight."""
    group = list(group)
    collapsed = (baskets.where(F.col("weight") > 0)
                 .groupBy(*group, "items").agg(F.sum("weight").alias("w")))
    counted = (collapsed.select(*group, "w", F.explode(subsets("items", max_len)).alias("itemset"))
               .groupBy(*group, "itemset").agg(F.sum("w").alias("_w")))
    if group:
        totals = collapsed.groupBy(*group).agg(F.sum("w").alias("_total"))
        counted = counted.join(totals, group)
    else:
        counted = counted.withColumn("_total", collapsed.agg(F.sum("w")).scalar())
    return (counted
            .withColumn("support", F.col("_w") / F.col("_total"))
            .where(F.col("support") >= F.lit(min_support))
            .select(*group, "itemset", F.size("itemset").alias("length"), "support"))


def association_rules(itemsets: DataFrame, group: Sequence[str] = ("context_id",),
                      min_confidence: float = 0.05, min_lift: float = 1.2) -> DataFrame:
    """Every split A -> C of each frequent set (multi-item consequents included) with five metrics.

    conviction is null where confidence is 1 (infinite). Thresholds are inclusive.
    """
    group = list(group)
    splits = F.expr(
        "transform(sequence(1, cast(shiftleft(1, size(itemset)) - 2 as int)), "
        "m -> struct(filter(itemset, (x, i) -> (shiftright(m, i) & 1) = 1) as a, "
        "filter(itemset, (x, i) -> (shiftright(m, i) & 1) = 0) as c))")
    sets = itemsets.where(F.col("length") >= 2).select(*group, "itemset", "support")
    pairs = sets.select(*group, "support", F.inline(splits))
    ante = itemsets.select(*group, F.col("itemset").alias("a"), F.col("support").alias("antecedent_support"))
    cons = itemsets.select(*group, F.col("itemset").alias("c"), F.col("support").alias("consequent_support"))
    confidence = F.col("support") / F.col("antecedent_support")
    rules = (pairs.join(ante, [*group, "a"]).join(cons, [*group, "c"])
             .withColumn("confidence", confidence)
             .withColumn("lift", F.col("confidence") / F.col("consequent_support"))
             .withColumn("leverage", F.col("support") - F.col("antecedent_support") * F.col("consequent_support"))
             .withColumn("conviction", F.when(F.col("confidence") < 1.0,
                                              (F.lit(1.0) - F.col("consequent_support"))
                                              / (F.lit(1.0) - F.col("confidence")))))
    return (rules.where((F.col("lift") >= F.lit(min_lift)) & (F.col("confidence") >= F.lit(min_confidence)))
            .select(*group, F.col("a").alias("antecedents"), F.col("c").alias("consequents"),
                    "antecedent_support", "consequent_support", "support", "confidence", "lift",
                    "leverage", "conviction"))


def mine_rules(baskets: DataFrame, params: RuleParams, group: Sequence[str] = ("context_id",)) -> DataFrame:
    sets = frequent_itemsets(baskets, group, params.min_support, params.max_len)
    return association_rules(sets, group, params.min_confidence, params.min_lift)


def segment_rules(weighted: DataFrame, train_segments: DataFrame, catalog: DataFrame,
                  params: RuleParams) -> DataFrame:
    """Pair rules inside each catalogued segment of each context.

    A segment is mined when it has at least ``segment_min_baskets`` baskets
    (weight-0 ones included) and total weight of at least the same number.
    """
    seg = (train_segments.where(F.col("n") > 0)
           .join(catalog.select("dimension", "value"), ["dimension", "value"])
           .select(*BASKET, "dimension", "value"))
    in_segment = weighted.join(seg, BASKET)
    group = ["context_id", "dimension", "value"]
    big_enough = (in_segment.groupBy(*group)
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum("weight").alias("_w"))
                  .where((F.col("_n") >= params.segment_min_baskets)
                         & (F.col("_w") >= params.segment_min_baskets))
                  .select(*group))
    mined = in_segment.join(big_enough, group, "left_semi")
    sets = frequent_itemsets(mined, group, params.min_support, params.segment_max_len)
    rules = association_rules(sets, group, params.min_confidence, params.min_lift)
    if params.segment_max_len <= 2:
        rules = rules.where((F.size("antecedents") == 1) & (F.size("consequents") == 1))
    return rules.select(*group, F.col("antecedents")[0].alias("antecedent"),
                        F.col("consequents")[0].alias("consequent"),
                        "support", "confidence", "lift", "leverage", "conviction")


def pair_lifts(baskets: DataFrame, pairs: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``lift`` and ``baskets`` to given pairs (``antecedent, consequent``), without any threshold.

    ``lift`` compares the weight of the group's baskets that hold both items with what
    their single weights suggest: 0 when they never meet, null when either never occurs.
    ``baskets`` counts the group's baskets. Each distinct basket is looked at once per pair.
    """
    group = list(group)
    distinct = (baskets.where(F.col("weight") > 0).groupBy(*group, "items")
                .agg(F.sum("weight").alias("weight"), F.count("*").alias("baskets")))
    first, second = (F.array_contains("items", F.col(side)) for side in ("antecedent", "consequent"))

    def total(holds: Column) -> Column:
        return F.sum(F.when(holds, F.col("weight")))

    counted = (pairs.select(*group, "antecedent", "consequent").distinct().join(distinct, group)
               .groupBy(*group, "antecedent", "consequent")
               .agg(F.sum("baskets").alias("baskets"), F.sum("weight").alias("_all"), total(first).alias("_first"),
                    total(second).alias("_second"), F.coalesce(total(first & second), F.lit(0)).alias("_both")))
    lift = F.col("_both").cast("double") * F.col("_all") / (F.col("_first").cast("double") * F.col("_second"))
    return (pairs.join(counted.select(*group, "antecedent", "consequent", "baskets", lift.alias("lift")),
                       [*group, "antecedent", "consequent"], "left")
            .withColumn("baskets", F.coalesce("baskets", F.lit(0))))


# Numbers of classes bought and offered with them.
SHAPES = ((2, 1), (1, 2), (1, 1))


def top_combos(rules: DataFrame, k: int = 10, shapes: Sequence[tuple[int, int]] = SHAPES) -> DataFrame:
    """Best rules of each shape per context by lift, then confidence, then item names."""
    shape = F.concat(F.size("antecedents").cast("string"), F.lit("->"), F.size("consequents").cast("string"))
    shaped = (rules.withColumn("shape", shape).where(F.col("shape").isin([f"{bought}->{offered}" for bought, offered in shapes]))
              .withColumn("combo_base_items", F.array_join("antecedents", ", "))
              .withColumn("combo_add_on_items", F.array_join("consequents", ", ")))
    order = Window.partitionBy("context_id", "shape").orderBy(
        F.desc("lift"), F.desc("confidence"), F.asc("combo_base_items"), F.asc("combo_add_on_items"))
    return (shaped.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("context_id", "shape", "rank", "combo_base_items", "combo_add_on_items",
                    "lift", "confidence", "support"))


def strongest_pairing(rules: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target: the highest-lift rule that involves it; 'N/A', 0, 0 when there is none.

    ``rules`` is one rule set (no context column); ``targets`` has column target_class.
    """
    involved = (rules.withColumn("target_class", F.explode(F.array_union("antecedents", "consequents")))
                .join(targets, "target_class")
                .withColumn("_others", F.array_sort(F.array_remove(
                    F.array_union("antecedents", "consequents"), F.col("target_class"))))
                .withColumn("partners", F.array_join("_others", ", ")))
    order = Window.partitionBy("target_class").orderBy(
        F.desc("lift"), F.desc("confidence"), F.size("_others"), F.asc("partners"))
    best = (involved.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select("target_class", "partners", "lift", "confidence"))
    return (targets.join(best, "target_class", "left")
            .select("target_class", F.coalesce(F.col("partners"), F.lit("N/A")).alias("partners"),
                    F.coalesce(F.col("lift"), F.lit(0.0)).alias("lift"),
                    F.coalesce(F.col("confidence"), F.lit(0.0)).alias("confidence")))
