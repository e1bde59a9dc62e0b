"""Product classes, recency weights, the segment catalogue and context resolution.

A *context* is a set of audience criteria (dimension -> one or more values):
values within a dimension are alternatives, dimensions must all hold. Contexts,
targets and segments are columns, so one job answers every request at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import safe_ratio
from marquee.functions.sizing import explode_values
from marquee.functions.text import strip
from marquee.settings import BASKET_CLASSES, DAYS_PER_MONTH, FOLDERS, RECENCY_TIERS

BASKET = ["site", "timestamp"]


def product_classes(train_lines: DataFrame) -> DataFrame:
    """Each product (upper-cased) with the class of its earliest training line and its class count."""
    first = F.struct("timestamp", "source_file", "row_no")
    return (train_lines.groupBy(F.upper(F.col("product_name")).alias("product"))
            .agg(F.min_by("item_class", first).alias("item_class"),
                 F.size(F.collect_set("item_class")).cast("long").alias("n_classes")))


def recency_tier(months: Column, tiers=RECENCY_TIERS) -> Column:
    expr = None
    for bound, weight in tiers:
        cond = months < F.lit(bound) if bound != float("inf") else F.lit(True)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return expr


def recency_weights(train_baskets: DataFrame, enabled: bool = True, tiers=RECENCY_TIERS) -> DataFrame:
    """Recency weight of every training basket from its age before the newest training hour.

    ``newest`` is a scalar subquery over all training baskets, so it is taken
    before any context filter and needs no join.
    """
    newest = train_baskets.agg(F.max("timestamp")).scalar()
    age_days = F.floor(F.timestamp_diff("HOUR", F.col("timestamp"), newest) / F.lit(24)).cast("long")
    months = F.floor(age_days / F.lit(DAYS_PER_MONTH))
    weight = recency_tier(months, tiers) if enabled else F.lit(1.0)
    return train_baskets.select("site", "timestamp", age_days.alias("age_days"), weight.alias("recency"))


def segment_catalog(train_segments: DataFrame, train_baskets: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Segment values present in at least ``min_baskets`` training baskets with sales."""
    present = (train_segments.where(F.col("n") > 0)
               .join(train_baskets.select(*BASKET), BASKET, "left_semi"))
    return (present.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("baskets"))
            .where(F.col("baskets") >= min_baskets)
            .withColumn("label", F.concat_ws(" · ", "dimension", "value")))


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Request rows with canonical dimension, upper-cased value and target."""
    dim = strip(F.col("dimension"))
    return requests.select(
        "context_id", "label",
        F.upper(strip(F.col("target_class"))).alias("target"),
        F.when(dim.isNotNull(), F.initcap(F.lower(dim))).alias("dimension"),
        F.upper(strip(F.col("value"))).alias("criterion"),
    )


def contexts(requests: DataFrame) -> DataFrame:
    """One row per context: label, normalised target and the number of criterion dimensions."""
    req = normalize_requests(requests)
    return (req.groupBy("context_id")
            .agg(F.first("label").alias("label"), F.first("target").alias("target"),
                 F.count_distinct("dimension").alias("n_dims")))


def criteria(requests: DataFrame) -> DataFrame:
    return (normalize_requests(requests).where(F.col("dimension").isNotNull())
            .select("context_id", "dimension", "criterion").distinct())


def resolve_criteria(requests: DataFrame, segments: DataFrame, folders=FOLDERS) -> DataFrame:
    """Segment values each criterion resolves to, per folder: exact match first, else substring.

    Columns: context_id, folder, dimension, criterion, value (null when unmatched).
    """
    crit = explode_values(criteria(requests), "folder", list(folders))
    values = segments.select("folder", "dimension", "value").distinct()
    cand = (crit.join(values, ["folder", "dimension"], "left")
            .withColumn("_exact", F.coalesce(F.col("value") == F.col("criterion"), F.lit(False)))
            .withColumn("_sub", F.coalesce(F.col("value").contains(F.col("criterion")), F.lit(False))))
    group = Window.partitionBy("context_id", "folder", "dimension", "criterion")
    resolved = (cand.withColumn("_any_exact", F.max("_exact").over(group))
                .where(F.col("_exact") | (~F.col("_any_exact") & F.col("_sub")))
                .select("context_id", "folder", "dimension", "criterion", "value"))
    unmatched = (crit.join(resolved, ["context_id", "folder", "dimension", "criterion"], "left_anti")
                 .withColumn("value", F.lit(None).cast("string")))
    return resolved.unionByName(unmatched)


def filter_context(requests: DataFrame, baskets: DataFrame, segments: DataFrame,
                   folders=FOLDERS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Baskets selected by each context, per folder.

    Returns (selection, resolution, status): selection has context_id, folder,
    site, timestamp; resolution is ``resolve_criteria``; status has
    context_id, folder, status ('ok', 'unmatched' or 'no_baskets') and baskets.
    """
    ctx = contexts(requests)
    resolution = resolve_criteria(requests, segments, folders)
    unmatched_ctx = (resolution.where(F.col("value").isNull())
                     .select("context_id", "folder").distinct())
    usable = (resolution.where(F.col("value").isNotNull())
              .join(unmatched_ctx, ["context_id", "folder"], "left_anti"))
    wanted = usable.select("context_id", "folder", "dimension", "value").distinct()
    with_dims = ctx.select("context_id", "n_dims")
    matched = (segments.where(F.col("n") > 0)
               .join(wanted, ["folder", "dimension", "value"])
               .groupBy("context_id", "folder", *BASKET)
               .agg(F.count_distinct("dimension").alias("_dims"))
               .join(with_dims, "context_id")
               .where(F.col("_dims") == F.col("n_dims"))
               .select("context_id", "folder", *BASKET))
    selected_by_criteria = matched.join(baskets.select("folder", *BASKET), ["folder", *BASKET], "left_semi")
    everything = explode_values(ctx.where(F.col("n_dims") == 0).select("context_id"),
                                                   "folder", list(folders))
    selected_all = baskets.select("folder", *BASKET).join(everything, "folder")
    selection = (selected_by_criteria.select("context_id", "folder", *BASKET)
                 .unionByName(selected_all.select("context_id", "folder", *BASKET)))

    counts = selection.groupBy("context_id", "folder").agg(F.count(F.lit(1)).alias("baskets"))
    grid = explode_values(ctx.select("context_id"), "folder", list(folders))
    status = (grid.join(counts, ["context_id", "folder"], "left")
              .join(unmatched_ctx.withColumn("_unmatched", F.lit(True)), ["context_id", "folder"], "left")
              .select("context_id", "folder",
                      F.when(F.col("_unmatched"), F.lit("unmatched"))
                      .when(F.coalesce(F.col("baskets"), F.lit(0)) == 0, F.lit("no_baskets"))
                      .otherwise(F.lit("ok")).alias("status"),
                      F.coalesce(F.col("baskets"), F.lit(0)).alias("baskets")))
    return selection, resolution, status


def target_quantities(selection: DataFrame, ctx: DataFrame, items: DataFrame) -> DataFrame:
    """Selected baskets with the context's target-class quantity (0 when absent)."""
    targets = ctx.select("context_id", "target")
    class_items = items.where(F.col("level") == "class").select(
        "folder", *BASKET, F.col("item").alias("target"), F.col("qty").alias("target_qty"))
    return (selection.join(targets, "context_id")
            .join(class_items, ["folder", *BASKET, "target"], "left")
            .withColumn("target_qty", F.coalesce(F.col("target_qty"), F.lit(0))))


def context_summary(selection: DataFrame, ctx: DataFrame, items: DataFrame) -> DataFrame:
    """Per context: baskets, share with the target class, target units and date range."""
    tq = target_quantities(selection, ctx, items)
    per = (tq.groupBy("context_id")
           .agg(F.count(F.lit(1)).alias("baskets"),
                F.count_if(F.col("target_qty") > 0).alias("_with"),
                F.sum("target_qty").alias("target_units"),
                F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")))
    return (ctx.select("context_id").join(per, "context_id", "left")
            .select("context_id",
                    F.coalesce(F.col("baskets"), F.lit(0)).alias("baskets"),
                    safe_ratio(F.col("_with"), F.col("baskets")).alias("target_share"),
                    F.coalesce(F.col("target_units"), F.lit(0)).cast("long").alias("target_units"),
                    F.to_date("_first").alias("first_date"), F.to_date("_last").alias("last_date")))


def segment_composition(selection: DataFrame, resolution: DataFrame, status: DataFrame,
                        segments: DataFrame) -> DataFrame:
    """Per context and resolved criterion value: selected baskets showing that value (0 kept)."""
    usable = (resolution.where(F.col("value").isNotNull())
              .join(status.where(F.col("status") != "unmatched"), ["context_id", "folder"], "left_semi")
              .select("context_id", "folder", "dimension", "value").distinct())
    shown = (selection.join(segments.where(F.col("n") > 0), ["folder", *BASKET])
             .join(usable, ["context_id", "folder", "dimension", "value"], "left_semi")
             .groupBy("context_id", "folder", "dimension", "value").agg(F.count(F.lit(1)).alias("baskets")))
    return (usable.join(shown, ["context_id", "folder", "dimension", "value"], "left")
            .select("context_id", "dimension", "value",
                    F.coalesce(F.col("baskets"), F.lit(0)).alias("baskets")))


def monthly_trend(selection: DataFrame, ctx: DataFrame, items: DataFrame) -> DataFrame:
    """Per context and month (yyyy-MM): selected baskets containing the target class."""
    tq = target_quantities(selection, ctx, items).where(F.col("target_qty") > 0)
    return (tq.groupBy("context_id", F.date_format("timestamp", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("baskets")))


def copurchased_classes(selection: DataFrame, ctx: DataFrame, items: DataFrame) -> DataFrame:
    """Among selected baskets holding the target, how many hold each other basket class."""
    with_target = (target_quantities(selection, ctx, items).where(F.col("target_qty") > 0)
                   .select("context_id", "folder", *BASKET, "target"))
    class_items = items.where((F.col("level") == "class") & (F.col("qty") > 0)).select(
        "folder", *BASKET, F.col("item").alias("item_class"))
    counts = (with_target.join(class_items, ["folder", *BASKET])
              .where(F.col("item_class") != F.col("target"))
              .groupBy("context_id", "item_class").agg(F.count(F.lit(1)).alias("baskets")))
    grid = (explode_values(ctx.select("context_id", "target"), "item_class", list(BASKET_CLASSES))
            .where(F.col("item_class") != F.col("target")))
    ranked = Window.partitionBy("context_id").orderBy(F.desc("baskets"), F.asc("item_class"))
    return (grid.join(counts, ["context_id", "item_class"], "left")
            .withColumn("baskets", F.coalesce(F.col("baskets"), F.lit(0)))
            .withColumn("rank", F.row_number().over(ranked))
            .select("context_id", "item_class", "baskets", "rank"))


def product_basket_counts(selection: DataFrame, items: DataFrame, classes: DataFrame,
                          context_ids: list) -> DataFrame:
    """Per context and classed product: selected baskets holding it (0 kept for every product)."""
    products = items.where((F.col("level") == "product") & (F.col("qty") > 0)).select(
        "folder", *BASKET, F.col("item").alias("product"))
    counts = (selection.join(products, ["folder", *BASKET])
              .groupBy("context_id", "product").agg(F.count(F.lit(1)).alias("baskets")))
    grid = (explode_values(classes.select("product", "item_class"), "context_id", context_ids)
            .withColumn("context_id", F.col("context_id").cast("long")))
    return (grid.join(counts, ["context_id", "product"], "left")
            .select("context_id", "item_class", "product",
                    F.coalesce(F.col("baskets"), F.lit(0)).alias("baskets")))


def top_products_in_class(counts: DataFrame, k: int = 10) -> DataFrame:
    ranked = Window.partitionBy("context_id", "item_class").orderBy(F.desc("baskets"), F.asc("product"))
    return (counts.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("context_id", "item_class", "product", "baskets", "rank"))


def normalized_frequency(counts: DataFrame) -> DataFrame:
    """A product's basket count over the largest in its class and context; 0 when that is 0."""
    top = Window.partitionBy("context_id", "item_class")
    best = F.max("baskets").over(top)
    return counts.withColumn("score", F.when(best > 0, F.col("baskets") / best).otherwise(F.lit(0.0)))
