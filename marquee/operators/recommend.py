"""Partner-class and product recommendation from rules and item vectors.

Item vectors are either learned factors (``learn.als_factors``) or the
deterministic stand-in vectors below; every ranking operator takes them as a
DataFrame ``(context_id, level, item, vector)``, so both run the same code.
Pair tables are bounded by the item vocabulary of one context and level
(classes, or the products of the catalogue), never by basket rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


from marquee.functions.vectors import cosine, dot, mean_vector, norm
from marquee.settings import SLOT_NAMES, RecParams

BASKET = ["site", "timestamp"]


def interactions(selection: DataFrame, train_items: DataFrame, recency: DataFrame,
                 classes: DataFrame) -> DataFrame:
    """Recency-weighted units of each class and classed product in each selected training basket."""
    classed = classes.select(F.col("product").alias("item"), F.lit("product").alias("level"))
    items = train_items.where(F.col("qty") > 0)
    kept = (items.where(F.col("level") == "class")
            .unionByName(items.where(F.col("level") == "product").join(classed, ["level", "item"], "left_semi")))
    return (selection.select("context_id", *BASKET)
            .join(kept.select(*BASKET, "level", "item", "qty"), BASKET)
            .join(recency.select(*BASKET, "recency"), BASKET, "left")
            .select("context_id", "level", *BASKET, "item",
                    (F.col("qty") * F.coalesce(F.col("recency"), F.lit(1.0))).alias("rating")))


def slot_flags(train_segments: DataFrame) -> DataFrame:
    """Per basket, a 0/1 flag for each trading slot in show (fixed slot order)."""
    slots = train_segments.where((F.col("dimension") == "Slot") & (F.col("n") > 0))
    return (slots.groupBy(*BASKET)
            .agg(*[F.max(F.when(F.col("value") == s.upper(), 1).otherwise(0)).alias(f"_s{i}")
                   for i, s in enumerate(SLOT_NAMES)]))


def standin_item_vectors(selection: DataFrame, train_items: DataFrame, train_segments: DataFrame,
                         classes: DataFrame) -> DataFrame:
    """Per context, level and item: selected baskets holding the item, counted by slot in show."""
    classed = classes.select(F.col("product").alias("item"), F.lit("product").alias("level"))
    items = train_items.where(F.col("qty") > 0)
    kept = (items.where(F.col("level") == "class")
            .unionByName(items.where(F.col("level") == "product").join(classed, ["level", "item"], "left_semi"))
            .select(*BASKET, "level", "item"))
    flagged = kept.join(slot_flags(train_segments), BASKET, "left")
    n = len(SLOT_NAMES)
    sums = [F.sum(F.coalesce(F.col(f"_s{i}"), F.lit(0))).alias(f"_v{i}") for i in range(n)]
    per_item = (selection.select("context_id", *BASKET).join(flagged, BASKET)
                .groupBy("context_id", "level", "item").agg(*sums))
    return per_item.select("context_id", "level", "item",
                           F.array(*[F.col(f"_v{i}").cast("double") for i in range(n)]).alias("vector"))


def item_cosine(vectors: DataFrame) -> DataFrame:
    """Cosine of every ordered pair of distinct items of one context and level."""
    a = vectors.select("context_id", "level", F.col("item").alias("item_a"), F.col("vector").alias("_va"))
    b = vectors.select("context_id", "level", F.col("item").alias("item_b"), F.col("vector").alias("_vb"))
    return (a.join(b, ["context_id", "level"]).where(F.col("item_a") != F.col("item_b"))
            .select("context_id", "level", "item_a", "item_b", cosine(F.col("_va"), F.col("_vb")).alias("cosine")))


# Items compared at a time.
BLOCK_ITEMS = 256


def similar_items(vectors: DataFrame, k: int = 40, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Each item's ``k`` nearest items of its context and level by cosine, then by name.

    Items are compared with whole blocks of others. A block gives back a short list, and
    an item's short lists are merged, so pairs of items never become rows.
    """
    group = ["context_id", "level"]
    sizes = vectors.groupBy(*group).agg(F.ceil(F.count("*") / block_items).alias("_blocks"))
    items = vectors.withColumn("norm", norm(F.col("vector")))
    blocks = (items.join(sizes, group).groupBy(*group, F.pmod(F.xxhash64("item"), F.col("_blocks")).alias("_block"))
              .agg(F.collect_list(F.struct("item", "vector", "norm")).alias("others")).drop("_block"))

    def compared(other: Column) -> Column:
        size = F.col("norm") * other["norm"]
        value = F.coalesce(F.when(size > 0, dot(F.col("vector"), other["vector"]) / size), F.lit(0.0))
        return F.struct((-value).alias("distance"), other["item"].alias("neighbour"))

    def nearest(lists: Column) -> Column:
        return F.slice(F.array_sort(lists), 1, k)

    others = F.filter("others", lambda other: other["item"] != F.col("item"))
    short = items.join(blocks, group).select(*group, "item", nearest(F.transform(others, compared)).alias("near"))
    merged = short.groupBy(*group, "item").agg(nearest(F.flatten(F.collect_list("near"))).alias("near"))
    return (merged.select(*group, "item", F.posexplode("near").alias("_place", "_near"))
            .select(*group, "item", "_near.neighbour", (F.col("_place") + 1).alias("rank"), (-F.col("_near.distance")).alias("cosine")))


def partner_candidates(rules: DataFrame, ctx: DataFrame) -> DataFrame:
    """The strongest rule per (context, partner) among rules holding the context's target."""
    with_target = (rules.join(ctx.select("context_id", F.col("target").alias("target_class")),
                              "context_id")
                   .where(F.array_contains("antecedents", F.col("target_class"))
                          | F.array_contains("consequents", F.col("target_class"))))
    partners = (with_target
                .withColumn("partner_class", F.explode(F.array_remove(
                    F.array_union("antecedents", "consequents"), F.col("target_class"))))
                .withColumn("_items", F.size("antecedents") + F.size("consequents"))
                .withColumn("_target_first", F.array_contains("antecedents", F.col("target_class")))
                .withColumn("_text", F.concat_ws(" -> ", F.array_join("antecedents", ", "),
                                                 F.array_join("consequents", ", "))))
    best = Window.partitionBy("context_id", "partner_class").orderBy(
        F.desc("lift"), F.asc("_items"), F.desc("_target_first"), F.desc("confidence"), F.asc("_text"))
    return (partners.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
            .select("context_id", "target_class", "partner_class", "support", "confidence", "lift"))


RANK_KEYS = {
    "similarity": ("class_cosine", "lift"),
    "lift": ("lift", "class_cosine"),
    "confidence": ("confidence", "lift"),
    "support": ("support", "lift"),
}


def class_similarity(candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add class_cosine(target, partner) from class-level vectors; 0 when either is missing."""
    cls = vectors.where(F.col("level") == "class")
    tv = cls.select("context_id", F.col("item").alias("target_class"), F.col("vector").alias("_tv"))
    pv = cls.select("context_id", F.col("item").alias("partner_class"), F.col("vector").alias("_pv"))
    return (candidates.join(tv, ["context_id", "target_class"], "left")
            .join(pv, ["context_id", "partner_class"], "left")
            .withColumn("class_cosine", cosine(F.col("_tv"), F.col("_pv")))
            .drop("_tv", "_pv"))


def partner_classes(rules: DataFrame, ctx: DataFrame, vectors: DataFrame,
                    params: RecParams = RecParams()) -> DataFrame:
    """Top partner classes per context: strongest rule per partner plus class similarity."""
    scored = class_similarity(partner_candidates(rules, ctx), vectors)
    first, second = RANK_KEYS[params.rank_by]
    order = Window.partitionBy("context_id").orderBy(F.desc(first), F.desc(second), F.asc("partner_class"))
    return (scored.withColumn("class_rank", F.row_number().over(order))
            .where(F.col("class_rank") <= params.top_classes)
            .select("context_id", "target_class", "partner_class", "class_rank", "support", "confidence",
                    "lift", "class_cosine"))


def target_profiles(vectors: DataFrame, ctx: DataFrame, classes: DataFrame) -> DataFrame:
    """Per context: the entry-wise mean vector of the target class's products that have a vector."""
    prod = vectors.where(F.col("level") == "product").select("context_id", F.col("item").alias("product"), "vector")
    of_target = (prod.join(classes.select("product", "item_class"), "product")
                 .join(ctx.select("context_id", F.col("target").alias("item_class")),
                       ["context_id", "item_class"]))
    return mean_vector(of_target, ["context_id"], "vector", "profile")


def product_cosines(partners: DataFrame, vectors: DataFrame, ctx: DataFrame, classes: DataFrame) -> DataFrame:
    """Cosine between the target profile and every product (with a vector) of each chosen partner."""
    prod = vectors.where(F.col("level") == "product").select("context_id", F.col("item").alias("product"), "vector")
    cand = (partners.select("context_id", "partner_class")
            .join(classes.select("product", F.col("item_class").alias("partner_class")),
                  "partner_class")
            .join(prod, ["context_id", "product"]))
    return (cand.join(target_profiles(vectors, ctx, classes), "context_id")
            .select("context_id", "partner_class", "product",
                    cosine(F.col("profile"), F.col("vector")).alias("sku_cosine")))


def partner_products(partners: DataFrame, vectors: DataFrame, ctx: DataFrame, classes: DataFrame,
                     params: RecParams = RecParams()) -> DataFrame:
    cos = product_cosines(partners, vectors, ctx, classes)
    order = Window.partitionBy("context_id", "partner_class").orderBy(F.desc("sku_cosine"), F.asc("product"))
    return (cos.withColumn("sku_rank", F.row_number().over(order))
            .where(F.col("sku_rank") <= params.skus_per_class)
            .select("context_id", "partner_class", "product", "sku_rank", "sku_cosine"))


def hybrid_product_rank(partners: DataFrame, vectors: DataFrame, ctx: DataFrame, classes: DataFrame,
                        frequency: DataFrame, params: RecParams = RecParams()) -> DataFrame:
    """Blend normalised basket frequency with similarity to the target profile, per partner."""
    n = params.hybrid_products
    keep = max(3 * n, 30)
    cos = product_cosines(partners, vectors, ctx, classes)
    best = Window.partitionBy("context_id", "partner_class").orderBy(F.desc("sku_cosine"), F.asc("product"))
    cos = cos.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= keep).drop("_r")
    cand = (partners.select("context_id", "partner_class")
            .join(classes.select("product", F.col("item_class").alias("partner_class")),
                  "partner_class"))
    freq = frequency.select("context_id", "product", F.col("score").alias("frequency_score"))
    a = params.hybrid_alpha
    scored = (cand.join(cos, ["context_id", "partner_class", "product"], "left")
              .join(freq, ["context_id", "product"], "left")
              .withColumn("frequency_score", F.coalesce(F.col("frequency_score"), F.lit(0.0)))
              .withColumn("cosine", F.coalesce(F.col("sku_cosine"), F.lit(0.0)))
              .withColumn("score", F.lit(a) * F.col("frequency_score") + F.lit(1 - a) * F.col("cosine")))
    order = Window.partitionBy("context_id", "partner_class").orderBy(F.desc("score"), F.asc("product"))
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("context_id", "partner_class", "product", "rank", "frequency_score", "cosine", "score"))


def resort_partners(partners: DataFrame, products: DataFrame) -> DataFrame:
    """Reorder the chosen partners under every display option; rank 1 is the headline."""
    best = products.where(F.col("sku_rank") == 1).select("context_id", "partner_class",
                                                         F.col("product").alias("best_product"))
    opts = []
    for option, (first, second) in RANK_KEYS.items():
        order = Window.partitionBy("context_id").orderBy(F.desc(first), F.desc(second), F.asc("partner_class"))
        opts.append(partners.withColumn("option", F.lit(option)).withColumn("rank", F.row_number().over(order)))
    out = opts[0]
    for o in opts[1:]:
        out = out.unionByName(o)
    return (out.join(best, ["context_id", "partner_class"], "left")
            .select("context_id", "option", "partner_class", "rank", (F.col("rank") == 1).alias("headline"),
                    "best_product"))


def ranked_list(partners: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """One ordered product list per context: partner order, then product order, first place kept."""
    joined = products.join(partners.select("context_id", "partner_class", "class_rank"),
                           ["context_id", "partner_class"])
    first = (joined.groupBy("context_id", "product")
             .agg(F.min(F.struct("class_rank", "sku_rank")).alias("_first")))
    order = Window.partitionBy("context_id").orderBy(F.col("_first.class_rank"), F.col("_first.sku_rank"),
                                                     F.col("product"))
    whole = Window.partitionBy("context_id")
    return (first.withColumn("position", F.row_number().over(order))
            .withColumn("list_length", F.count(F.lit(1)).over(whole).cast("int"))
            .select("context_id", "position", "product", F.col("_first.class_rank").alias("class_rank"),
                    F.col("_first.sku_rank").alias("sku_rank"), "list_length",
                    F.least(F.lit(k), F.col("list_length")).alias("effective_k")))


def decision_table(partners: DataFrame, products: DataFrame, ctx: DataFrame, train_status: DataFrame) -> DataFrame:
    """Every partner and product per context with its scores, plus marker rows.

    status: 'ok'; 'no_products' for a partner without products; 'no_partners'
    for a context with baskets but no partner; 'no_baskets' or 'unmatched' for
    a context that selects nothing.
    """
    rows = (partners.join(products.select("context_id", "partner_class", "product", "sku_rank", "sku_cosine"),
                          ["context_id", "partner_class"], "left")
            .select("context_id", "target_class", "partner_class",
                    F.col("support").alias("partner_support"), F.col("confidence").alias("partner_confidence"),
                    F.col("lift").alias("partner_lift"), F.col("class_cosine").alias("partner_class_score"),
                    "product", F.col("sku_cosine").alias("product_score"),
                    F.when(F.col("product").isNull(), F.lit("no_products")).otherwise(F.lit("ok")).alias("status"),
                    "class_rank", "sku_rank"))
    has_partner = partners.select("context_id").distinct()
    markers = (ctx.select("context_id", F.col("target").alias("target_class"))
               .join(train_status.select("context_id", "status"), "context_id")
               .join(has_partner, "context_id", "left_anti")
               .select("context_id", "target_class",
                       F.when(F.col("status") == "ok", F.lit("no_partners")).otherwise(F.col("status")).alias("status")))
    null = F.lit(None)
    markers = markers.select(
        "context_id", "target_class", null.cast("string").alias("partner_class"),
        null.cast("double").alias("partner_support"), null.cast("double").alias("partner_confidence"),
        null.cast("double").alias("partner_lift"), null.cast("double").alias("partner_class_score"),
        null.cast("string").alias("product"), null.cast("double").alias("product_score"), "status",
        null.cast("int").alias("class_rank"), null.cast("int").alias("sku_rank"))
    return rows.unionByName(markers)
