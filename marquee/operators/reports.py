"""Summaries behind the explorer's charts and filters, and scenario comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def score_histogram(scores: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins of a score column between its minimum and maximum (empty bins kept)."""
    values = scores.where(F.col(column).isNotNull()).select(F.col(column).alias("v"))
    bounds = values.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / F.lit(float(bins))
    index = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins)))
    counts = values.groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = (values.agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
            .where(F.col("_lo").isNotNull())
            .select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "_lo", "_hi"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("_lo") + (F.col("bin") - 1) * w).alias("lower"),
                    (F.col("_lo") + F.col("bin") * w).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).alias("count")))


def score_density(scores: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on a fixed grid (Scott's bandwidth, s * n^(-1/5)).

    Each value emits its contribution to every grid point (a fixed number per
    value), and contributions are summed per point: no join, no collect. The
    statistics are one scalar subquery, evaluated once.
    """
    values = scores.where(F.col(column).isNotNull()).select(F.col(column).alias("v"))
    stats = values.agg(F.struct(
        F.count(F.lit(1)).alias("n"),
        (F.stddev_samp("v") * F.pow(F.count(F.lit(1)).cast("double"), F.lit(-0.2))).alias("h"),
        F.min("v").alias("lo"), F.max("v").alias("hi"),
        F.count_distinct("v").alias("distinct"))).scalar()
    n, h = stats["n"], stats["h"]
    lo = stats["lo"] - F.lit(3.0) * h
    hi = stats["hi"] + F.lit(3.0) * h
    step = (hi - lo) / F.lit(float(points - 1))
    grid = (values.where(stats["distinct"] >= 2)
            .select("v", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")))
    x = lo + (F.col("point") - 1) * step
    z = (x - F.col("v")) / h
    kernel = F.exp(F.lit(-0.5) * z * z) / F.lit((2 * 3.141592653589793) ** 0.5)
    return (grid.groupBy("point").agg(F.sum(kernel).alias("_k"))
            .select("point", x.alias("x"), (F.col("_k") / (n * h)).alias("density")))


def score_quartiles(rows: DataFrame, busy_limit: int = 10, keep: int = 7) -> DataFrame:
    """Product-score spread per partner class; with more than ``busy_limit`` partners keep the ``keep``
    most frequent."""
    per = (rows.groupBy("partner_class")
           .agg(F.count(F.lit(1)).alias("rows"), F.min("product_score").alias("min"),
                F.percentile("product_score", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
                F.max("product_score").alias("max")))
    n_partners = per.agg(F.count(F.lit(1))).scalar()
    freq = Window.orderBy(F.desc("rows"), F.asc("partner_class"))
    per = (per.withColumn("_f", F.row_number().over(freq))
           .where((n_partners <= busy_limit) | (F.col("_f") <= keep)))
    order = Window.orderBy(F.col("_q")[1], F.asc("partner_class"))
    return per.select("partner_class", "rows", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"), "max", F.row_number().over(order).alias("order"))


def scenario_partner_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Partner classes only in scenario a, only in b, and in both, with their ranks."""
    left = a.select("partner_class", F.col("class_rank").alias("rank_a"))
    right = b.select("partner_class", F.col("class_rank").alias("rank_b"))
    side = (F.when(F.col("rank_a").isNull(), F.lit("b_only")).when(F.col("rank_b").isNull(), F.lit("a_only"))
            .otherwise(F.lit("both")))
    return left.join(right, "partner_class", "full").select("partner_class", side.alias("side"), "rank_a", "rank_b")


def scenario_product_diff(partner_diff: DataFrame, products_a: DataFrame, products_b: DataFrame) -> DataFrame:
    """For partners common to both scenarios, the products recommended on one side only."""
    common = partner_diff.where(F.col("side") == "both").select("partner_class")
    pa = products_a.select("partner_class", "product").join(common, "partner_class", "left_semi")
    pb = products_b.select("partner_class", "product").join(common, "partner_class", "left_semi")
    only_a = pa.join(pb, ["partner_class", "product"], "left_anti").withColumn("side", F.lit("a_only"))
    only_b = pb.join(pa, ["partner_class", "product"], "left_anti").withColumn("side", F.lit("b_only"))
    return only_a.unionByName(only_b)


def explorer_domains(train_baskets: DataFrame, train_items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter domains: date bounds, trading hours, sites, item classes and catalogued segments."""
    null = F.lit(None).cast("string")
    dates = train_baskets.agg(F.date_format(F.min("timestamp"), "yyyy-MM-dd").alias("min"),
                              F.date_format(F.max("timestamp"), "yyyy-MM-dd").alias("max"))
    date_rows = dates.select(F.lit("date").alias("domain"),
                             F.inline(F.array(F.struct(F.lit("min").alias("value"), F.col("min").alias("detail")),
                                              F.struct(F.lit("max").alias("value"), F.col("max").alias("detail")))))
    hours = train_baskets.select(F.lit("hour").alias("domain"), F.hour("timestamp").cast("string").alias("value"))
    sites = train_baskets.select(F.lit("site").alias("domain"), F.col("site").alias("value"))
    classes = train_items.where(F.col("level") == "class").select(F.lit("class").alias("domain"),
                                                                  F.col("item").alias("value"))
    segs = catalog.select(F.lit("segment").alias("domain"), F.col("label").alias("value"))
    distinct = hours.unionByName(sites).unionByName(classes).unionByName(segs).distinct().withColumn("detail", null)
    return date_rows.where(F.col("detail").isNotNull()).unionByName(distinct)
