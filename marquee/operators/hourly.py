"""Hourly basket tables: a basket is one clock hour of one site, (site, timestamp).

Both sides are reduced to site-hours before they meet, so the merge joins two
aggregates that are already hash-partitioned on the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numeric import cents, dollars, round_half_even
from marquee.functions.text import strip
from marquee.operators.cleaning import folder_of
from marquee.settings import SEGMENT_DIMENSIONS

BASKET_KEY = ["folder", "site", "timestamp"]


def with_folder(df: DataFrame) -> DataFrame:
    """Add the export folder (train, holdout or plan) taken from the file path."""
    return df.withColumn("folder", folder_of(F.col("source_file")))


def merged_lines(lines: DataFrame) -> DataFrame:
    """Clean sales lines with those of one file, hour, class and product as one: their units, value, number and first row.

    The hourly tables and product classes come out the same from these, and an export has far fewer of them.
    """
    return (lines.groupBy("source_file", "site", "timestamp", "item_class", "product_name")
            .agg(F.min("row_no").alias("row_no"), F.sum("quantity").alias("quantity"),
                 dollars(F.sum(cents(F.col("price_aud")))).alias("price_aud"), F.count("*").alias("lines")))


def basket_items(lines: DataFrame, *more_keys: str) -> DataFrame:
    """Units per basket (and ``more_keys``) for each item class (level 'class') and each upper-cased product ('product').

    One shuffle: every line emits its class and its product entry, then one
    aggregation sums quantities per (folder, site, timestamp, level, item).
    """
    entries = F.array(
        F.struct(F.lit("class").alias("level"), F.col("item_class").alias("item")),
        F.struct(F.lit("product").alias("level"), F.upper(F.col("product_name")).alias("item")),
    )
    return (with_folder(lines)
            .select(*more_keys, *BASKET_KEY, "quantity", F.inline(entries))
            .groupBy(*more_keys, *BASKET_KEY, "level", "item")
            .agg(F.sum("quantity").alias("qty")))


def hourly_sales(lines: DataFrame) -> DataFrame:
    """Per basket: sales value (summed in whole cents), units, lines and distinct classes; lines may be merged."""
    number = F.sum("lines") if "lines" in lines.columns else F.count("*")
    return (with_folder(lines).groupBy(*BASKET_KEY)
            .agg(dollars(F.coalesce(F.sum(cents(F.col("price_aud"))), F.lit(0))).alias("total_price_aud"),
                 F.sum("quantity").alias("units"),
                 number.alias("lines"),
                 F.size(F.collect_set("item_class")).cast("long").alias("n_classes")))


def hourly_revenue(lines: DataFrame) -> DataFrame:
    return hourly_sales(lines).select(*BASKET_KEY, "total_price_aud", "units", "lines")


def expand_occupancy(screenings: DataFrame, pre_hours: int = 1, post_hours: int = 0) -> DataFrame:
    """One row per screening and clock hour its audience occupies.

    Hours run from ``pre_hours`` before the start to ``post_hours`` after the end,
    end exclusive; ``in_show`` marks hours from the start to the end. Screening
    fields are carried along for the segment tables.
    """
    span = F.lit(pre_hours * 60 + post_hours * 60) + F.col("duration_min")
    n_hours = F.ceil(span / F.lit(60.0)).cast("int")
    first = F.timestamp_add("HOUR", F.lit(-pre_hours), F.col("timestamp"))
    end = F.timestamp_add("MINUTE", F.col("duration_min"), F.col("timestamp"))
    offsets = F.when(n_hours >= 1, F.sequence(F.lit(0), n_hours - 1)).otherwise(F.array().cast("array<int>"))
    expanded = (screenings
                .withColumn("_offset", F.explode(offsets))
                .withColumn("hour", F.timestamp_add("HOUR", F.col("_offset"), first)))
    return (expanded
            .withColumn("in_show", (F.col("hour") >= F.col("timestamp")) & (F.col("hour") < end))
            .drop("_offset"))


def occupancy_parts(expanded: DataFrame, *more_keys: str) -> DataFrame:
    """What ``occupancy_total`` adds up, per basket and ``more_keys``."""
    in_show = F.col("in_show")
    return (with_folder(expanded)
            .groupBy(*more_keys, "folder", "site", F.col("hour").alias("timestamp"))
            .agg(F.sum("admits").alias("total_admits"), F.count_if(in_show).alias("screenings_in_show"),
                 F.sum(F.when(in_show, F.col("admits")).otherwise(0)).alias("admits_in_show"),
                 F.sum(F.when(in_show, F.col("admits") * F.col("duration_min")).otherwise(0)).alias("admitted_minutes")))


def occupancy_total(parts: DataFrame) -> DataFrame:
    """Audience per basket from parts: admits including arrivals, in-show screenings, weighted mean runtime."""
    mean = F.try_divide(F.sum("admitted_minutes").cast("double"), F.sum("admits_in_show"))
    return parts.groupBy(*BASKET_KEY).agg(
        F.sum("total_admits").alias("total_admits"), F.sum("screenings_in_show").alias("screenings_in_show"),
        F.coalesce(round_half_even(mean, 1), F.lit(0.0)).alias("avg_duration_min"))


def hourly_occupancy(expanded: DataFrame) -> DataFrame:
    return occupancy_total(occupancy_parts(expanded))


def segment_value(field: str):
    return F.upper(strip(F.col(field)))


def basket_segments(expanded: DataFrame, *more_keys: str,
                    dimensions: Sequence[tuple[str, str]] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Per basket (and ``more_keys``), dimension and value: how many in-show screenings carry the value."""
    entries = F.array(*[F.struct(F.lit(dim).alias("dimension"), segment_value(field).alias("value"))
                        for dim, field in dimensions])
    return (with_folder(expanded).where(F.col("in_show"))
            .select(*more_keys, "folder", "site", F.col("hour").alias("timestamp"), F.inline(entries))
            .where(F.col("value").isNotNull())
            .groupBy(*more_keys, *BASKET_KEY, "dimension", "value")
            .agg(F.count(F.lit(1)).alias("n")))


def basket_dataset(sales: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Every basket with sales, left-joined one-to-one to its occupancy (nulls kept)."""
    return (sales.join(occupancy, BASKET_KEY, "left")
            .select(*BASKET_KEY, "total_admits", "total_price_aud", "avg_duration_min", "n_classes"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once (empty when the table is unique on ``keys``)."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)
