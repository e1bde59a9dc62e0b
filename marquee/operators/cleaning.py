"""Cleaning of sales lines and screenings, for basket analysis and for forecasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import at_hour, day_first_date, minute_of_day, whole_hour
from marquee.functions.numeric import round_half_even
from marquee.functions.text import as_double, as_integer, collapse_spaces, norm_upper, path_part, strip
from marquee.session import cut
from marquee.settings import (
    BASKET_CLASSES, EXCLUDED_GENRES, NON_FOOD_CLASSES, PLACEHOLDER_RUNTIME, SLOT_STARTS,
    SLOTS_END_MINUTE,
)

CHIPS_CLASS = "SNACK - CHIPS"
# Flags that mark a drink variant of a base product, removed to find the base name.
NO_FLAG_PATTERN = r"(?i)\bNO\s+(ICE|SUGAR)\b"


def site_of(source_file: Column) -> Column:
    return path_part(source_file, 1)


def folder_of(source_file: Column) -> Column:
    return path_part(source_file, 0)


def sales_lines_unpriced(ledger: DataFrame) -> DataFrame:
    """Parse named ledger rows into basket-side lines, before price imputation.

    Drops subtotal rows ('result' in the date), rows whose date or hour does not
    parse and classes outside the eleven basket classes; coerces quantities
    (non-numeric or below 1 becomes 1, then truncated) and computes the raw
    unit price (line price / quantity).
    """
    quantity = F.floor(F.greatest(F.coalesce(as_double(F.col("quantity_text")), F.lit(1.0)),
                                  F.lit(1.0))).cast("long")
    line = F.struct(
        at_hour(day_first_date(F.col("transaction_date")),
                whole_hour(F.col("transaction_hour"))).alias("timestamp"),
        norm_upper(F.col("item_class")).alias("item_class"),
        strip(F.col("vista_item")).alias("product_name"),
        quantity.alias("quantity"),
        as_double(F.col("price_text")).alias("line_price"),
    )
    # As a list of one line, each cell is parsed once; plain columns would be parsed again for the filter.
    # The date of a subtotal row does not parse, so it needs no test of its own.
    parsed = ledger.select("source_file", "row_no", F.inline(F.array(line)))
    return (parsed.where(F.col("timestamp").isNotNull() & F.col("item_class").isin(list(BASKET_CLASSES)))
            .withColumn("unit", F.col("line_price") / F.col("quantity")))


def base_product_name(c: Column) -> Column:
    """Product name without its 'NO ICE' / 'NO SUGAR' flag: the name of the base product."""
    return strip(F.replace(F.regexp_replace(c, NO_FLAG_PATTERN, ""), F.lit("  "), F.lit(" ")))


def price_fills(lines: DataFrame) -> DataFrame:
    """``source_file, item_class, product_name, _fill, _fill_source``: the price of a product's lines that lack one.

    A fill depends on the file, class and product only, so the cascade runs on the
    distinct prices of each product with their number of lines. Those are written
    once: however many lines a file has, they are read a single time here.
    """
    product = ["source_file", "item_class", "product_name"]
    prices = cut(lines.groupBy(*product, F.when(F.col("unit") > 0, F.col("unit")).alias("given"))
                 .agg(F.count("*").alias("lines"), F.min("row_no").alias("first_row")))
    first_price = (prices.where(F.col("given").isNotNull()).groupBy("source_file", "product_name")
                   .agg(F.min_by("given", "first_row").alias("by_product")))
    by_base = first_price.toDF("source_file", "base", "by_base")

    in_file = Window.partitionBy("source_file")
    in_class = Window.partitionBy("source_file", "item_class")

    def median(value: Column, window) -> Column:
        return F.percentile(value, F.lit(0.5), F.col("lines")).over(window)

    is_chips = F.col("item_class") == CHIPS_CLASS
    levels = (prices.withColumn("base", base_product_name(F.col("product_name")))
              .join(first_price, ["source_file", "product_name"], "left").join(by_base, ["source_file", "base"], "left")
              .withColumn("named", F.coalesce("given", "by_product", "by_base"))
              .withColumn("chips_median", F.when(is_chips, median(F.when(is_chips, F.col("named")), in_file)))
              .withColumn("with_chips", F.coalesce("named", "chips_median"))
              .withColumn("class_median", median(F.col("with_chips"), in_class))
              .withColumn("global_median", median(F.coalesce("with_chips", "class_median"), in_file)))
    steps = {"by_product": "product", "by_base": "base_name", "chips_median": "chips_median",
             "class_median": "class_median", "global_median": "global_median"}
    source = F.coalesce(*[F.when(F.col(level).isNotNull(), F.lit(name)) for level, name in steps.items()], F.lit("none"))
    return (levels.where(F.col("given").isNull())
            .select(*product, F.coalesce(*steps).alias("_fill"), source.alias("_fill_source")))


def impute_prices(lines: DataFrame) -> DataFrame:
    """Fill missing or non-positive unit prices per file through a five-level cascade.

    Input columns: source_file, row_no, item_class, product_name, quantity, unit.
    Levels, each on the values left by the previous ones: (1) the product's
    unit on its lowest-row_no positive line in the file; (2) the same lookup for
    the base name without 'NO ICE'/'NO SUGAR'; (3) for chips, the file's median
    chips unit; (4) the file's median positive unit of the line's class; (5) the
    file's median unit. Adds unit_price, price_aud (unit x quantity, rounded
    half-even to cents) and price_source.
    """
    fills = cut(price_fills(lines)).toDF("_file", "_class", "_product", "_fill", "_fill_source")
    same_product = (F.col("source_file").eqNullSafe(F.col("_file")) & F.col("item_class").eqNullSafe(F.col("_class"))
                    & F.col("product_name").eqNullSafe(F.col("_product")))
    given = F.col("unit") > 0
    return (lines.join(fills, same_product, "left")
            .withColumn("unit_price", F.when(given, F.col("unit")).otherwise(F.col("_fill")))
            .withColumn("price_aud", round_half_even(F.col("unit_price") * F.col("quantity"), 2))
            .withColumn("price_source", F.when(given, F.lit("given")).otherwise(F.col("_fill_source")))
            .drop("_file", "_class", "_product", "_fill", "_fill_source"))


def select_clean_lines(priced: DataFrame) -> DataFrame:
    return priced.select("source_file", "row_no", site_of(F.col("source_file")).alias("site"),
                         "timestamp", "item_class", "product_name", "quantity", "price_aud")


def clean_sales_lines(ledger: DataFrame) -> DataFrame:
    """Basket-side clean sales lines from named ledger rows (``read_sales_ledger``)."""
    return select_clean_lines(impute_prices(cut(sales_lines_unpriced(ledger))))


def runtime_minutes(c: Column) -> Column:
    """First run of digits in a duration text, else 0."""
    return F.coalesce(F.regexp_extract(c, r"(\d+)", 1).try_cast("int"), F.lit(0))


def slot_by_minute() -> list:
    """Trading slot of every minute of the day (null outside the slots), built from the slot starts."""
    table: list = [None] * (24 * 60)
    bounds = list(SLOT_STARTS) + [(None, SLOTS_END_MINUTE)]
    for (name, start), (_, end) in zip(bounds[:-1], bounds[1:]):
        for minute in range(start, end):
            table[minute] = name
    return table


def slot_of(ts: Column) -> Column:
    """Trading slot of a start time; null outside 09:00-22:00.

    A single lookup by minute of day keeps the time expression referenced once,
    so filters pushed through it stay small.
    """
    return F.element_at(F.lit(slot_by_minute()), minute_of_day(ts) + F.lit(1))


def basket_duration_category(minutes: Column) -> Column:
    return (F.when(minutes <= 120, F.lit("short")).when(minutes <= 160, F.lit("medium"))
            .otherwise(F.lit("long")))


def clean_screenings(named: DataFrame) -> DataFrame:
    """Basket-side clean screenings from named schedule rows (``read_screenings``).

    Requires date, hour, genre, admits and duration; drops excluded genres, the
    960-minute placeholder and starts outside the trading slots; labels slot
    and duration category. Non-integer admits become 0.
    """
    date = day_first_date(F.col("session_date"))
    hour = whole_hour(F.col("session_hour"))
    required = (F.col("session_date").isNotNull() & F.col("session_hour").isNotNull()
                & F.col("genre").isNotNull() & F.col("total_admits").isNotNull()
                & F.col("duration").isNotNull())
    parsed = (named.where(required)
              .select("source_file", "row_no", at_hour(date, hour).alias("timestamp"),
                      strip(F.col("session_audio_language")).alias("language"),
                      strip(F.col("genre")).alias("genre"),
                      strip(F.col("censor_rating")).alias("rating"),
                      F.coalesce(as_integer(F.col("total_admits")), F.lit(0).cast("long")).alias("admits"),
                      runtime_minutes(F.col("duration")).alias("duration_min"))
              .where(F.col("timestamp").isNotNull()
                     & ~F.upper(F.col("genre")).isin(list(EXCLUDED_GENRES))
                     & (F.col("duration_min") != PLACEHOLDER_RUNTIME)))
    return (parsed.withColumn("slot", slot_of(F.col("timestamp")))
            .where(F.col("slot").isNotNull())
            .select("source_file", "row_no", site_of(F.col("source_file")).alias("site"), "timestamp",
                    "language", "genre", "rating", "admits", "duration_min",
                    basket_duration_category(F.col("duration_min")).alias("duration_category"), "slot"))


def clean_forecast_ledger(positional: DataFrame) -> DataFrame:
    """Forecast-side ledger lines from ``read_ledger_positional`` rows.

    Drops blank and 'Overall Result' dates, subtotal hours and combo lines
    (combo flag exactly 'Y'); parses date and hour (nulls kept when they fail);
    flags the ten non-food classes. No clipping or imputation.
    """
    keep = (F.col("transaction_date").isNotNull()
            & (F.col("transaction_date") != "Overall Result")
            & ~F.coalesce(F.lower(F.col("transaction_hour")).contains("result"), F.lit(False))
            & ~F.coalesce(F.col("combo_indicator") == "Y", F.lit(False)))
    item_class = norm_upper(F.col("item_class"))
    return positional.where(keep).select(
        "source_file", "row_no", site_of(F.col("source_file")).alias("site"),
        day_first_date(F.col("transaction_date")).alias("sale_date"),
        whole_hour(F.col("transaction_hour")).alias("hour"),
        item_class.alias("item_class"),
        F.coalesce(~item_class.isin(list(NON_FOOD_CLASSES)), F.lit(True)).alias("food_class"),
        strip(F.col("vista_item")).alias("product_name"),
        as_double(F.col("quantity_text")).alias("units"),
        as_double(F.col("price_text")).alias("line_total"),
    )


def forecast_duration_category(minutes: Column) -> Column:
    return (F.when(minutes < 90, F.lit("Short")).when(minutes < 120, F.lit("Medium"))
            .otherwise(F.lit("Long")))


def clean_forecast_schedule(named: DataFrame) -> DataFrame:
    """Forecast-side schedule with a status per row ('ok' or the first failed check).

    Drops total rows (language exactly 'Overall Result') and the '960 MIN'
    placeholder; keeps every genre and hour. Rejected rows keep their keys and
    status with null parsed fields, so they can be quarantined.
    """
    kept = named.where(~F.coalesce(F.col("session_audio_language") == "Overall Result", F.lit(False))
                       & ~F.coalesce(F.col("duration") == f"{PLACEHOLDER_RUNTIME} MIN", F.lit(False)))
    date = day_first_date(F.col("session_date"))
    hour = F.when(F.col("session_hour").rlike(r"^\s*[+-]?\d+\s*$"),
                  strip(F.col("session_hour")).try_cast("int"))
    minutes = F.when(F.col("duration").rlike(r"^\d+ MIN$"),
                     F.regexp_extract(F.col("duration"), r"^(\d+)", 1).try_cast("int"))
    admits_ok = F.col("total_admits").isNull() | as_integer(F.col("total_admits")).isNotNull()
    status = (F.when(date.isNull(), F.lit("bad_date")).when(hour.isNull(), F.lit("bad_hour"))
              .when(minutes.isNull(), F.lit("bad_duration")).when(~admits_ok, F.lit("bad_admits"))
              .otherwise(F.lit("ok")))
    ok = F.col("status") == "ok"
    staged = kept.withColumn("status", status)
    return staged.select(
        "source_file", "row_no", site_of(F.col("source_file")).alias("site"),
        F.when(ok, date).alias("session_date"),
        F.when(ok, hour).alias("session_hour"),
        F.when(ok, F.col("session_audio_language")).alias("language"),
        F.when(ok, F.col("genre")).alias("genre"),
        F.when(ok, F.col("censor_rating")).alias("rating"),
        F.when(ok, minutes).alias("duration_min"),
        F.when(ok, forecast_duration_category(minutes)).alias("duration_category"),
        F.when(ok, F.coalesce(as_integer(F.col("total_admits")), F.lit(0).cast("long"))).alias("admits"),
        "status",
    )


__all__ = [
    "base_product_name", "clean_forecast_ledger", "clean_forecast_schedule", "clean_sales_lines",
    "clean_screenings", "collapse_spaces", "impute_prices", "sales_lines_unpriced",
]
