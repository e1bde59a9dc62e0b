"""Checks of the sales ledger as exported: sudden revenue drops and lines posted late.

Both work on every priced or unpriced line of all classes, combos included, by the
line's own date. Lines are added up per file and date first, so what follows handles a
few rows per file however many lines a site sells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import day_first_date
from marquee.functions.numeric import cents, dollars
from marquee.functions.text import as_double
from marquee.operators.cleaning import site_of
from marquee.sources.workbooks import sales_period_start

USUAL_DAYS = 4
DROP_SHARE = 0.5


def file_days(ledger: DataFrame) -> DataFrame:
    """``source_file, site, sale_date, lines, amount`` in cents, from named ledger rows.

    Subtotal rows and rows without a valid date are left out. Prices that are no numbers
    add nothing, refunds subtract.
    """
    is_total = [F.coalesce(F.lower(F.col(c)).contains("result"), F.lit(False)) for c in ("transaction_date", "transaction_hour")]
    return (ledger.where(~(is_total[0] | is_total[1]))
            .select("source_file", day_first_date(F.col("transaction_date")).alias("sale_date"),
                    F.coalesce(cents(as_double(F.col("price_text"))), F.lit(0)).alias("amount"))
            .where(F.col("sale_date").isNotNull())
            .groupBy("source_file", "sale_date").agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
            .select("source_file", site_of(F.col("source_file")).alias("site"), "sale_date", "lines", "amount"))


def _median(values: Column) -> Column:
    """The middle of an array with an even number of values."""
    ordered, middle = F.array_sort(values), F.size(values) / 2
    return (F.element_at(ordered, middle.cast("int")) + F.element_at(ordered, middle.cast("int") + 1)) / 2


def revenue_drops(days: DataFrame, usual_days: int = USUAL_DAYS, drop_share: float = DROP_SHARE) -> DataFrame:
    """Every date of each site with its revenue, what its weekday usually brings, and whether it fell.

    Dates run from a site's first to its last one with lines; those between without lines
    have revenue 0. Usual is the median of the latest ``usual_days`` (an even number)
    earlier dates of the weekday that have lines, null while there are fewer. A drop is
    below ``drop_share`` of it.
    """
    sold = days.groupBy("site", "sale_date").agg(F.sum("amount").alias("amount"))
    same_weekday = Window.partitionBy("site", F.weekday("sale_date")).orderBy("sale_date")
    latest = F.collect_list("amount").over(same_weekday.rowsBetween(1 - usual_days, 0))
    sold = sold.withColumn("latest", latest)
    calendar = (sold.groupBy("site").agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
                .select("site", F.explode(F.sequence("first", "last")).alias("sale_date")))
    before = F.last("latest", ignorenulls=True).over(same_weekday.rowsBetween(Window.unboundedPreceding, -1))
    usual = F.when(F.size(before) == usual_days, _median(before))
    return (calendar.join(sold, ["site", "sale_date"], "left")
            .select("site", "sale_date", F.coalesce("amount", F.lit(0)).alias("amount"), usual.alias("usual"))
            .select("site", "sale_date", dollars(F.col("amount")).alias("revenue"), dollars(F.col("usual")).alias("expected"),
                    F.coalesce((F.col("usual") > 0) & (F.col("amount") < drop_share * F.col("usual")), F.lit(False)).alias("is_drop")))


def late_postings(days: DataFrame) -> DataFrame:
    """Dates before the period of the file that carries them, with their month's total without and with late lines.

    Lines count for the month of their own date, whichever of the site's files has them.
    """
    late = F.col("sale_date") < sales_period_start(F.col("source_file"))
    month = Window.partitionBy("site", F.trunc("sale_date", "month"))
    on_time = F.sum(F.when(F.col("late"), F.lit(0)).otherwise(F.col("amount"))).over(month)
    return (days.withColumn("late", late)
            .select("source_file", "site", "sale_date", "lines", dollars(F.col("amount")).alias("amount"),
                    dollars(on_time).alias("month_on_time"), dollars(F.sum("amount").over(month)).alias("month_complete"), "late")
            .where("late").drop("late"))
