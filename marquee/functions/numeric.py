"""Numeric expressions with the rounding rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int = 0) -> Column:
    """Round the scaled value half-to-even, as the reports do (``rint(x * 10^n) / 10^n``).

    ``bround`` rounds the exact decimal and so differs on values such as 0.545.
    """
    if places == 0:
        return F.rint(c)
    scale = 10.0 ** places
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def cents(c: Column) -> Column:
    """A dollar amount as whole cents (long), so sums do not depend on order."""
    return F.rint(c * F.lit(100.0)).cast("long")


def dollars(cents_col: Column) -> Column:
    return cents_col / F.lit(100.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def r2_score(ss_res: Column, ss_tot: Column) -> Column:
    """1 - SSres/SStot; for a constant target, 1 if exact else 0."""
    return (F.when(ss_tot == 0, F.when(ss_res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - ss_res / ss_tot))
