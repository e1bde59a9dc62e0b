"""Date and time expressions. All timestamps are zone-less (TIMESTAMP_NTZ)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import strip

DAY_FIRST = "dd.MM.yyyy"


def day_first_date(c: Column) -> Column:
    """Parse ``dd.mm.yyyy`` text; impossible or malformed dates give null."""
    return F.try_to_date(strip(c), DAY_FIRST)


def whole_hour(c: Column) -> Column:
    """The number in an hour cell, truncated; null when it is not a number or too large for one."""
    return F.floor(c.try_cast("double")).try_cast("int")


def at_hour(date_col: Column, hour_col: Column) -> Column:
    """Midnight of ``date_col`` plus ``hour_col`` hours, as TIMESTAMP_NTZ."""
    return F.timestamp_add("HOUR", hour_col, date_col.cast("timestamp_ntz"))


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def monday_zero_weekday(d: Column) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(d)
