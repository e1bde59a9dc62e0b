"""Text normalisation expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


# White space removed by ``strip``: space, tab, newline, carriage return and form feed.
WHITESPACE = " \t\n\r\f"


def strip(c: Column) -> Column:
    """Trim all leading and trailing white space (tabs and newlines too, unlike ``trim``)."""
    return F.btrim(c, F.lit(WHITESPACE))


def collapse_spaces(c: Column) -> Column:
    """Strip, and make every inner run of white space a single space."""
    text = strip(c)
    # Hardly any text needs the slow replacement, which plain searches find out faster than a pattern.
    uneven = reduce(Column.__or__, [text.contains(white) for white in ("  ", "\t", "\n", "\x0b", "\f", "\r")])
    return F.when(uneven, F.regexp_replace(text, r"\s+", " ")).otherwise(text)


def norm_upper(c: Column) -> Column:
    """Case- and padding-free form used for class names and segment values."""
    return F.upper(collapse_spaces(c))


def as_double(c: Column) -> Column:
    """Numeric text as a double, null when it is not a finite number.

    The cast itself ignores surrounding white space; ``x * 0 = 0`` is false
    for NaN and the infinities, which would otherwise compare as numbers.
    """
    x = c.try_cast("double")
    return F.when(x * F.lit(0.0) == F.lit(0.0), x)


def is_integer_text(c: Column) -> Column:
    return c.rlike(r"^\s*[+-]?\d+\s*$")


def as_integer(c: Column) -> Column:
    """Integer text as a long, null otherwise."""
    return F.when(is_integer_text(c), c.try_cast("long"))


def path_part(c: Column, index: int) -> Column:
    """The index-th ('/'-separated, 0-based) part of a path; -1 is the file name."""
    if index < 0:
        return F.element_at(F.split(c, "/"), index)
    return F.get(F.split(c, "/"), index)


def snake(c: Column) -> Column:
    """Lower-case a header and join its words with underscores."""
    return F.regexp_replace(F.lower(strip(c)), r"[^a-z0-9]+", "_")
