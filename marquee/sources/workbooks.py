"""Workbook discovery and sheet readers.

Exports arrive as sheet rows ``(source_file, sheet, row_no, cells)``. These
readers find each file's header row, name the cells by it and hand typed-less
text columns to the cleaning operators. Everything is per-file metadata joined
back to the rows: one small row per file, never a file's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import path_part, snake, strip
from marquee.session import cut
from marquee.settings import MONTH_ABBREVIATIONS

_MONTHS = "|".join(MONTH_ABBREVIATIONS)
_VERSION = r"(?:\s+v\d+(?:\.\d+)?)?"
# Sales export names: "Inventory Transaction Data Mar 2024 v1.2.xlsx" or "... 2023 v0.1.xlsx".
SALES_FILE_PATTERN = rf"(?i)^Inventory Transaction Data (?:(?:{_MONTHS})\s+\d{{4}}|\d{{4}}){_VERSION}\.xlsx$"
# Screening export names: "Movie_sessions v1.2.xlsx" or "Movie_sessions_Jan2025.xlsx".
SESSION_FILE_PATTERN = rf"(?i)^Movie_sessions(?:_(?:{_MONTHS})\s?\d{{4}})?{_VERSION}\.xlsx$"

SALES_SHEET = "Inventory Trans"
SESSION_SHEET = "Sheet1"
# Rows at the top of a sales sheet that are searched for its header before all others.
TOP_ROWS = 100
# Cells that a row of a sales export usually has at most.
NARROW = 16
SALES_HEADER_MARKER = "transaction date"
SESSION_HEADER_MARKER = "session date"

LEDGER_COLUMNS: tuple[str, ...] = (
    "transaction_date", "transaction_hour", "combo_indicator", "combo_item",
    "item_class", "vista_item", "quantity_text", "price_text",
)
SCHEDULE_COLUMNS: tuple[str, ...] = (
    "session_date", "session_hour", "film", "session_audio_language", "genre",
    "censor_rating", "duration", "total_admits",
)


def discover_workbooks(*sheet_tables: DataFrame) -> DataFrame:
    """List export files whose names fully match the sales or screening pattern.

    Columns: source_file, kind ('sales' or 'sessions'), folder, site.
    """
    files = None
    for t in sheet_tables:
        names = t.select("source_file").distinct()
        files = names if files is None else files.unionByName(names)
    files = files.distinct()
    name = path_part(F.col("source_file"), -1)
    kind = (F.when(name.rlike(SALES_FILE_PATTERN), F.lit("sales"))
            .when(name.rlike(SESSION_FILE_PATTERN), F.lit("sessions")))
    return (files.select("source_file", kind.alias("kind"),
                         path_part(F.col("source_file"), 0).alias("folder"),
                         path_part(F.col("source_file"), 1).alias("site"))
            .where(F.col("kind").isNotNull()))


def sales_period_start(source_file: Column) -> Column:
    """The first day of the month, or of the whole year, that a sales export's name gives."""
    name = path_part(source_file, -1)
    month = F.initcap(F.lower(F.regexp_extract(name, rf"(?i)^Inventory Transaction Data ({_MONTHS})\s", 1)))
    number = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month).cast("int")
    year = F.regexp_extract(name, r"(?i)^Inventory Transaction Data \D*(\d{4})", 1).try_cast("int")
    return F.make_date(year, F.greatest(number, F.lit(1)), F.lit(1))


def header_name(c: Column) -> Column:
    """Canonical column name of a header cell; null for a spacer (null header)."""
    key = F.lower(strip(c))
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(key.contains("no of items") | (key == "ea"), F.lit("quantity_text"))
            .when(key.contains("sell price") | (key == "aud"), F.lit("price_text"))
            .otherwise(snake(c)))


def _has_marker(marker: str) -> Column:
    """Whether a cell, trimmed and lower-cased, starts with ``marker``.

    A plain substring test on the joined row rules out almost every row before
    the per-cell check runs.
    """
    maybe = F.lower(F.array_join("cells", "\u0001")).contains(marker)
    return maybe & F.exists("cells", lambda c: F.lower(strip(c)).startswith(marker))


def file_headers(rows: DataFrame, marker: str | None) -> DataFrame:
    """Per file: the header row number and the canonical names of its cells.

    With a marker, the header is the lowest row with a cell that, trimmed and
    lower-cased, starts with it; without one, the header is row 0.
    """
    cand = rows.where(_has_marker(marker)) if marker else rows.where(F.col("row_no") == 0)
    return (cand.groupBy("source_file")
            .agg(F.min("row_no").alias("header_row"),
                 F.min_by("cells", "row_no").alias("header_cells"))
            .select("source_file", "header_row",
                    F.transform("header_cells", header_name).alias("header_names")))


def sales_headers(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The ``file_headers`` of sales exports, for the rows of ``files``.

    Looking for the marker in every cell takes longer than reading the rows, so a whole
    sheet is searched only when its top rows have no header.
    """
    top = cut(file_headers(rows.where(F.col("row_no") < TOP_ROWS), SALES_HEADER_MARKER))
    others = files.join(top, "source_file", "left_anti")
    if others.isEmpty():
        return top
    # The marker is looked for within the aggregation, as a filter would be moved ahead of the join.
    place = F.when(_has_marker(SALES_HEADER_MARKER), F.col("row_no"))
    found = (rows.join(F.broadcast(others), "source_file", "left_semi").groupBy("source_file").agg(F.min(place).alias("row_no"))
             .where(F.col("row_no").isNotNull()))
    return top.unionByName(file_headers(rows.join(F.broadcast(found), ["source_file", "row_no"], "left_semi"), SALES_HEADER_MARKER))


def name_cells(rows: DataFrame, headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows after each file's header, with cells named by the header (text unchanged)."""
    places = F.array(*[F.array_position("header_names", name).cast("int") - 1 for name in columns])
    joined = (rows.join(F.broadcast(headers.select("source_file", "header_row", places.alias("places"))), "source_file")
              .where(F.col("row_no") > F.col("header_row")))
    named = [F.get("cells", F.col("places")[i]).alias(name) for i, name in enumerate(columns)]
    return joined.select("source_file", "row_no", *named)


def listed_files(workbooks: DataFrame, kind: str, folders: Sequence[str] | None = None) -> DataFrame:
    """The names of the export files of a kind, to be sent to where the rows are: a file can hold a large part of them."""
    files = workbooks.where(F.col("kind") == kind)
    if folders:
        files = files.where(F.col("folder").isin(list(folders)))
    return F.broadcast(files.select("source_file"))


def read_sales_ledger(ledger_rows: DataFrame, workbooks: DataFrame,
                      folders: Sequence[str] | None = None) -> DataFrame:
    """Named text columns of every sales-export line after the header row.

    Subtotal and total rows are kept; cell text is unchanged. Files listed as
    sales exports but without a header row contribute nothing (see
    ``sales_header_report``).
    """
    files = listed_files(workbooks, "sales", folders)
    rows = ledger_rows.where(F.col("sheet") == SALES_SHEET).join(files, "source_file", "left_semi")
    return name_cells(rows, sales_headers(rows, files), LEDGER_COLUMNS)


def header_report(rows: DataFrame, workbooks: DataFrame, kind: str, sheet: str, marker: str,
                  folders: Sequence[str] | None = None) -> DataFrame:
    """One row per listed file: 'ok', or 'no_header' when no row carries the marker."""
    files = workbooks.where(F.col("kind") == kind)
    if folders:
        files = files.where(F.col("folder").isin(list(folders)))
    found = (rows.where((F.col("sheet") == sheet) & _has_marker(marker))
             .select("source_file").distinct().withColumn("_found", F.lit(True)))
    return (files.join(found, "source_file", "left")
            .select("source_file", "folder", "site",
                    F.when(F.col("_found"), F.lit("ok")).otherwise(F.lit("no_header")).alias("status")))


def sales_header_report(ledger_rows: DataFrame, workbooks: DataFrame,
                        folders: Sequence[str] | None = None) -> DataFrame:
    return header_report(ledger_rows, workbooks, "sales", SALES_SHEET, SALES_HEADER_MARKER, folders)


def read_screenings(session_rows: DataFrame, workbooks: DataFrame,
                    folders: Sequence[str] | None = None) -> DataFrame:
    """Named text columns of listed screening exports, header found by its marker."""
    rows = (session_rows.where(F.col("sheet") == SESSION_SHEET)
            .join(listed_files(workbooks, "sessions", folders), "source_file", "left_semi"))
    headers = file_headers(rows, SESSION_HEADER_MARKER)
    return name_cells(rows, headers, SCHEDULE_COLUMNS)


def read_schedule_table(schedule_rows: DataFrame, folders: Sequence[str] | None = None) -> DataFrame:
    """Forecast-side schedule read: header at row 0 of every file of the table."""
    rows = schedule_rows.where(F.col("sheet") == SESSION_SHEET)
    if folders:
        rows = rows.where(path_part(F.col("source_file"), 0).isin(list(folders)))
    headers = file_headers(rows, None)
    return name_cells(rows, headers, SCHEDULE_COLUMNS)


def positional_layout(ledger_rows: DataFrame, workbooks: DataFrame,
                      folders: Sequence[str] = ("train",)) -> DataFrame:
    """Per sales file: the cell positions that hold data from the header row down.

    A position is dropped when every row from row 2 on is null there. Columns:
    source_file, positions (sorted, 0-based), status ('ok' or 'bad_columns').
    Every listed file has a row, also one without any data.
    """
    files = listed_files(workbooks, "sales", folders)
    rows = (ledger_rows.where((F.col("sheet") == SALES_SHEET) & (F.col("row_no") >= 2))
            .join(files, "source_file", "left_semi"))
    # Few combinations of filled cells occur in a file, so almost nothing is left to shuffle.
    # The first positions are told by the bits of a number, which takes less time than a list; wider rows have one too.
    bits = reduce(Column.__add__, [F.when(F.get("cells", F.lit(i)).isNotNull(), 1 << i).otherwise(0) for i in range(NARROW)])
    wide = F.when(F.size("cells") > NARROW, F.array_compact(F.transform("cells", lambda cell, i: F.when(cell.isNotNull(), i))))
    first = F.filter(F.sequence(F.lit(0), F.lit(NARROW - 1)), lambda i: F.getbit("bits", i) == 1)
    filled = F.concat(first, F.coalesce("wide", F.array().cast("array<int>")))
    found = (rows.select("source_file", bits.alias("bits"), wide.alias("wide")).distinct().groupBy("source_file")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(filled)))).alias("positions")))
    return (files.join(found, "source_file", "left")
            .withColumn("positions", F.coalesce("positions", F.array().cast("array<int>")))
            .withColumn("status", F.when(F.size("positions") == len(LEDGER_COLUMNS), F.lit("ok"))
                        .otherwise(F.lit("bad_columns"))))


def read_ledger_positional(ledger_rows: DataFrame, workbooks: DataFrame,
                           folders: Sequence[str] = ("train",)) -> DataFrame:
    """Forecast-side ledger read: rows from 3 on, the eight data columns named by position.

    Files that do not leave exactly eight data columns are left out and
    reported by ``positional_layout``.
    """
    layout = positional_layout(ledger_rows, workbooks, folders).where(F.col("status") == "ok")
    rows = (ledger_rows.where((F.col("sheet") == SALES_SHEET) & (F.col("row_no") >= 3))
            .join(listed_files(workbooks, "sales", folders), "source_file", "left_semi")
            .join(F.broadcast(layout), "source_file"))
    named = [F.get(F.col("cells"), F.col("positions")[i]).alias(name)
             for i, name in enumerate(LEDGER_COLUMNS)]
    return rows.select("source_file", "row_no", *named)
