"""Typed access to the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw exports: one row per sheet row of a workbook, cells as text.
SHEET_ROWS_SCHEMA = "source_file string, sheet string, row_no bigint, cells array<string>"
CONTEXT_REQUESTS_SCHEMA = (
    "context_id bigint, label string, target_class string, dimension string, value string"
)

RAW_TABLES = {
    "ledger_rows": SHEET_ROWS_SCHEMA,
    "session_rows": SHEET_ROWS_SCHEMA,
    "plan_rows": SHEET_ROWS_SCHEMA,
    "context_requests": CONTEXT_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_pattern(data_dir: str, name: str) -> str:
    """What a stream reads a table by, whether it is one file or a folder of files (a stream takes no plain file path)."""
    return table_path(data_dir, f"{{{name}}}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir``; raw export tables are read with their fixed schema."""
    reader = spark.read
    if name in RAW_TABLES:
        reader = reader.schema(RAW_TABLES[name])
    return reader.parquet(table_path(data_dir, name))
