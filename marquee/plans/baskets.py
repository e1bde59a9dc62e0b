"""Basket-side queries: workbook discovery, cleaning and the hourly basket tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning, hourly
from marquee.plans.workspace import Workspace
from marquee.settings import FOLDERS
from marquee.sources import workbooks as wb


def discover_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files of every folder whose names fully match the sales or screening pattern."""
    ws = Workspace.shared(spark, data_dir)
    return ws.workbooks


def read_sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-export rows after each file's header row, cells named by the header."""
    ws = Workspace.shared(spark, data_dir)
    return ws.sales_ledger


def sales_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed sales exports and whether a header row was found ('ok' or 'no_header')."""
    ws = Workspace.shared(spark, data_dir)
    return wb.sales_header_report(ws.ledger_rows, ws.workbooks, FOLDERS)


def read_ledger_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sales rows named by position (forecast-side read)."""
    ws = Workspace.shared(spark, data_dir)
    return wb.read_ledger_positional(ws.ledger_rows, ws.workbooks, ("train",))


def ledger_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sales exports, the cell positions that hold data, and 'ok' or 'bad_columns' if those are not eight."""
    ws = Workspace.shared(spark, data_dir)
    return wb.positional_layout(ws.ledger_rows, ws.workbooks, ("train",))


def impute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit price, line price and the cascade level that priced every clean sales line."""
    ws = Workspace.shared(spark, data_dir)
    return ws.priced_sales.select("source_file", "row_no", "unit_price", "price_aud", "price_source")


def clean_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean basket-side sales lines of the train and holdout exports."""
    return Workspace.shared(spark, data_dir).clean_sales


def clean_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean basket-side screenings of the train and holdout exports."""
    return Workspace.shared(spark, data_dir).screenings


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace.shared(spark, data_dir).basket_items


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.shared(spark, data_dir)
    return ws.hourly_sales.select(*hourly.BASKET_KEY, "total_price_aud", "units", "lines")


def expand_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.shared(spark, data_dir)
    return ws.expanded.select("source_file", "row_no", "site", "hour", "in_show", "admits", "duration_min")


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace.shared(spark, data_dir).occupancy


def basket_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace.shared(spark, data_dir).segments


def basket_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace.shared(spark, data_dir).baskets


def clean_forecast_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.shared(spark, data_dir)
    return cleaning.clean_forecast_ledger(wb.read_ledger_positional(ws.ledger_rows, ws.workbooks, ("train",)))


def clean_forecast_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training schedule and next month's plan, each row 'ok' or with its rejection reason."""
    ws = Workspace.shared(spark, data_dir)
    train = wb.read_schedule_table(ws.session_rows, ("train",))
    plan = wb.read_schedule_table(ws.plan_rows)
    return cleaning.clean_forecast_schedule(train.unionByName(plan))
