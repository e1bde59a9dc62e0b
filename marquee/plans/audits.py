"""Queries that audit the sales ledger of all sites, over the training and holdout exports together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import ledger_audit
from marquee.plans.workspace import Workspace


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_audit.file_days(Workspace.shared(spark, data_dir).sales_ledger)


def revenue_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a site sold less than half of what that weekday usually brings, all days listed."""
    return ledger_audit.revenue_drops(_days(spark, data_dir))


def reconcile_late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that a later month's file carries, and each month's total before and after them."""
    return ledger_audit.late_postings(_days(spark, data_dir))
