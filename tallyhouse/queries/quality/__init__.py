"""Data quality queries for the warehouse built from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.measures import cross_check
from tallyhouse.operators import reconciliation
from tallyhouse.operators.combine import union_by_name
from tallyhouse.queries.workspace import warehouse_for
from tallyhouse.sources.tables import read_table


def cross_check_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven metrics from both the measures and the analysis views, and report whether they match."""
    return cross_check.cross_check_measures(warehouse_for(spark, data_dir))


def gate_blocking_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that must be fixed for a rebuild with the feed to avoid data loss and duplicates."""
    combined_lines = union_by_name(
        read_table(spark, data_dir, name) for name in ("invoice_lines", "feed_lines")
    )
    return reconciliation.gate_blocking_lines(combined_lines)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the value of all staging rows to net revenue in the fact table, by month."""
    staging = read_table(spark, data_dir, "invoice_lines")
    return reconciliation.revenue_reconciliation(
        warehouse_for(spark, data_dir), staging
    )
