"""Queries that run a whole job (build, store, publish, export) and report on what it left behind."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from tallyhouse.functions.money import total
from tallyhouse.functions.totals import get_line_aggregates
from tallyhouse.operators.combine import (
    merge_by_key,
    join_metrics,
    row_counts,
    union_by_name,
)
from tallyhouse.operators.facts import FACT_COLUMNS, is_known_customer
from tallyhouse.operators.presentation import view_dim_customer
from tallyhouse.operators.sales import kpi_summary
from tallyhouse.operators.star import rename_home_columns
from tallyhouse.plans import publish, storage, update
from tallyhouse.queries.workspace import warehouse_for
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.warehouse import FACT_PARTITIONS, STAR_TABLES

SCRATCH_DATABASE = "tallyhouse_scratch"
PUBLISHED_DATABASE = "tallyhouse_published"
# The columns that the summary of a sliced report adds up, wherever a data set has them.
REPORT_SUMS = {
    "net_revenue": "decimal(24,4)",
    "net_revenue_ly": "decimal(24,4)",
    "revenue_3m_moving_avg": "double",
    "total_orders": "bigint",
    "units_sold": "bigint",
    "return_rate": "double",
    "share_of_total": "double",
    "active_customers": "bigint",
    "new_customers": "bigint",
    "returning_customers": "bigint",
    "repeat_rate": "double",
    "customer_lifetime_value": "decimal(22,2)",
}

logger = logging.getLogger(__name__)


def write_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the warehouse laid out for date and return filters, with statistics, and total the stored fact."""
    stored = storage.write_warehouse(
        warehouse_for(spark, data_dir),
        scratch_path(spark, "warehouse"),
        SCRATCH_DATABASE,
    )
    return stored.fact_sales.groupBy(*FACT_PARTITIONS).agg(
        count("*").alias("fact_rows"),
        *get_line_aggregates("invoices", "net_revenue"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )


def publish_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the fourteen views, store the seven that a report tool imports, and count each view's rows."""
    publish.publish_analytics(
        warehouse_for(spark, data_dir), scratch_path(spark, "analytics")
    )
    counts = row_counts(
        {name: spark.table(name) for name in publish.VIEWS}, "view_name"
    )
    return counts.withColumn("imported", col("view_name").isin(*publish.IMPORTED_VIEWS))


def refresh_report_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the data behind every visual of the report, and give each data set's rows and revenue."""
    stored = publish.refresh_report_datasets(
        warehouse_for(spark, data_dir), scratch_path(spark, "report")
    )

    def summary(page: str, name: str) -> DataFrame:
        rows = stored.read(name)
        revenue = col("net_revenue") if "net_revenue" in rows.columns else lit(None)
        return rows.select(
            lit(page).alias("page"),
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            total(revenue).alias("net_revenue_total"),
        )

    return union_by_name(
        summary(page, dataset.__name__)
        for page, datasets in publish.REPORT_PAGES.items()
        for dataset in datasets
    )


def refresh_sliced_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the data behind every visual under every saved slicer state, and add up what each data set holds."""
    selections = read_table(spark, data_dir, "slicer_selections")
    stored = publish.refresh_sliced_report(
        warehouse_for(spark, data_dir), selections, scratch_path(spark, "report")
    )

    def counted(name: str) -> DataFrame:
        rows = stored.read(name)
        figures = [column for column in REPORT_SUMS if column in rows.columns]
        return rows.select(
            "selection_id", lit(name).alias("dataset"), lit(1).alias("row"), *figures
        )

    expected = selections.select(
        "selection_id", explode(lit(sorted(stored.tables))).alias("dataset")
    )
    sums = [
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in REPORT_SUMS.items()
    ]
    rows = union_by_name([expected, *map(counted, stored.tables)])
    return rows.groupBy("selection_id", "dataset").agg(
        count("row").alias("row_count"), *sums
    )


def export_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact joined to all dimensions and the customer segment as one flat table, and return it."""
    return publish.export_sales_star(
        warehouse_for(spark, data_dir), scratch_path(spark, "export")
    )
