"""Customer retention by cohort (month of first transaction). Returns count as activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyhouse.functions.dates import month_start, calendar_months_between, year_month
from tallyhouse.functions.money import percent
from tallyhouse.operators.facts import is_known_customer
from tallyhouse.warehouse import Snapshot, Warehouse


@Snapshot
def cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Compute retention with one row per cohort and month that has active customers.

    The per-customer window runs over distinct months, so its partitions stay small even for the largest account.
    """
    cohort_activity = (
        warehouse.fact_sales.where(is_known_customer())
        .select("customer_key", month_start("invoice_ts").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month_start",
            F.min("month").over(Window.partitionBy("customer_key")),
        )
        .groupBy("cohort_month_start", "month")
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month_start")),
        )
    )
    return cohort_activity.select(
        year_month("cohort_month_start").alias("cohort_month"),
        "cohort_month_start",
        year_month("month").alias("activity_month"),
        calendar_months_between("month", "cohort_month_start").alias("months_since"),
        "cohort_size",
        "active_customers",
        percent(col("active_customers"), col("cohort_size")).alias("retention_pct"),
    )


def cohort_matrix(warehouse: Warehouse) -> DataFrame:
    """Build the retention heat map: one array per cohort, indexed by months since first purchase.

    Months with no active customers are null.
    """
    retention = cohort_retention(warehouse)
    cohorts = retention.groupBy("cohort_month", "cohort_size").agg(
        expr(
            "map_from_entries(collect_list(struct(months_since, double(retention_pct))))"
        ).alias("by_month")
    )
    return cohorts.withColumn(
        "last_column", retention.select(F.max("months_since")).scalar()
    ).selectExpr(
        "cohort_month",
        "cohort_size",
        "transform(sequence(0, last_column), month -> try_element_at(by_month, month)) AS retention_pct",
    )
