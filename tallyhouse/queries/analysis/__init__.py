"""Presentation and analysis views over a data directory. They cover all months, including the incomplete one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cohorts, customers, presentation, sales
from tallyhouse.queries.workspace import warehouse_for


def view_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the presentation view of the date dimension."""
    return presentation.view_dim_date(warehouse_for(spark, data_dir))


def view_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the presentation view of the product dimension, excluding service codes."""
    return presentation.view_dim_product(warehouse_for(spark, data_dir))


def view_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the presentation view of the customer dimension, with home country names."""
    return presentation.view_dim_customer(warehouse_for(spark, data_dir))


def view_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the presentation view of the ship-to country dimension, with display names."""
    return presentation.view_dim_country(warehouse_for(spark, data_dir))


def view_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the presentation view of the sales fact table."""
    return presentation.view_fact_sales(warehouse_for(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall business KPIs as a single row."""
    return sales.kpi_summary(warehouse_for(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with MoM and YoY comparisons, a moving average and a year-to-date total."""
    return sales.monthly_sales(warehouse_for(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with 7-day and 30-day moving averages."""
    return sales.daily_sales(warehouse_for(spark, data_dir))


def country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, share and rank per ship-to country."""
    return sales.country_performance(warehouse_for(spark, data_dir))


def returns_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross, returned and net revenue and the return rate, by month and category."""
    return sales.returns_analysis(warehouse_for(spark, data_dir))


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice for order value and basket size analysis."""
    return sales.invoice_summary(warehouse_for(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers into recency, frequency and monetary (RFM) quintiles and assign segments."""
    return customers.customer_rfm.compute(warehouse_for(spark, data_dir))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customers and revenue by RFM segment."""
    return customers.rfm_segment_summary(warehouse_for(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers from each first-purchase month cohort who are active in each subsequent month."""
    return cohorts.cohort_retention.compute(warehouse_for(spark, data_dir))
