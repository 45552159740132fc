"""Report queries over a data directory: datasets for visuals, drill-downs and saved slicer selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.measures import reports, slicers
from tallyhouse.operators import cohorts
from tallyhouse.queries.workspace import warehouse_for
from tallyhouse.sources.tables import read_table


def slicer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the report's four slicers."""
    return reports.slicer_values(warehouse_for(spark, data_dir))


def overview_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five KPI cards for the overview page."""
    return reports.overview_cards(warehouse_for(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue and its three-month moving average for each complete month."""
    return reports.monthly_revenue_trend(warehouse_for(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue by ship-to country, largest first."""
    return reports.revenue_by_country(warehouse_for(spark, data_dir))


def yoy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth for each complete month."""
    return reports.yoy_by_month(warehouse_for(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling product descriptions, including ties."""
    return reports.top_products(warehouse_for(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue by product category, largest first."""
    return reports.revenue_by_category(warehouse_for(spark, data_dir))


def product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three KPI cards for the product page."""
    return reports.product_cards(warehouse_for(spark, data_dir))


def product_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measures by category and product, with subtotals and a grand total."""
    return reports.product_matrix(warehouse_for(spark, data_dir))


def units_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue for the 200 best-selling product descriptions."""
    return reports.units_vs_revenue(warehouse_for(spark, data_dir))


def customer_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three KPI cards for the customer page."""
    return reports.customer_cards(warehouse_for(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and returning customer counts for each complete month."""
    return reports.new_vs_returning(warehouse_for(spark, data_dir))


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue by customer segment, including guests and unscored customers."""
    return reports.revenue_by_segment(warehouse_for(spark, data_dir))


def recency_vs_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency and lifetime value for each scored customer."""
    return reports.recency_vs_value(warehouse_for(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention matrix, with cohorts as rows and months since first purchase as columns."""
    return cohorts.cohort_matrix(warehouse_for(spark, data_dir))


def date_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline measures by year, quarter, month and day, including the incomplete month."""
    measures = ["net_revenue", "total_orders", "active_customers", "avg_order_value"]
    return reports.date_drill(warehouse_for(spark, data_dir), measures)


def geography_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline measures by ship-to region and country, including the incomplete month."""
    measures = [
        "net_revenue",
        "total_orders",
        "active_customers",
        "share_of_total_revenue",
    ]
    df = reports.geography_drill(warehouse_for(spark, data_dir), measures)
    return df.withColumnRenamed("share_of_total_revenue", "share_of_total")


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline measures for each saved slicer selection."""
    selections = read_table(spark, data_dir, "slicer_selections")
    return slicers.sliced_measures(warehouse_for(spark, data_dir), selections)


def sliced_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, growth and moving average for each saved slicer selection."""
    selections = read_table(spark, data_dir, "slicer_selections")
    return slicers.sliced_monthly_trend(warehouse_for(spark, data_dir), selections)


def sliced_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling product descriptions, including ties, for each saved slicer selection."""
    selections = read_table(spark, data_dir, "slicer_selections")
    return slicers.sliced_top_products(warehouse_for(spark, data_dir), selections)
