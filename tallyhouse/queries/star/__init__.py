"""Queries that clean the invoice lines and build the star schema tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import calendar, dimensions, lines
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.facts import FACT_COLUMNS
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.tables import read_table

# The member name, label and key columns of each dimension.
MEMBER_COLUMNS = {
    "date": ("full_date", "year_month", "date_key"),
    "country": ("country_name", "country_clean", "country_key"),
    "product": ("stock_code", "description", "product_key"),
    "customer": ("customer_key", "customer_label", "customer_key"),
}


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate invoice lines, keeping the row from the earliest sheet."""
    return lines.dedup_lines(
        read_table(spark, data_dir, "invoice_lines"), stored=True
    ).drop("copies")


def excluded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated lines excluded from the fact table, each with a single exclusion reason."""
    return lines.filter_excluded_lines(
        lines.classify_exclusions(dedup_lines(spark, data_dir))
    )


def exclusion_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of staging rows excluded from the fact table, by reason."""
    deduplicated = lines.dedup_lines(
        read_table(spark, data_dir, "invoice_lines"), stored=True
    )
    return lines.exclusion_ledger(lines.classify_exclusions(deduplicated))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension spanning whole years, flagging months that are complete in the extract."""
    return calendar.dim_date(read_table(spark, data_dir, "invoice_lines"))


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ship-to country dimension with display names, ISO codes and regions."""
    return dimensions.dim_country(read_table(spark, data_dir, "invoice_lines"))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with a canonical description, category, service flag and key per stock code."""
    return dimensions.dim_product(
        dimensions.count_descriptions(read_table(spark, data_dir, "invoice_lines"))
    )


def categorise_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock code's category and the number of keyword groups it matched."""
    description_counts = dimensions.count_descriptions(
        read_table(spark, data_dir, "invoice_lines")
    )
    products = dimensions.categorise_products(
        dimensions.select_canonical_description(description_counts)
    )
    return products.select("stock_code", "product_category", "groups_matched")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with home countries and a single member for all guests."""
    staging = read_table(spark, data_dir, "invoice_lines")
    countries = dimensions.dim_country(staging)
    customers = dimensions.dim_customer(
        dimensions.count_customer_countries(staging), countries
    )
    return dimensions.with_home_country(customers, countries)
