"""Analyst-facing views of the star schema tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.dimensions import with_home_country
from tallyhouse.operators.facts import FACT_COLUMNS
from tallyhouse.warehouse import Warehouse


def view_dim_date(warehouse: Warehouse) -> DataFrame:
    """Return the date dimension."""
    return warehouse.dim_date


def view_dim_product(warehouse: Warehouse) -> DataFrame:
    """Return the product dimension without service codes, which never appear in the fact table."""
    return warehouse.dim_product.where(~col("is_service_line")).drop("is_service_line")


def view_dim_customer(warehouse: Warehouse) -> DataFrame:
    """Return the customer dimension with the display name and region of each customer's home country."""
    return with_home_country(warehouse.dim_customer, warehouse.dim_country).drop(
        "country_key"
    )


def view_dim_country(warehouse: Warehouse) -> DataFrame:
    """Return the ship-to country dimension with display names, keeping one row per source spelling."""
    return warehouse.dim_country.drop("country_name").withColumnRenamed(
        "country_clean", "country"
    )


def view_fact_sales(warehouse: Warehouse) -> DataFrame:
    """Return the sales fact table without its denormalised columns."""
    return warehouse.fact_sales.select(*FACT_COLUMNS)
