"""Profile raw staging data before cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    posexplode,
    size,
    sort_array,
    to_date,
)

from tallyhouse.functions.money import total_or_zero
from tallyhouse.operators.lines import line_amount, normalise_codes
from tallyhouse.schemas import LINE_KEY


def load_metrics() -> list[Column]:
    """Return aggregate expressions for a load's row count, date range and null customer ID count."""
    return [
        count("*").alias("rows_loaded"),
        to_date(F.min("invoice_ts")).alias("from_date"),
        to_date(F.max("invoice_ts")).alias("to_date"),
        count_if(isnull("customer_id")).alias("missing_customer_id"),
    ]


def staging_profile(staging: DataFrame) -> DataFrame:
    """Return load metrics for each source sheet."""
    return staging.groupBy("source_sheet").agg(*load_metrics())


def sheet_overlaps(staging: DataFrame) -> DataFrame:
    """Return the shared line count, date range and double-counted revenue for each pair of overlapping sheets.

    Lines are first aggregated by the set of sheets they appear in. Pairs are generated only within those few
    sets, so the work after the first shuffle doesn't grow with the number of lines or duplicates.
    """
    shared_lines = (
        normalise_codes(staging.where(isnotnull("source_sheet")))
        .groupBy(*LINE_KEY)
        .agg(sort_array(collect_set("source_sheet")).alias("sheets"))
        .where(size("sheets") > 1)
    )
    sheet_set_totals = shared_lines.groupBy("sheets").agg(
        count("*").alias("lines"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum(line_amount()).alias("revenue"),
    )
    return (
        sheet_set_totals.select("*", posexplode("sheets").alias("place", "sheet_b"))
        .withColumn("sheet_a", explode(F.slice("sheets", 1, col("place"))))
        .groupBy("sheet_a", "sheet_b")
        .agg(
            F.sum("lines").alias("shared_lines"),
            to_date(F.min("first_ts")).alias("from_date"),
            to_date(F.max("last_ts")).alias("to_date"),
            total_or_zero("revenue").alias("shared_revenue"),
        )
    )
