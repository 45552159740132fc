"""Build the star schema tables from staging rows. The caller decides where each table is saved."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from tallyhouse.operators.calendar import dim_date
from tallyhouse.operators.dimensions import (
    count_customer_countries,
    count_descriptions,
    dim_country,
    dim_customer,
    dim_product,
)
from tallyhouse.operators.facts import fact_sales
from tallyhouse.operators.lines import (
    classify_exclusions,
    dedup_lines,
    exclusion_ledger,
)
from tallyhouse.operators.staging import staging_profile
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialise, scratch_step
from tallyhouse.warehouse import Warehouse

# Callback that writes a DataFrame under a table name and returns the stored table.
Save = Callable[[str, DataFrame], DataFrame]


def save_dimensions(
    staging: DataFrame, rules: Rules, save_table: Save
) -> dict[str, DataFrame]:
    """Build and save the four dimensions in two staging scans: one for products and a small aggregate for the rest."""

    def save_non_product_dimensions() -> tuple[DataFrame, DataFrame, DataFrame]:
        agg_exprs = [
            count("*").alias("rows"),
            array(F.min("invoice_ts"), F.max("invoice_ts")).alias("span"),
        ]
        summary = materialise(
            staging.groupBy("customer_id", "country").agg(*agg_exprs), "staging-summary"
        )
        dates, countries = run_concurrently(
            staging.sparkSession,
            lambda: save_table(
                "dim_date",
                dim_date(summary.select(explode("span").alias("invoice_ts"))),
            ),
            lambda: save_table("dim_country", dim_country(summary, rules)),
        )
        return (
            dates,
            countries,
            save_table(
                "dim_customer",
                dim_customer(count_customer_countries(summary, col("rows")), countries),
            ),
        )

    products, (dates, countries, customers) = run_concurrently(
        staging.sparkSession,
        lambda: save_table(
            "dim_product", dim_product(count_descriptions(staging), rules)
        ),
        save_non_product_dimensions,
    )
    return {
        "dim_date": dates,
        "dim_country": countries,
        "dim_product": products,
        "dim_customer": customers,
    }


def build_classified_lines(staging: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate lines and add exclusion reasons. The result is materialised for reuse by the fact table and ledger."""
    return materialise(
        classify_exclusions(dedup_lines(staging, stored=True), rules), "lines"
    )


def save_fact(
    lines: DataFrame,
    dimensions: Mapping[str, DataFrame],
    rules: Rules,
    save_table: Save,
) -> dict[str, DataFrame]:
    """Build and save the fact table and exclusion ledger from the same classified lines."""
    fact, ledger = run_concurrently(
        lines.sparkSession,
        lambda: save_table(
            "fact_sales",
            fact_sales(
                lines, dimensions["dim_product"], dimensions["dim_country"], rules
            ),
        ),
        lambda: save_table("fact_sales_exclusions", exclusion_ledger(lines)),
    )
    return {"fact_sales": fact, "fact_sales_exclusions": ledger}


def derive_warehouse(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> Warehouse:
    """Build an application-scoped warehouse in the checkpoint directory, without validating or publishing it."""

    def save_table(name: str, df: DataFrame) -> DataFrame:
        return materialise(df, name, lasting=True)

    spark = staging.sparkSession
    with scratch_step(spark):
        lines, dimensions = run_concurrently(
            spark,
            lambda: build_classified_lines(staging, rules),
            lambda: save_dimensions(staging, rules, save_table),
        )
        facts = save_fact(lines, dimensions, rules, save_table)
    return Warehouse(staging_profile(staging), **dimensions, **facts, rules=rules)
