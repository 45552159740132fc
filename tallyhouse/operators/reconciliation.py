"""Reconcile source data against the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from tallyhouse.functions.dates import year_month
from tallyhouse.functions.money import total_or_zero
from tallyhouse.operators.combine import allow_skew_split, union_by_name
from tallyhouse.operators.lines import (
    classify_exclusions,
    dedup_lines,
    filter_included_lines,
    line_amount,
)
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.schemas import EXACT_AMOUNT, LINE_KEY
from tallyhouse.sources.scratch import materialise
from tallyhouse.warehouse import Warehouse


def gate_blocking_lines(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the lines that cause the first two quality checks to fail, for follow-up with the data provider.

    `problem` is 'no_country' for lines missing from both the fact table and the exclusion ledger, and
    'several_customers' for lines that differ only by customer and so duplicate a natural key in the fact table.
    """
    lines = materialise(
        filter_included_lines(classify_exclusions(dedup_lines(staging), rules)), "lines"
    )
    fact_lines = lines.where(isnotnull("country"))
    natural_key = [column for column in LINE_KEY if column != "customer_id"]
    duplicate_keys = allow_skew_split(
        fact_lines.groupBy(natural_key).count().where("count > 1")
    )
    lines_by_problem = {
        "no_country": lines.where(isnull("country")),
        "several_customers": fact_lines.join(duplicate_keys, natural_key, "left_semi"),
    }
    return union_by_name(
        df.withColumn("problem", lit(problem))
        for problem, df in lines_by_problem.items()
    )


def revenue_reconciliation(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Reconcile monthly source value to fact revenue, showing the amounts removed by deduplication and cleaning.

    The exclusion ledger reconciles row counts; this reconciles amounts. `unexplained` is 0 unless the fact table was
    built from different staging rows or is corrupt. Rows without a timestamp are grouped under a null month.
    """
    lines = classify_exclusions(dedup_lines(staging), warehouse.rules)
    amount = line_amount()
    is_excluded = isnotnull("exclusion_reason")
    source_df = lines.select(
        year_month("invoice_ts").alias("year_month"),
        (amount * col("copies")).alias("delivered_value"),
        (amount * (col("copies") - 1)).alias("duplicate_value"),
        when(is_excluded, amount).alias("excluded_value"),
        when(~is_excluded & isnull("country"), amount).alias("no_country_value"),
    )
    combined_df = union_by_name(
        [
            source_df,
            warehouse.fact_sales.selectExpr(
                "year_month", "line_revenue AS net_revenue"
            ),
        ]
    )
    totals = combined_df.groupBy("year_month").agg(
        *[total_or_zero(name).alias(name) for name in combined_df.columns[1:]]
    )
    unexplained = expr(
        "delivered_value - duplicate_value - excluded_value - no_country_value - net_revenue"
    )
    return totals.withColumn("unexplained", unexplained.cast(EXACT_AMOUNT))
