"""Time-based train/test split that holds out the last days of the fact table for model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff

from tallyhouse.operators.facts import is_known_customer, last_sale_date


def with_days_to_cutoff(
    df: DataFrame, date_col: str, fact: DataFrame, held_out_days: int
) -> DataFrame:
    """Add `age`: days from `date_col` to the cutoff, which is `held_out_days` before the last sale.

    Training rows have a non-negative age; held-out rows have a negative age.
    """
    return df.withColumn(
        "age", datediff(last_sale_date(fact), date_col) - held_out_days
    )


def known_customer_sales(fact: DataFrame, held_out_days: int) -> DataFrame:
    """Return sales lines for known customers, excluding returns, with an `age` column."""
    return with_days_to_cutoff(
        fact.where(is_known_customer() & ~col("is_return")),
        "invoice_ts",
        fact,
        held_out_days,
    )
