"""Upsert the product and customer dimensions from new extracts without rereading earlier ones.

The frequency counts used to choose descriptions and home countries are stored alongside each dimension. Each batch
adds to these counts, and only the members in that batch are recomputed. The caller assigns increasing batch numbers;
the store tracks the latest one, so a replayed batch is not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.dimensions import (
    PRODUCT_COLUMNS,
    select_canonical_description,
    categorise_products,
    count_customer_countries,
    build_customer_members,
    count_descriptions,
    dim_product,
)
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.store import Draft, TableStore


def _accumulate_counts(
    draft: Draft, name: str, batch_counts: DataFrame, key_col: str
) -> DataFrame:
    """Add the batch counts to the stored totals, and return the updated totals for the keys in the batch."""
    if name not in draft:
        return draft.write(name, batch_counts)
    batch_counts = materialise(batch_counts, "new-votes")
    existing_counts = draft.read(name)
    batch_keys = batch_counts.select(key_col).distinct()
    group_cols = [column for column in batch_counts.columns if column != "votes"]
    updated_counts = (
        union_by_name(
            [existing_counts.join(batch_keys, key_col, "left_semi"), batch_counts]
        )
        .groupBy(*group_cols)
        .agg(F.sum("votes").alias("votes"))
    )
    unchanged_counts = existing_counts.join(batch_keys, key_col, "left_anti")
    return draft.write(name, union_by_name([unchanged_counts, updated_counts])).join(
        batch_keys, key_col, "left_semi"
    )


def upsert_dim_product(
    batch: DataFrame, batch_no: int, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert staging rows into the product dimension, creating it if needed, and return it.

    Existing stock codes keep their surrogate keys. New codes get keys after the current maximum, in stock code order.
    """
    with TableStore(batch.sparkSession, location, track="products").change() as draft:
        if draft.accept_batch(batch_no):
            description_counts = _accumulate_counts(
                draft, "description_votes", count_descriptions(batch), "stock_code"
            )
            if "dim_product" in draft:
                draft.write(
                    "dim_product",
                    _merge_products(
                        draft.read("dim_product"), description_counts, rules
                    ),
                )
            else:
                draft.write("dim_product", dim_product(description_counts, rules))
    return draft.read("dim_product")


def _merge_products(
    existing: DataFrame, description_counts: DataFrame, rules: Rules
) -> DataFrame:
    descriptions = select_canonical_description(description_counts)
    updated = categorise_products(
        descriptions.join(existing.select("stock_code", "product_key"), "stock_code"),
        rules,
    )
    max_key = existing.select(coalesce(F.max("product_key"), lit(0))).scalar()
    inserted = dim_product(
        description_counts.join(existing, "stock_code", "left_anti"), rules
    )
    inserted = inserted.withColumn("product_key", col("product_key") + max_key)
    return union_by_name(
        [existing.join(descriptions, "stock_code", "left_anti"), updated, inserted]
    ).select(*PRODUCT_COLUMNS)


def upsert_dim_customer(batch: DataFrame, batch_no: int, location: str) -> DataFrame:
    """Upsert staging rows into the customer dimension, creating it if needed, and return its members."""
    with TableStore(batch.sparkSession, location, track="customers").change() as draft:
        if draft.accept_batch(batch_no):
            members = build_customer_members(
                _accumulate_counts(
                    draft,
                    "country_votes",
                    count_customer_countries(batch),
                    "customer_id",
                )
            )
            if "dim_customer" in draft:
                members = union_by_name(
                    [
                        draft.read("dim_customer").join(
                            members, "customer_key", "left_anti"
                        ),
                        members,
                    ]
                )
            draft.write("dim_customer", members)
    return draft.read("dim_customer")
