"""Incrementally update a stored warehouse from a new extract. The result matches a rebuild but preserves existing keys.

Only invoices in the extract are deduplicated and renumbered. All other rows are copied with an up-to-date product
category and first-order flag. They are joined only to the changed records, which are normally small enough to
broadcast, avoiding a shuffle. Validation then runs on the full updated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    xxhash64,
)

from tallyhouse.operators.combine import null_safe_join, union_by_name
from tallyhouse.operators.dimensions import reuse_surrogate_keys
from tallyhouse.operators.facts import fact_sales, flag_first_order, is_known_customer
from tallyhouse.operators.lines import (
    classify_exclusions,
    dedup_lines,
    exclusion_ledger,
    normalise_codes,
    update_exclusion_ledger,
)
from tallyhouse.plans.build import (
    advance_build,
    build_step,
    candidate_store,
    resume_build,
)
from tallyhouse.plans.star_tables import build_classified_lines, save_dimensions
from tallyhouse.plans.storage import read_rules, write_table
from tallyhouse.schemas import STAGING_SCHEMA
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialise, scratch_step
from tallyhouse.sources.store import Draft
from tallyhouse.warehouse import FACT_PARTITIONS, STAR_TABLES, Warehouse

# The (natural key, surrogate key) columns of each dimension that has surrogate keys.
SURROGATE_KEYS = {
    "dim_country": ("country_name", "country_key"),
    "dim_product": ("stock_code", "product_key"),
}


def update_warehouse(batch: DataFrame, location: str) -> Warehouse:
    """Atomically apply a batch of staging rows to the latest build at `location`, and publish it.

    Replaying a batch with the same rows, in any order, is a no-op. Raises `BuildRefused` if validation fails: readers
    continue to see the published warehouse, and the update remains the candidate so a later batch can correct it.
    """
    spark = batch.sparkSession
    batch = batch.select(STAGING_SCHEMA.names).to(STAGING_SCHEMA)
    advance_build(spark, location, until="fact")
    with build_step("update"), scratch_step(spark), candidate_store(
        spark, location
    ).change() as draft:
        fingerprint = _batch_fingerprint(batch)
        if fingerprint not in draft.notes.get("batches", []):
            draft.keep_only("staging", *STAR_TABLES)
            existing_staging = draft.read("staging")
            new_staging = draft.extend("staging", batch)
            previous_products = draft.read("dim_product")
            _update_dimensions(draft)
            _update_fact(draft, existing_staging, new_staging, previous_products)
            draft.notes["steps_done"] = ["dimensions", "fact"]
            draft.notes.setdefault("batches", []).append(fingerprint)
    return resume_build(spark, location)


def _batch_fingerprint(batch: DataFrame) -> str:
    """Fingerprint a batch by row count and sum of row hashes. `xxhash64` skips nulls, so null flags are hashed too."""
    row_hash = xxhash64(*STAGING_SCHEMA.names, *map(isnull, STAGING_SCHEMA.names)).cast(
        "decimal(38, 0)"
    )
    return batch.select(concat_ws(":", count("*"), F.sum(row_hash))).first()[0]


def _update_dimensions(draft: Draft) -> None:
    def save_dimension(name: str, members: DataFrame) -> DataFrame:
        if name in SURROGATE_KEYS:
            members = reuse_surrogate_keys(
                members, draft.read(name), *SURROGATE_KEYS[name]
            )
        return draft.write(name, members)

    save_dimensions(draft.read("staging"), read_rules(draft), save_dimension)


def _update_fact(
    draft: Draft,
    existing_staging: DataFrame,
    new_staging: DataFrame,
    previous_products: DataFrame,
) -> None:
    """Update the fact table and ledger. Duplicates share an invoice number, so only the batch's invoices are rebuilt."""
    rules = read_rules(draft)
    fact = draft.read("fact_sales")
    products = draft.read("dim_product")
    batch_invoices = materialise(
        normalise_codes(new_staging).select("invoice_no").distinct(), "invoices"
    )
    affected_staging = materialise(
        null_safe_join(
            normalise_codes(existing_staging),
            batch_invoices,
            ["invoice_no"],
            "left_semi",
        ),
        "earlier",
    )
    lines = build_classified_lines(
        union_by_name([affected_staging, new_staging]), rules
    )

    previous_exclusions = exclusion_ledger(
        classify_exclusions(dedup_lines(affected_staging), rules)
    )
    ledger = update_exclusion_ledger(
        draft.read("fact_sales_exclusions"),
        previous_exclusions,
        exclusion_ledger(lines),
    )
    draft.write("fact_sales_exclusions", ledger)

    new_sale_key = (
        col("sale_key") + fact.selectExpr("coalesce(max(sale_key), 0)").scalar()
    )
    rebuilt_rows = fact_sales(
        lines, products, draft.read("dim_country"), rules
    ).withColumn("sale_key", new_sale_key)
    rebuilt_rows = materialise(
        rebuilt_rows.drop("is_first_order"), "renewed"
    ).withColumn("customer_id", col("customer_key"))
    affected_invoices = materialise(
        affected_staging.select("invoice_no").distinct(), "reopened-invoices"
    )
    retained_rows = fact.join(affected_invoices, "invoice_no", "left_anti").withColumn(
        "customer_id", col("customer_key")
    )

    first_orders = _first_orders(retained_rows, rebuilt_rows)
    refreshed_rows = _update_product_categories(
        _update_first_order_flags(retained_rows, first_orders),
        previous_products,
        products,
    )
    flagged_rows = flag_first_order(rebuilt_rows, first_orders).hint(
        "rebalance", *FACT_PARTITIONS
    )
    merged = union_by_name([refreshed_rows, materialise(flagged_rows, "flagged")])
    write_table(draft, "fact_sales", merged.select(fact.columns), gather=False)


def _first_orders(retained_rows: DataFrame, rebuilt_rows: DataFrame) -> DataFrame:
    """Return each known customer's earliest overall and retained timestamps, and whether a first-order flag was set."""
    lines = union_by_name(
        [retained_rows.withColumn("kept_ts", col("invoice_ts")), rebuilt_rows]
    ).where(is_known_customer())
    min_timestamps = [F.min(name).alias(name) for name in ("invoice_ts", "kept_ts")]
    first_orders = lines.groupBy("customer_id").agg(
        *min_timestamps, bool_or("is_first_order").alias("was_first")
    )
    return materialise(first_orders, "first-orders")


def _update_first_order_flags(
    retained_rows: DataFrame, first_orders: DataFrame
) -> DataFrame:
    """Update `is_first_order`, which can change only on a customer's earliest retained rows."""
    changed_customers = first_orders.where("was_first != (kept_ts = invoice_ts)")
    flag_updates = materialise(
        changed_customers.selectExpr(
            "customer_id", "kept_ts AS invoice_ts", "NOT was_first AS new_flag"
        ),
        "flags",
    )
    joined = retained_rows.join(flag_updates, ["customer_id", "invoice_ts"], "left")
    return joined.withColumn("is_first_order", coalesce("new_flag", "is_first_order"))


def _update_product_categories(
    retained_rows: DataFrame, previous_products: DataFrame, products: DataFrame
) -> DataFrame:
    matched_products = products.selectExpr(
        "product_key", "product_category AS new_category"
    ).join(previous_products, "product_key")
    category_updates = matched_products.where(
        "new_category != product_category"
    ).select("product_key", "new_category")
    joined = retained_rows.join(
        materialise(category_updates, "moved-products"), "product_key", "left"
    )
    return joined.withColumn(
        "product_category", coalesce("new_category", "product_category")
    )
