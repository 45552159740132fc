"""Warehouse storage layout, loading and catalog registration."""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.staging import staging_profile
from tallyhouse.plans.catalog import refresh_catalog
from tallyhouse.rules import Rules
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Draft, TableStore, Version
from tallyhouse.warehouse import FACT_PARTITIONS, STAR_TABLES, Warehouse

SNAPSHOTS = (
    "customer_rfm",
    "product_performance",
    "cohort_retention",
    "data_quality_report",
)


def write_table(
    draft: Draft, name: str, rows: DataFrame, gather: bool = True
) -> DataFrame:
    """Write one warehouse table and return the stored table.

    The fact table is partitioned by month and line type, so date and return filters can prune partitions, and is
    sorted by day within each file. Rows are first rebalanced on the partition columns, so the file count depends on
    data size rather than task count. Rows in invoice order are already mostly clustered by month: `gather=False`
    skips the shuffle, and compacts the output only if the write produces many small files.
    """
    if name != "fact_sales":
        return draft.write(name, rows)
    output_rows = rows.hint("rebalance", *FACT_PARTITIONS) if gather else rows
    stored = draft.write(
        name,
        output_rows.sortWithinPartitions(*FACT_PARTITIONS, "date_key", "sale_key"),
        FACT_PARTITIONS,
    )
    return (
        write_table(draft, name, stored)
        if not gather and draft.is_fragmented(name)
        else stored
    )


def reset_draft(draft: Draft, rules: Rules) -> None:
    """Remove all tables from a draft and reset its metadata to the rules for the new build."""
    draft.keep_only()
    draft.notes = {"rules": json.dumps(asdict(rules))}


def read_rules(version: Version) -> Rules:
    """Return the rules that a stored warehouse was built with."""
    return Rules(**json.loads(version.notes["rules"]))


def load_warehouse_version(version: Version) -> Warehouse:
    """Load the warehouse from a store version, including any stored snapshots."""
    tables = {name: version.read(name) for name in STAR_TABLES}
    profile = (
        staging_profile(version.read("staging"))
        if "staging" in version
        else version.read("staging_profile")
    )
    warehouse = Warehouse(profile, **tables, rules=read_rules(version))
    warehouse.snapshots.update(
        {name: version.read(name) for name in SNAPSHOTS if name in version}
    )
    return warehouse


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open the current warehouse at `location`. It remains consistent and readable if a newer version is published."""
    return load_warehouse_version(TableStore(spark, location).current())


def write_warehouse(
    warehouse: Warehouse, location: str, database: str | None = None
) -> Warehouse:
    """Publish a warehouse to `location` without validation, replacing all existing tables.

    If `database` is given, also register the tables and views in the catalog and refresh their statistics.
    """
    spark = warehouse.spark
    with TableStore(spark, location).change() as draft:
        reset_draft(draft, warehouse.rules)
        tables = {
            name: getattr(warehouse, name) for name in (*STAR_TABLES, "staging_profile")
        } | warehouse.snapshots
        run_concurrently(
            spark,
            *[
                partial(write_table, draft, name, df, gather=False)
                for name, df in tables.items()
            ],
        )
    return activate_warehouse(draft, database)


def activate_warehouse(version: Version, database: str | None = None) -> Warehouse:
    """Point the catalog at a newly published version and return its warehouse; see `refresh_catalog`."""
    warehouse = load_warehouse_version(version)
    refresh_catalog(version, warehouse, database)
    return warehouse
