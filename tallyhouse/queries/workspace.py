"""Cached warehouse shared by read-only queries."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import SparkSession

from tallyhouse.plans.star_tables import derive_warehouse
from tallyhouse.sources.files import StoragePath
from tallyhouse.sources.scratch import get_app_folder
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.warehouse import Warehouse

_build_lock = Lock()
_warehouse_cache: dict[tuple[SparkSession, str, str], Warehouse] = {}


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    """Get or build the warehouse for the invoice lines in `data_dir`.

    Cleaning is more expensive than most queries, so the star schema is materialised on first use and reused
    within the session. It is rebuilt if the invoice lines have changed.
    """
    cache_key = (
        spark,
        get_app_folder(spark),
        StoragePath(spark, table_path(data_dir, "invoice_lines")).fingerprint(),
    )
    with _build_lock:
        if cache_key not in _warehouse_cache:
            _warehouse_cache[cache_key] = derive_warehouse(
                read_table(spark, data_dir, "invoice_lines")
            )
    return _warehouse_cache[cache_key]
