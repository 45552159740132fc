"""Tests for data skew and scalability, using task metrics from jobs on synthetic data."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyhouse import derive_warehouse
from tallyhouse.models.recommend import recommend_products
from tallyhouse.operators import combine, constraints, ordering
from tallyhouse.operators.lines import (
    classify_exclusions,
    dedup_lines,
    exclusion_ledger,
)
from tallyhouse.operators.returns import match_returns_to_sales
from tallyhouse.plans import storage
from tallyhouse.sources.scratch import materialise
from tests.support import recorded_tasks, settings
from tests.test_plans import LARGE_DATA_SETTINGS

ROWS = 30_000
IS_HOT = "id % 3 = 0"


def generate_invoice_lines(spark, rows=ROWS, **overrides):
    """Generate hourly 20-line invoices, newest first. `overrides` replaces the default SQL expression per column."""
    defaults = {
        "invoice_no": "string(900000 - id div 20)",
        "stock_code": "string(10000 + id % 997)",
        "description": "'RED MUG'",
        "quantity": "int(1 + pmod(hash(id), 5000))",
        "invoice_ts": "TIMESTAMP_NTZ '2024-06-30' - (id div 20) * INTERVAL 1 HOUR",
        "unit_price": "1.5::decimal(12,4)",
        "customer_id": "(id div 20) % 401",
        "country": "'France'",
        "source_sheet": "'S1'",
    }
    lines_df = spark.range(rows).selectExpr(
        *(f"{expr} AS {name}" for name, expr in (defaults | overrides).items())
    )
    return materialise(lines_df, "trade")


def assert_no_shuffle_skew(spark, job):
    """Assert that every task with shuffle input reads and writes fewer than ROWS / 3 shuffle records."""
    no_coalesce_conf = LARGE_DATA_SETTINGS | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with settings(spark, no_coalesce_conf), recorded_tasks(spark) as tasks:
        job()
    assert (
        max(max(task.received, task.sent) for task in tasks if task.received) < ROWS / 3
    )


@pytest.fixture
def many_ranges(monkeypatch):
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 2)
    monkeypatch.setattr(ordering, "TARGET_RANGE_ROWS", ROWS // 16)


def test_return_matching_avoids_skew_on_hot_customer_product_and_day(
    spark, many_ranges
):
    staging_df = generate_invoice_lines(
        spark,
        stock_code=f"if({IS_HOT}, '10000', string(10000 + id % 997))",
        customer_id=f"if({IS_HOT}, 1, id % 401)",
        invoice_ts="TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND",
        quantity="if(id < 300, 1, -1)",
    )
    fact_df = derive_warehouse(staging_df).fact_sales
    assert_no_shuffle_skew(spark, lambda: match_returns_to_sales(fact_df).collect())


def test_recommendations_avoid_skew_when_one_customer_bought_most_products(
    spark, many_ranges, monkeypatch
):
    monkeypatch.setattr(combine, "MULTIPLIED_ROWS_PER_TASK", ROWS // 16)
    overrides = {
        "stock_code": f"string(10000 + if({IS_HOT}, id, id % 997))",
        "customer_id": f"if({IS_HOT}, 1, id % 401)",
    }
    warehouse = derive_warehouse(generate_invoice_lines(spark, **overrides))
    assert_no_shuffle_skew(
        spark, lambda: recommend_products(warehouse, held_out_days=0).collect()
    )


def test_constraint_checks_avoid_skew_on_hot_orphaned_key(spark):
    warehouse = derive_warehouse(
        generate_invoice_lines(spark, customer_id=f"if({IS_HOT}, 1, 2 + id % 401)")
    )
    warehouse = replace(
        warehouse, dim_customer=warehouse.dim_customer.where("customer_key != 1")
    )

    def assert_violation_count():
        assert (
            constraints.check_constraints(warehouse).agg(F.sum("violations")).first()[0]
            == ROWS / 3
        )

    assert_no_shuffle_skew(spark, assert_violation_count)


def test_exclusion_ledger_and_foreign_key_check_each_scan_once(spark):
    staging_df = generate_invoice_lines(spark)
    warehouse = derive_warehouse(staging_df)
    ledger_df = exclusion_ledger(classify_exclusions(dedup_lines(staging_df)))
    for job in (
        ledger_df.collect,
        lambda: constraints.find_invalid_foreign_keys(warehouse),
    ):
        with recorded_tasks(spark) as tasks:
            job()
        assert ROWS <= sum(task.read for task in tasks) < 1.2 * ROWS


def test_files_per_month_are_independent_of_task_count_with_unordered_invoices(
    spark, many_ranges, location
):
    warehouse = derive_warehouse(
        generate_invoice_lines(spark, invoice_no="string(abs(xxhash64(id div 20)))")
    )
    assert len(warehouse.fact_sales.inputFiles()) == 16
    assert (
        len(storage.write_warehouse(warehouse, location).fact_sales.inputFiles()) == 3
    )
