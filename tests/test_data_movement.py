"""Tests for shuffle and sort volumes, measured on synthetic data."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse import derive_warehouse, evaluate_measures
from tallyhouse.operators import baskets, ordering
from tallyhouse.operators.star import sales_totals
from tallyhouse.plans.publish import sales_star
from tests.support import (
    assert_same_rows,
    physical_plan,
    recorded_tasks,
    collect_rows,
    settings,
)
from tests.test_scale import IS_HOT, ROWS, generate_invoice_lines

# Allows broadcasting one or two countries, but not the product or customer dimensions.
LOW_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "2k"}
HASHED_KEY_EXPR = "string(abs(xxhash64(id div 20)))"


@pytest.fixture(scope="module")
def warehouse(spark):
    return derive_warehouse(
        generate_invoice_lines(spark, description="'MUG ' || id % 997")
    )


def count_shuffled_rows(spark, job, conf=LOW_BROADCAST_SETTINGS):
    with settings(spark, conf), recorded_tasks(spark) as tasks:
        job()
    return sum(task.sent for task in tasks)


def test_first_order_flag_adds_no_line_shuffle(spark, tiny_ranges):
    staging_df = generate_invoice_lines(spark)
    assert count_shuffled_rows(spark, lambda: derive_warehouse(staging_df)) < 4 * ROWS


@pytest.mark.parametrize("day", ["1969-12-31", "2024-01-01"])
def test_first_order_is_flagged_across_partitions_with_microsecond_precision(
    spark, tiny_ranges, monkeypatch, day
):
    monkeypatch.setattr(ordering, "TARGET_RANGE_ROWS", 250)
    staging_df = generate_invoice_lines(
        spark,
        2_000,
        customer_id=f"if({IS_HOT}, 1, nullif(id div 150, 7))",
        invoice_ts=f"TIMESTAMP_NTZ '{day}' + (id % 2) * INTERVAL 1 MICROSECOND + (id % 5) * INTERVAL 1 DAY",
    )
    fact_df = derive_warehouse(staging_df).fact_sales
    with_first_ts_df = fact_df.withColumn(
        "first_ts", F.min("invoice_ts").over(Window.partitionBy("customer_key"))
    )
    assert (
        with_first_ts_df.where(
            "is_first_order = (customer_key != -1 AND invoice_ts = first_ts)"
        ).count()
        == 2_000
    )
    assert fact_df.count() == 2_000


def test_range_partitions_are_small_enough_to_sort_in_memory(spark):
    df = spark.range(16_000_000)
    range_sizes_df = (
        ordering.RangePartitioning.sample(df, 16_000_000)
        .place(df.where("id % 1000 = 0"))
        .groupBy(ordering.RANGE)
        .count()
    )
    assert range_sizes_df.agg(F.max("count")).first()[0] * 1000 < 1_500_000


def test_rollup_does_not_expand_levels_per_distinct_count(warehouse):
    totals_df = sales_totals(
        warehouse,
        ["region", "country"],
        ["total_orders", "active_customers"],
        rollup=True,
    )
    expand_nodes = [
        node for node in physical_plan(totals_df).splitlines() if "Expand" in node
    ]
    assert not any(
        "invoice_no" in node and "customer_key" in node for node in expand_nodes
    )
    actual = totals_df.select("depth", "total_orders", "active_customers").collect()
    assert sorted(actual) == [(depth, ROWS / 20, 401) for depth in range(3)]


def test_rollup_shuffles_one_row_per_line_only_at_product_level(spark, warehouse):
    totals_df = sales_totals(
        warehouse, ["product_category", "description"], ["total_orders"], rollup=True
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    assert (
        count_shuffled_rows(
            spark, totals_df.collect, LOW_BROADCAST_SETTINGS | shuffle_conf
        )
        < 3 * ROWS
    )
    actual = totals_df.groupBy("depth").agg(F.sum("total_orders")).collect()
    assert sorted(actual) == [(0, ROWS / 20), (1, ROWS / 20), (2, ROWS)]


def test_export_avoids_skew_on_guest_customer_key(spark):
    denormalised_df = sales_star(
        derive_warehouse(
            generate_invoice_lines(spark, customer_id=f"if({IS_HOT}, NULL, id % 401)")
        )
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, LOW_BROADCAST_SETTINGS | shuffle_conf), recorded_tasks(
        spark
    ) as tasks:
        labels = denormalised_df.toArrow()["customer_label"].to_pylist()
    assert (len(labels), labels.count("Guest / Unknown")) == (ROWS, ROWS / 3)
    assert max(task.received for task in tasks) < ROWS / 3


@pytest.mark.parametrize(
    "pairs_per_task",
    [2_000_000, 10_000],
    ids=["no popular product", "one popular product"],
)
def test_infrequent_pairs_are_not_shuffled_individually(
    spark, monkeypatch, pairs_per_task
):
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", pairs_per_task, raising=False)
    warehouse = derive_warehouse(
        generate_invoice_lines(
            spark,
            stock_code="string(if(id % 20 = 0, 10500, 10000 + pmod(hash(id), 997)))",
        )
    )
    actual = []
    assert (
        count_shuffled_rows(
            spark, lambda: actual.extend(baskets.basket_pairs(warehouse).collect()), {}
        )
        < 4 * ROWS
    )
    items_df = warehouse.fact_sales.select("invoice_no", "stock_code").distinct()
    pairs_df = (
        items_df.toDF("invoice_no", "a")
        .join(items_df.toDF("invoice_no", "b"), "invoice_no")
        .where("a < b")
    )
    assert sorted(pair[:3] for pair in actual) == sorted(
        pairs_df.groupBy("a", "b").count().where("count >= 5").collect()
    )


def test_measures_by_product_and_customer_share_one_customer_join(warehouse):
    group_cols = ["year_month", "product_category", "rfm_segment", "home_region"]
    base_measures = ["net_revenue", "total_orders", "active_customers"]
    comparison_measures = ["net_revenue_pm", "share_of_total_revenue"]
    combined_df = evaluate_measures(
        warehouse, base_measures + comparison_measures, group_cols
    )
    assert "Join [customer_key" not in physical_plan(combined_df)
    for measures in (base_measures, comparison_measures):
        actual_df = combined_df.select(*group_cols, *measures).dropna(
            "all", subset=measures
        )
        assert_same_rows(
            collect_rows(actual_df),
            collect_rows(evaluate_measures(warehouse, measures, group_cols)),
        )
