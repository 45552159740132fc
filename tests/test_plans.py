"""Tests for physical plan properties that matter at scale but aren't visible in small results."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse import derive_warehouse, evaluate_measures
from tallyhouse.operators.combine import allow_skew_split
from tallyhouse.operators.lines import dedup_lines
from tallyhouse.plans.publish import sales_star
from tallyhouse.queries import analysis, measures, quality, reports
from tallyhouse.queries.workspace import warehouse_for
from tests.support import executed_plan, physical_plan, discover_queries, settings

READ_ONLY_QUERIES = discover_queries(analysis, measures, reports, quality)

# Under these settings a few thousand rows behave like a table whose dimensions are too large to broadcast.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def hot_staging(spark):
    """Return a skewed staging DataFrame in which one customer has a third of the rows."""
    return spark.range(30_000).selectExpr(
        "string(id div 2) AS invoice_no",
        "string(10000 + id % 997) AS stock_code",
        "'RED MUG' AS description",
        "int(1 + id % 50) AS quantity",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 10 MINUTES AS invoice_ts",
        "1.5::decimal(12,4) AS unit_price",
        "if(id % 3 = 0, 1, id % 4001) AS customer_id",
        "'France' AS country",
        "'S1' AS source_sheet",
    )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, name):
    plan = physical_plan(READ_ONLY_QUERIES[name](spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_unused_columns_and_dimensions_are_pruned(spark, small_dir):
    plan = physical_plan(
        evaluate_measures(warehouse_for(spark, small_dir), ["net_revenue"], ["region"])
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "country_key:int,line_revenue:decimal(14,4)",
        "country_key:int,region:string",
    ]


def test_dedup_uses_partial_aggregation_before_single_shuffle(hot_staging):
    post_shuffle, pre_shuffle = physical_plan(dedup_lines(hot_staging)).split(
        "Exchange"
    )
    assert "partial_min" in pre_shuffle and "Window" not in post_shuffle


def test_top_products_uses_partial_window_group_limit(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        physical_plan(reports.top_products(spark, small_dir)),
    )


def test_skew_join_with_aggregate_requires_allow_skew_split(spark, hot_staging):
    totals_df = hot_staging.groupBy("customer_id").agg(F.sum("quantity"))
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" not in executed_plan(
            hot_staging.join(totals_df, "customer_id")
        )
        assert "skew=true" in executed_plan(
            hot_staging.join(allow_skew_split(totals_df), "customer_id")
        )


def test_fact_joins_split_skewed_customer_key(spark, hot_staging):
    warehouse = derive_warehouse(hot_staging)
    with settings(spark, LARGE_DATA_SETTINGS):
        by_segment_df = evaluate_measures(
            warehouse, ["total_orders", "active_customers"], ["rfm_segment"]
        )
        for result_df in (sales_star(warehouse), by_segment_df):
            assert "SortMergeJoin(skew=true) [customer_key" in executed_plan(result_df)
