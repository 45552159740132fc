"""Tests for task size and shuffle volume when building, writing and updating a warehouse from synthetic data."""

from dataclasses import replace

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name

from tallyhouse import derive_warehouse
from tallyhouse.operators import ordering
from tallyhouse.operators.lines import classify_exclusions, dedup_lines
from tallyhouse.plans import storage, update
from tallyhouse.plans.star_tables import build_classified_lines
from tallyhouse.queries import star
from tallyhouse.rules import DEFAULT_RULES
from tallyhouse.sources import parquet
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.tables import read_table
from tests.support import assert_same_rows, recorded_tasks, collect_rows
from tests.test_data_movement import count_shuffled_rows
from tests.test_scale import IS_HOT, ROWS, generate_invoice_lines


def test_build_deduplicates_in_non_overlapping_invoice_ranges(spark, tiny_ranges):
    lines_df = build_classified_lines(
        generate_invoice_lines(spark), DEFAULT_RULES
    ).withColumn("file", input_file_name())
    invoice_ranges = sorted(
        row[1:]
        for row in lines_df.groupBy("file")
        .agg(F.min("invoice_no"), F.max("invoice_no"))
        .collect()
    )
    assert len(invoice_ranges) == 4
    assert all(
        previous[1] < current[0]
        for previous, current in zip(invoice_ranges, invoice_ranges[1:])
    )


def test_range_partitioned_dedup_matches_plain_aggregation_on_edge_cases(
    spark, tiny_ranges, monkeypatch, awkward_dir
):
    monkeypatch.setattr(ordering, "MARKS_PER_RANGE", 1)
    staging_df = read_table(spark, awkward_dir, "invoice_lines")
    lines_df = build_classified_lines(staging_df, DEFAULT_RULES)
    assert len(lines_df.inputFiles()) == 4
    assert_same_rows(
        collect_rows(lines_df),
        collect_rows(classify_exclusions(dedup_lines(staging_df))),
    )


def test_heavily_duplicated_line_is_aggregated_before_shuffle(spark, tiny_ranges):
    staging_df = generate_invoice_lines(
        spark,
        invoice_no=f"if({IS_HOT}, NULL, string(id))",
        stock_code="'10000'",
        quantity="1",
        invoice_ts="TIMESTAMP_NTZ '2024-01-01'",
        customer_id="1L",
    )
    with recorded_tasks(spark) as tasks:
        lines_df = build_classified_lines(staging_df, DEFAULT_RULES)
    assert sum(task.sent for task in tasks) < 0.7 * ROWS
    assert lines_df.agg(count("*"), F.max("copies")).first() == (
        ROWS * 2 / 3 + 1,
        ROWS / 3,
    )


def test_invoice_sorted_warehouse_is_written_without_shuffling_lines(
    spark, tiny_ranges, location
):
    warehouse = derive_warehouse(generate_invoice_lines(spark))
    assert (
        count_shuffled_rows(spark, lambda: storage.write_warehouse(warehouse, location))
        < ROWS / 100
    )
    assert_same_rows(
        collect_rows(storage.open_warehouse(spark, location).fact_sales),
        collect_rows(warehouse.fact_sales),
    )


def test_product_dimension_above_broadcast_threshold_adds_no_line_shuffle(
    spark, tiny_ranges
):
    staging_df = generate_invoice_lines(spark)
    warehouses = []
    assert (
        count_shuffled_rows(
            spark, lambda: warehouses.append(derive_warehouse(staging_df))
        )
        < 3 * ROWS
    )
    assert_same_rows(
        collect_rows(warehouses[0].fact_sales),
        collect_rows(derive_warehouse(staging_df).fact_sales),
    )


def test_dedup_task_input_stays_near_target_range_size(
    spark, tiny_ranges, monkeypatch, tmp_path
):
    monkeypatch.setattr(ordering, "TARGET_RANGE_ROWS", ROWS // 16)
    generate_invoice_lines(spark).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    with recorded_tasks(spark) as tasks:
        assert star.dedup_lines(spark, str(tmp_path)).toArrow().num_rows == ROWS
    assert max(task.received for task in tasks) < ROWS / 10
