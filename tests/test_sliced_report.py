"""Tests that refreshing all slicer selections in one batch matches individual refreshes and hand-computed values."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.measures import reports
from tallyhouse.plans import publish
from tallyhouse.queries import operations
from tallyhouse.queries.workspace import warehouse_for
from tallyhouse.sources.tables import INPUT_SCHEMAS
from tests.support import (
    assert_same_rows,
    collect_rows,
    valid_lines,
    make_warehouse,
    write_rows,
)


def make_slicer_selections(*selections):
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS["slicer_selections"]))
    return pa.Table.from_pylist(
        [selection | {"selection_id": i} for i, selection in enumerate(selections)],
        schema,
    )


def test_batch_refresh_matches_individual_refresh_for_each_selection(
    spark, small_dir, tmp_path
):
    filters = {
        "year": [2024],
        "region": ["United Kingdom"],
        "product_category": ["Home Decor", "Kitchen & Dining"],
        "rfm_segment": ["Champions", "Loyal"],
    }
    selection = dict(
        zip(["sale_years", "regions", "categories", "segments"], filters.values())
    )
    warehouse = warehouse_for(spark, small_dir)
    selections_df = spark.createDataFrame(make_slicer_selections({}, selection))
    batch_report = publish.refresh_sliced_report(
        warehouse, selections_df, str(tmp_path / "all")
    )
    for selection_id, selection_filters in enumerate([None, filters]):
        single_report = publish.refresh_report_datasets(
            warehouse, str(tmp_path / "one"), selection_filters
        )
        assert batch_report.tables.keys() == single_report.tables.keys()
        for name in single_report.tables:
            sliced_df = (
                batch_report.read(name)
                .where(f"selection_id = {selection_id}")
                .drop("selection_id")
            )
            assert sliced_df.dtypes == single_report.read(name).dtypes
            assert_same_rows(
                collect_rows(sliced_df), collect_rows(single_report.read(name))
            )
        assert not single_report.read("top_products").isEmpty()


def test_summary_matches_hand_computed_values(spark, tmp_path):
    """December has 10 in domestic mug sales, January has 20 in bag sales to France and 2 in domestic returns,
    and February is incomplete.
    """
    write_rows(tmp_path / "invoice_lines.parquet", valid_lines())
    selections = make_slicer_selections(
        {"regions": []},
        {"sale_years": [2024], "regions": ["United Kingdom"]},
        {"segments": [None]},
    )
    pq.write_table(selections, tmp_path / "slicer_selections.parquet")
    summary = collect_rows(operations.refresh_sliced_report(spark, str(tmp_path)))
    assert len(summary) == 3 * 15

    def get_metrics(selection_id, dataset):
        (row,) = (
            row
            for row in summary
            if (row["selection_id"], row["dataset"]) == (selection_id, dataset)
        )
        return {
            name: float(value)
            for name, value in list(row.items())[2:]
            if value is not None
        }

    expected_cards = {
        "row_count": 1,
        "net_revenue": 28,
        "total_orders": 2,
        "active_customers": 1,
        "return_rate": 2 / 30,
    }
    assert get_metrics(0, "overview_cards") == pytest.approx(expected_cards)
    assert get_metrics(0, "new_vs_returning") == {
        "row_count": 2,
        "new_customers": 1,
        "returning_customers": 1,
    }
    assert get_metrics(1, "overview_cards") == {
        "row_count": 1,
        "net_revenue": -2,
        "active_customers": 1,
    }
    assert get_metrics(1, "monthly_revenue_trend") == {
        "row_count": 1,
        "net_revenue": -2,
        "revenue_3m_moving_avg": 4,
    }
    expected_matrix = {
        "row_count": 3,
        "net_revenue": -6,
        "units_sold": -6,
        "share_of_total": -6 / 18,
    }
    assert get_metrics(1, "product_matrix") == pytest.approx(expected_matrix)
    assert get_metrics(1, "recency_vs_value") == {
        "row_count": 2,
        "customer_lifetime_value": 18,
    }
    assert (
        get_metrics(2, "product_matrix")
        == get_metrics(2, "customer_cards")
        == {"row_count": 1}
    )
    assert (
        get_metrics(2, "recency_vs_value")
        == get_metrics(2, "top_products")
        == {"row_count": 0}
    )
    assert get_metrics(2, "cohort_matrix") == get_metrics(0, "cohort_matrix")


def test_visual_preserves_caller_filter_on_complete_months(spark):
    warehouse = make_warehouse(spark, valid_lines())
    assert (
        reports.overview_cards(warehouse, {"is_complete_month": False})
        .first()
        .net_revenue
        is None
    )
    assert (
        reports.overview_cards(warehouse, {"is_complete_month": [True, False]})
        .first()
        .net_revenue
        == 28
    )
