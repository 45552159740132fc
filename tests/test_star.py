"""Tests for data cleaning and analysis views against hand-computed results."""

from datetime import date

import pytest

from tallyhouse import Rules, derive_warehouse, evaluate_measures
from tallyhouse.operators import sales
from tallyhouse.operators.calendar import dim_date
from tallyhouse.operators.cohorts import cohort_matrix, cohort_retention
from tallyhouse.operators.customers import RFM_INPUTS, customer_rfm
from tallyhouse.operators.dimensions import count_descriptions, dim_product
from tallyhouse.operators.lines import dedup_lines
from tallyhouse.queries.workspace import warehouse_for
from tallyhouse.warehouse import STAR_TABLES
from tests.awkward_data import DAYS, generate_edge_case_lines
from tests.support import (
    assert_same_rows,
    make_line,
    collect_rows,
    make_staging_df,
    values_by,
    make_warehouse,
    write_rows,
)

GUEST_LINE = make_line(
    "500005",
    "10003",
    3,
    "2011-12-09 12:50",
    "10",
    None,
    description=None,
    country="European Community",
)
LINES = [
    make_line("500001", "10001", 10, "2009-12-01 09:00", "2.50", 1),
    make_line(
        "500001", " 10002a ", 4, "2009-12-01 09:00", "5", 1, description="PARTY BUNTING"
    ),
    make_line("500001", "POST", 1, "2009-12-01 09:00", "18", 1, description="POSTAGE"),
    make_line("500002", "10001", 8, "2010-12-05 10:00", "2.50", 2, country="EIRE"),
    make_line(
        "500002",
        "10001",
        8,
        "2010-12-05 10:00",
        "2.50",
        2,
        country="EIRE",
        source_sheet="S2",
    ),
    make_line(
        "500003",
        "10001",
        12,
        "2010-12-20 11:00",
        "2.50",
        1,
        description="MUG RED LARGE",
        country="France",
    ),
    make_line("C500004", "10001", -2, "2010-12-21 12:00", "2.50", 1),
    GUEST_LINE,
    GUEST_LINE,
    make_line("500006", "10001", 5, "2011-12-09 13:00", "0", 2, country="EIRE"),
    make_line("500007", "10001", 0, "2011-12-09 13:05", "2.50", 2, country="EIRE"),
    make_line(
        None,
        "POST",
        1,
        "2011-12-09 13:10",
        "4",
        2,
        description="POSTAGE",
        country="EIRE",
    ),
]


@pytest.fixture(scope="module")
def warehouse(spark):
    return make_warehouse(spark, LINES)


def test_dimensions(warehouse):
    assert warehouse.dim_date.count() == 1095
    assert {
        row.year_month
        for row in warehouse.dim_date.where("NOT is_complete_month").collect()
    } == {"2011-12"}
    assert values_by(
        warehouse.dim_product, "stock_code", "description", "product_category"
    ) == {
        "10001": ("RED MUG", "Kitchen & Dining"),
        "10002A": ("PARTY BUNTING", "Kitchen & Dining"),
        "10003": ("Unknown", "Uncategorised"),
        "POST": ("POSTAGE", "Service / Adjustment"),
    }
    assert values_by(
        warehouse.dim_country, "country_key", "country_clean", "iso2", "region"
    ) == {
        1: ("Ireland", "IE", "Europe"),
        2: ("Unspecified", None, "Unspecified"),
        3: ("France", "FR", "Europe"),
        4: ("United Kingdom", "GB", "United Kingdom"),
    }
    assert values_by(warehouse.dim_customer, "customer_key", "country_key") == {
        -1: None,
        1: 4,
        2: 1,
    }


def test_every_row_is_in_fact_table_or_exclusion_ledger(warehouse):
    assert warehouse.fact_sales.count() == 6
    assert values_by(
        warehouse.fact_sales_exclusions,
        "exclusion_reason",
        "rows_excluded",
        "revenue_excluded",
    ) == {
        "duplicate_row": (2, 0),
        "missing_key_field": (1, 4),
        "service_line": (1, 18),
        "non_positive_price": (1, 0),
        "zero_quantity": (1, 0),
    }


def test_kpi_summary(warehouse):
    assert tuple(sales.kpi_summary(warehouse).first()) == (
        120,
        4,
        1,
        2,
        3,
        35,
        30,
        4,
        date(2009, 12, 1),
        date(2011, 12, 9),
    )


def test_monthly_view_lags_by_row_while_measures_lag_by_calendar(warehouse):
    months = values_by(
        sales.monthly_sales(warehouse),
        "year_month",
        "net_revenue",
        "prev_month_revenue",
        "yoy_growth_pct",
    )
    assert months == {
        "2009-12": (45, None, None),
        "2010-12": (45, 45, None),
        "2011-12": (30, 45, None),
    }
    growth_df = evaluate_measures(
        warehouse,
        ["revenue_yoy_pct", "revenue_yoy_like_for_like"],
        filters={"year_month": "2011-12"},
    )
    assert tuple(growth_df.first()) == pytest.approx((-1 / 3, 0.5))


def test_daily_view_starts_at_first_sale_while_measures_start_in_january(warehouse):
    first_day = date(2009, 12, 1)
    assert (
        values_by(sales.daily_sales(warehouse), "full_date", "revenue_7d_moving_avg")[
            first_day
        ]
        == 45
    )
    assert (
        evaluate_measures(
            warehouse, ["revenue_7d_moving_avg"], filters={"full_date": first_day}
        ).first()[0]
        == 45 / 7
    )


def test_rfm_scores_and_cohorts(warehouse):
    scores = values_by(
        customer_rfm(warehouse), "customer_key", *RFM_INPUTS, "rfm_cell", "rfm_segment"
    )
    assert scores == {
        1: (353, 3, 70, "222", "Hibernating"),
        2: (369, 1, 20, "111", "Lost"),
    }
    assert cohort_retention(warehouse).count() == 3
    assert values_by(cohort_matrix(warehouse), "cohort_month", "retention_pct") == {
        "2009-12": [100, *[None] * 11, 100],
        "2010-12": [100, *[None] * 12],
    }


def test_excluded_row_on_last_day_marks_month_complete(spark):
    calendar_df = dim_date(
        make_staging_df(
            spark, [make_line(at="2024-02-01"), make_line(code="POST", at="2024-02-29")]
        )
    )
    assert calendar_df.where("is_complete_month").count() == 31 + 29


def test_description_tiebreak_prefers_longest_then_first_in_sort_order(spark):
    descriptions = {
        "10001": ["B", "AA"],
        "10002": ["b", "B", "c"],
        "10003": ["😀", "zz"],
        "10004": [" ", None, None, " X "],
    }
    rows = [
        make_line(code=code, description=text)
        for code, texts in descriptions.items()
        for text in texts
    ]
    products_df = dim_product(count_descriptions(make_staging_df(spark, rows)))
    assert values_by(products_df, "product_key", "description") == {
        1: "AA",
        2: "B",
        3: "zz",
        4: "X",
    }


def test_custom_rules_are_applied(spark):
    rules = Rules(
        product_code_pattern="^SKU-",
        credit_note_prefix="R",
        domestic_country="France",
        category_keywords={"Red": ["red "]},
    )
    warehouse = make_warehouse(
        spark,
        [
            make_line("r1", "sku-1", country="France"),
            make_line("C1", "SKU-1"),
            make_line(),
        ],
        rules=rules,
    )
    revenue_df = evaluate_measures(
        warehouse, ["net_revenue"], ["is_domestic", "is_return", "product_category"]
    )
    assert values_by(revenue_df, *revenue_df.columns) == {
        True: (True, "Red", 1),
        False: (False, "Red", 1),
    }


def test_line_revenue_overflow_fails_build(spark):
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        make_warehouse(spark, [make_line(quantity=2_000_000_000, price="99999999")])


def test_output_is_independent_of_input_order_and_partitioning(spark, tiny_ranges):
    rows = generate_edge_case_lines(5, 300, DAYS)
    baseline = make_warehouse(spark, rows)
    reordered = derive_warehouse(make_staging_df(spark, reversed(rows)).repartition(7))
    for table in STAR_TABLES:
        assert_same_rows(
            collect_rows(getattr(baseline, table)),
            collect_rows(getattr(reordered, table)),
        )


def test_deduplication_is_idempotent(spark):
    deduped_df = dedup_lines(
        make_staging_df(spark, generate_edge_case_lines(6, 300, DAYS))
    ).drop("copies")
    assert_same_rows(
        collect_rows(dedup_lines(deduped_df.union(deduped_df)).drop("copies")),
        collect_rows(deduped_df),
    )


def test_warehouse_is_cached_until_input_changes(spark, tmp_path):
    write_rows(tmp_path / "invoice_lines.parquet", LINES[:1])
    cached_warehouse = warehouse_for(spark, str(tmp_path))
    assert warehouse_for(spark, str(tmp_path)) is cached_warehouse
    write_rows(tmp_path / "invoice_lines.parquet", LINES[:2])
    assert warehouse_for(spark, str(tmp_path)).fact_sales.count() == 2
