"""Tests for casting string-valued extracts to the staging schema."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from tallyhouse.plans.ingest import (
    REJECTED_FILES,
    QUARANTINED_ROWS,
    Extract,
    load_extracts,
)
from tallyhouse.queries import ingest
from tallyhouse.schemas import STAGING_SCHEMA
from tallyhouse.sources.extracts import (
    SHEET_HEADERS,
    MissingColumnsError,
    union_extracts,
)
from tallyhouse.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    make_line,
    collect_rows,
    make_staging_df,
    values_by,
)

VALID_ROW = dict(
    zip(
        SHEET_HEADERS,
        [
            "500001",
            "10001",
            "RED MUG",
            "1",
            "2024-01-15 10:00:00",
            "1",
            "1",
            "United Kingdom",
        ],
    )
)
INVALID = object()
CELL_CASES = {
    "Description": {"": None, " a ": " a "},
    "Quantity": {
        " +8 ": 8,
        "-6.00": -6,
        "": None,
        "  ": None,
        None: None,
        "2147483647": 2**31 - 1,
        "2147483648": INVALID,
        "2.5": INVALID,
        "2.": INVALID,
        ".0": INVALID,
        "1e2": INVALID,
        "\t1": INVALID,
        "1\n": INVALID,
        "１": INVALID,
    },
    "Customer ID": {
        "700123.0": 700123,
        "0" * 30 + "7": 7,
        "9" * 19: INVALID,
        "1.0.0": INVALID,
        "walk-in": INVALID,
    },
    "Price": {
        "1.23455": Decimal("1.2346"),
        "-0.00005": Decimal("-0.0001"),
        "0.00004" + "9" * 50: Decimal(0),
        "99999999.99995": INVALID,
        "4,75": INVALID,
        ".5": INVALID,
        "NaN": INVALID,
    },
    "InvoiceDate": {
        " 2024-02-29 23:59:59 ": datetime(2024, 2, 29, 23, 59, 59),
        "2023-02-29 10:00:00": INVALID,
        "2024-01-15 24:00:00": INVALID,
        "2024-01-15 10:00:60": INVALID,
        "2024-1-15 10:00:00": INVALID,
        "2024-01-15": INVALID,
    },
}


def make_extract_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_values_are_cast_or_reported_in_bad_fields(spark):
    rows, expected = [], []
    for header, cases in CELL_CASES.items():
        column = SHEET_HEADERS[header]
        for text, value in cases.items():
            rows.append(VALID_ROW | {header: text})
            expected.append(
                make_line()
                | (
                    {column: None, "bad_fields": column}
                    if value is INVALID
                    else {column: value, "bad_fields": None}
                )
            )
    assert_same_rows(
        collect_rows(union_extracts({"S1": make_extract_df(spark, rows)})), expected
    )


def test_union_tags_source_sheet_and_keeps_overlapping_rows(spark):
    sheets = {
        "S1": make_extract_df(
            spark, [VALID_ROW, VALID_ROW | {"Price": "x", "Quantity": "y"}]
        ),
        "S2": make_extract_df(
            spark,
            [
                VALID_ROW
                | {"Customer ID": 13085000.0, "Quantity": 1, "Extra": "ignored"}
            ],
        ),
    }
    assert_same_rows(
        collect_rows(union_extracts(sheets)),
        [
            make_line(bad_fields=None),
            make_line(quantity=None, price=None, bad_fields="quantity,unit_price"),
            make_line(customer=13085000, source_sheet="S2", bad_fields=None),
        ],
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="S1.*Price, Country"):
        union_extracts(
            {"S1": make_extract_df(spark, [VALID_ROW]).drop("Price", "Country")}
        )


def test_load_extracts_overwrites_staging_and_records_rejects(spark, location):
    subsecond_row = make_line(at="2024-01-15 10:00:00.25", source_sheet=None)
    raw_rows = [
        VALID_ROW | {"row_id": 1, "source_sheet": "S1"},
        VALID_ROW | {"row_id": 2, "source_sheet": "S1", "Price": "x"},
    ]
    rejected_files_df = make_extract_df(
        spark, [{"file_name": "a.csv", "reason": "field_count"}]
    )
    extracts = {
        "typed": Extract(
            make_staging_df(spark, [subsecond_row, subsecond_row]).select(
                STAGING_SCHEMA.names[::-1]
            ),
            rejected_files_df,
        ),
        "text": Extract(
            make_extract_df(spark, raw_rows).withColumnsRenamed(SHEET_HEADERS)
        ),
    }
    load_extracts(extracts, location)
    expected = [subsecond_row | {"extract_name": "typed"}] * 2 + [
        make_line(extract_name="text")
    ]
    assert_same_rows(collect_rows(load_extracts(extracts, location)), expected)
    snapshot = TableStore(spark, location).current()
    assert values_by(
        snapshot.read(QUARANTINED_ROWS), "row_id", "extract_name", "bad_fields"
    ) == {2: ("text", "unit_price")}
    assert snapshot.read(REJECTED_FILES).collect() == [
        ("typed", "a.csv", "field_count")
    ]
    with pytest.raises(MissingColumnsError, match="narrow.*quantity, source_sheet"):
        load_extracts(
            {
                "narrow": Extract(
                    make_staging_df(spark, []).drop("quantity", "source_sheet")
                )
            },
            location,
        )


def test_union_of_sample_extracts_matches_individual_loads(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    extract_dfs = {
        "workbooks": ingest.flatten_workbooks(spark, data_dir),
        "csv_files": ingest.load_staging_csv(spark, data_dir),
        "extract_rows": ingest.conform_extract(spark, data_dir).where(
            "bad_fields IS NULL"
        ),
    }
    expected = [
        row | {"extract_name": name}
        for name, df in extract_dfs.items()
        for row in collect_rows(df[STAGING_SCHEMA.names])
    ]
    assert_same_rows(collect_rows(ingest.union_extracts(spark, data_dir)), expected)
