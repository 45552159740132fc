"""Conform extracts with string columns to the staging schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, trim, when

from tallyhouse.functions.parsing import (
    NUMBER_PATTERN,
    TIMESTAMP_PATTERN,
    parse_excel_integer,
    cast_if_matches,
    parse_whole_number,
)
from tallyhouse.functions.text import null_if_empty
from tallyhouse.operators.combine import union_by_name
from tallyhouse.schemas import PRICE, STAGING_SCHEMA

# Maps source sheet headers to staging columns.
SHEET_HEADERS = {
    "Invoice": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "unit_price",
    "Customer ID": "customer_id",
    "Country": "country",
}


class MissingColumnsError(ValueError):
    """Raised when an extract is missing required columns."""


def _as_text(extract: DataFrame, name: str) -> Column:
    """Cast a column to string, formatting whole-number floats without '.0' or an exponent."""
    text = extract[name].cast("string")
    is_float = dict(extract.dtypes)[name] in ("float", "double")
    return (
        coalesce(parse_excel_integer(text).cast("string"), text) if is_float else text
    )


def conform_extract(
    extract: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast an extract's columns. `mapping` maps the nine source columns to staging columns.

    No rows are dropped. An unparseable value becomes null and its column is listed in the row's `bad_fields`.
    Columns that already have their staging type are not parsed again.
    """
    missing = [name for name in (*keep, *mapping) if name not in extract.columns]
    if missing:
        raise MissingColumnsError(f"The extract lacks the columns {', '.join(missing)}")

    string_columns = {
        target: _as_text(extract, source) for source, target in mapping.items()
    }
    typed_columns = {
        "quantity": parse_whole_number(trim(string_columns["quantity"]), "int"),
        "invoice_ts": cast_if_matches(
            trim(string_columns["invoice_ts"]), TIMESTAMP_PATTERN, "timestamp_ntz"
        ),
        "unit_price": cast_if_matches(
            trim(string_columns["unit_price"]), NUMBER_PATTERN, PRICE
        ),
        "customer_id": parse_whole_number(
            trim(string_columns["customer_id"]), "bigint"
        ),
    }
    already_typed = {
        target: extract[source]
        for source, target in mapping.items()
        if target in typed_columns
        and extract.schema[source].dataType == STAGING_SCHEMA[target].dataType
    }
    bad_fields = [
        when((trim(string_columns[name]) != "") & typed_columns[name].isNull(), name)
        for name in typed_columns
        if name not in already_typed
    ]
    typed_columns |= already_typed
    return extract.select(
        *keep,
        *[
            (
                typed_columns[name]
                if name in typed_columns
                else null_if_empty(string_columns[name])
            ).alias(name)
            for name in STAGING_SCHEMA.names
        ],
        null_if_empty(concat_ws(",", *bad_fields)).alias("bad_fields"),
    )


def union_extracts(
    extracts: Mapping[str, DataFrame],
    headers: Mapping[str, str] = SHEET_HEADERS,
    name_column: str = "source_sheet",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Conform and union extracts without deduplicating, tagging each row with its extract name in `name_column`.

    The columns in `keep` are passed through from the extracts that have them.
    """

    def conform(name: str, extract: DataFrame) -> DataFrame:
        tagged = extract.withColumn(name_column, lit(name))
        passthrough_columns = [
            column
            for column in (name_column, *keep)
            if column in tagged.columns and column not in STAGING_SCHEMA.names
        ]
        try:
            return conform_extract(
                tagged, {**headers, "source_sheet": "source_sheet"}, passthrough_columns
            )
        except MissingColumnsError as error:
            raise MissingColumnsError(f"{name}: {error}") from None

    return union_by_name(conform(name, extract) for name, extract in extracts.items())
