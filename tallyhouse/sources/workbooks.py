"""Parse workbooks into staging rows. Each file is accepted or rejected as a whole, independently of the others.

Zip files are not splittable, so a large workbook is sent to several tasks, each of which
parses only its own split of the rows.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    floor,
    get,
    isnotnull,
    least,
    lit,
    octet_length,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.parsing import parse_excel_timestamp, parse_excel_integer
from tallyhouse.functions.text import first_match
from tallyhouse.operators.combine import repartition_across_cores, union_by_name
from tallyhouse.schemas import PRICE
from tallyhouse.sources import xlsx
from tallyhouse.sources.extracts import SHEET_HEADERS

SPLIT_BYTES = 256 << 10
MAX_SPLITS = 16

cloudpickle.register_pickle_by_value(xlsx)


def workbook_records(files_df: DataFrame, share_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Run `xlsx.unpack_workbooks` and cast the cells to staging types, flagging failed casts with `is_bad`."""
    unpack = partial(xlsx.unpack_workbooks, headers=list(SHEET_HEADERS))
    num_splits = least(
        floor(zeroifnull(octet_length("file_bytes")) / share_bytes) + 1, lit(MAX_SPLITS)
    )
    splits_df = files_df.withColumn("shares", num_splits).withColumn(
        "share", expr("explode(sequence(0, shares - 1))")
    )
    records_df = _repartition_splits(splits_df).mapInArrow(
        unpack, from_arrow_schema(xlsx.RECORD_SCHEMA)
    )
    column_names = list(SHEET_HEADERS.values())
    cells = {name: get("cells", index) for index, name in enumerate(column_names)}
    numeric_cells = {
        name: when(get("is_number", index), cells[name])
        for index, name in enumerate(column_names)
    }
    typed = {
        "quantity": parse_excel_integer(numeric_cells["quantity"]).try_cast("int"),
        "invoice_ts": parse_excel_timestamp(
            numeric_cells["invoice_ts"], col("counts_from_1904")
        ),
        "unit_price": numeric_cells["unit_price"].try_cast(PRICE),
        "customer_id": parse_excel_integer(numeric_cells["customer_id"]).try_cast(
            "bigint"
        ),
    }

    def build_column(name: str) -> Column:
        return (
            typed[name]
            if name in typed
            else coalesce(
                parse_excel_integer(numeric_cells[name]).cast("string"), cells[name]
            )
        )

    cast_failures = array(
        *[cells[name].isNotNull() & typed[name].isNull() for name in typed]
    )
    return records_df.select(
        "file_name",
        "kind",
        "damage",
        "missing_headers",
        *[build_column(name).alias(name) for name in column_names],
        "source_sheet",
        array_contains(cast_failures, True).alias("is_bad"),
    )


def _repartition_splits(splits_df: DataFrame) -> DataFrame:
    """Repartition multi-split workbooks. Shuffle small ones only if the scan has too few partitions for the cores."""
    if (
        splits_df.rdd.getNumPartitions()
        <= 2 * splits_df.sparkSession.sparkContext.defaultParallelism
    ):
        return repartition_across_cores(splits_df)
    return union_by_name(
        [
            splits_df.where("shares = 1"),
            repartition_across_cores(splits_df.where("shares > 1")),
        ]
    )


def validate_workbooks(records_df: DataFrame) -> DataFrame:
    """Return each workbook's status and, where applicable, its sheet count, missing headers and row count."""
    return _workbook_statuses(records_df).drop("reason")


def rejected_workbooks(records_df: DataFrame) -> DataFrame:
    """Return the `validate_workbooks` rows that failed validation, each with a human-readable `reason`."""
    return _workbook_statuses(records_df).where("status != 'ok'")


def _workbook_statuses(records_df: DataFrame) -> DataFrame:
    file_stats_df = records_df.groupBy("file_name").agg(
        expr("array_min(collect_set(damage)) AS damage"),
        expr("int(count_if(kind = 'sheet')) AS sheets"),
        expr("count_if(kind = 'row') AS rows"),
        expr(
            "sort_array(array_distinct(flatten(collect_set(missing_headers)))) AS missing"
        ),
        expr("bool_or(is_bad) AS has_bad_value"),
    )
    rejection_rules = [
        (isnotnull("damage"), "unreadable"),
        (size("missing") > 0, "missing_headers"),
        (col("has_bad_value"), "bad_value"),
    ]
    return file_stats_df.withColumn(
        "status", first_match(rejection_rules, "ok")
    ).selectExpr(
        "file_name",
        "status",
        "if(status != 'unreadable', sheets, NULL) AS sheet_count",
        "if(status = 'missing_headers', array_join(missing, ','), NULL) AS missing_headers",
        "if(status = 'ok', rows, NULL) AS data_rows",
        "concat_ws(': ', status, damage, missing_headers) AS reason",
    )
