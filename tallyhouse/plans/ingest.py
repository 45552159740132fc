"""Ingestion jobs that load source files into staging and export staging rows to CSV."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.staging import staging_profile
from tallyhouse.schemas import STAGING_SCHEMA
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_extracts import (
    parse_records,
    validate_csv_files,
    write_staging_csv,
)
from tallyhouse.sources.extracts import union_extracts
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.store import (
    TableStore,
    Version,
    empty_dataframe,
    distinct_partitions,
)
from tallyhouse.sources.workbooks import rejected_workbooks, workbook_records

STAGING_CSV = "staging_csv"
REJECTED_FILES = "refused_files"
QUARANTINED_ROWS = "set_aside_rows"

logger = logging.getLogger(__name__)


class Extract(NamedTuple):
    """Rows with the nine staging columns (typed or string), plus the `file_name` and `reason` of any rejected files."""

    rows: DataFrame
    refused: DataFrame | None = None


def workbook_extract(files: DataFrame) -> Extract:
    """Parse workbooks and return the rows of valid files, with their file names, along with the rejected files."""
    records = materialise(workbook_records(files), "workbook-records")
    rejected_files = rejected_workbooks(records)
    return Extract(
        _exclude_rejected_files(records.where("kind = 'row'"), rejected_files).select(
            "file_name", *STAGING_SCHEMA.names
        ),
        rejected_files,
    )


def csv_extract(records: DataFrame) -> Extract:
    """Parse the output of `read_csv_records` and return the rows of valid files along with the rejected files."""
    parsed = materialise(parse_records(records).where("record_no > 0"), "csv-records")
    rejected_files = validate_csv_files(parsed).where("NOT accepted")
    return Extract(_exclude_rejected_files(parsed, rejected_files), rejected_files)


def flatten_workbooks(files: DataFrame, location: str) -> DataFrame:
    """Write all valid workbooks to a single CSV dataset, and record the rejected files with their reasons.

    Returns the rows with their source file names. No data cleaning is applied.
    """
    if files.select("file_name").isEmpty():
        raise FileNotFoundError("No workbook was delivered")
    rows, rejected_files = workbook_extract(files)
    with TableStore(files.sparkSession, location).change() as draft:
        run_concurrently(
            draft.spark,
            lambda: draft.write(REJECTED_FILES, rejected_files),
            lambda: write_staging_csv(draft, STAGING_CSV, rows),
        )
    _log_report(logging.WARNING, draft, REJECTED_FILES)
    return rows


def load_staging_csv(records: DataFrame, location: str) -> DataFrame:
    """Overwrite the staging table with the valid CSV files from `read_csv_records`, and return it.

    Rejected files and a per-sheet profile are written in the same commit. Each task writes rows to its own partition
    as they are parsed; only partitions that contain rows from a rejected file are rewritten.
    """
    partition_col = col("task")
    rows = (
        parse_records(records)
        .where("record_no > 0")
        .withColumn("task", spark_partition_id().cast("string"))
    )
    with TableStore(records.sparkSession, location).change() as draft:
        draft.withdraw("staging")
        draft.replace_parts("staging", rows, partition_col, gather=False)
        rejected_files = draft.write(
            REJECTED_FILES,
            validate_csv_files(draft.read("staging")).where("NOT accepted"),
        )
        if not rejected_files.isEmpty():
            affected_partitions = distinct_partitions(
                draft.read("staging").join(rejected_files, "file_name", "left_semi"),
                partition_col,
            )
            valid_rows = _exclude_rejected_files(
                draft.read("staging", affected_partitions), rejected_files
            )
            draft.withdraw("staging", affected_partitions)
            draft.replace_parts("staging", valid_rows, partition_col, gather=False)
        draft.tables["staging"]["schema"] = STAGING_SCHEMA.jsonValue()
        draft.write("staging_profile", staging_profile(draft.read("staging")))
    _log_report(logging.WARNING, draft, REJECTED_FILES)
    _log_report(logging.INFO, draft, "staging_profile")
    return draft.read("staging")


def load_extracts(extracts: Mapping[str, Extract], location: str) -> DataFrame:
    """Overwrite the staging table with the union of one or more extracts, tagging each row with its `extract_name`.

    Duplicates are kept. Rows with unparseable values are quarantined with their `bad_fields` and any `row_id`, and
    written in the same commit as the rejected files. Raises `MissingColumnsError` if an extract is missing a column.
    """
    rows_by_extract = {name: extract.rows for name, extract in extracts.items()}
    rows = union_extracts(
        rows_by_extract,
        {name: name for name in STAGING_SCHEMA.names},
        "extract_name",
        keep=["row_id"],
    )
    spark = rows.sparkSession
    rejection_schema = StructType.fromDDL(
        "extract_name string, file_name string, reason string"
    )
    rejections = [
        extract.refused.withColumn("extract_name", lit(name)).select(
            rejection_schema.names
        )
        for name, extract in extracts.items()
        if extract.refused is not None
    ]
    with TableStore(spark, location).change() as draft:
        run_concurrently(
            spark,
            lambda: draft.write(
                "staging",
                rows.where("bad_fields IS NULL").select(
                    "extract_name", *STAGING_SCHEMA.names
                ),
            ),
            lambda: draft.write(QUARANTINED_ROWS, rows.where("bad_fields IS NOT NULL")),
            lambda: draft.write(
                REJECTED_FILES,
                union_by_name([empty_dataframe(spark, rejection_schema), *rejections]),
            ),
        )
    for table in (REJECTED_FILES, QUARANTINED_ROWS):
        _log_report(logging.WARNING, draft, table)
    return draft.read("staging")


def export_staging_csv(staging: DataFrame, location: str) -> DataFrame:
    """Overwrite the CSV dataset at `location` with staging rows, and return the rows read back from it."""
    with TableStore(staging.sparkSession, location).change() as draft:
        return write_staging_csv(draft, STAGING_CSV, staging)


def _exclude_rejected_files(df: DataFrame, rejected_files: DataFrame) -> DataFrame:
    return df.join(rejected_files, "file_name", "left_anti")


def _log_report(level: int, version: Version, table: str) -> None:
    """Log every row of a report table, fetching one partition at a time, followed by the row count."""
    if not logger.isEnabledFor(level):
        return
    row_count = 0
    for row_count, row in enumerate(version.read(table).toLocalIterator(), start=1):
        logger.log(level, "%s %d: %s", table, row_count, row.asDict())
    if row_count:
        logger.log(level, "%s: %d in all, stored at %s", table, row_count, version.root)
