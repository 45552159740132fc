"""Queries that validate source files and load them into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import staging
from tallyhouse.plans import ingest
from tallyhouse.sources import csv_extracts, extracts, workbooks
from tallyhouse.sources.csv_records import read_csv_records
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.tables import read_table, table_path

# Maps each `extract_rows` column to its staging column.
EXTRACT_COLUMNS = {
    "invoice": "invoice_no",
    "stockcode": "stock_code",
    "description": "description",
    "quantity": "quantity",
    "invoicedate": "invoice_ts",
    "price": "unit_price",
    "customer_id": "customer_id",
    "country": "country",
    "sheet_name": "source_sheet",
}


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source workbooks can be loaded and why the others are rejected."""
    return workbooks.validate_workbooks(
        workbooks.workbook_records(read_table(spark, data_dir, "workbooks"))
    )


def flatten_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every sheet of the valid workbooks to a single staging CSV dataset, and return the rows."""
    return ingest.flatten_workbooks(
        read_table(spark, data_dir, "workbooks"), scratch_path(spark, "flattened")
    )


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which CSV extracts the staging load would reject and where their invalid records are."""
    records = read_csv_records(spark, table_path(data_dir, "csv_files"))
    return csv_extracts.validate_csv_files(csv_extracts.parse_records(records)).drop(
        "reason"
    )


def load_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV extracts into staging and return the table. Each file is accepted or rejected in full."""
    records = read_csv_records(spark, table_path(data_dir, "csv_files"))
    return ingest.load_staging_csv(records, scratch_path(spark, "staging"))


def conform_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast string columns to the staging schema, listing each row's unparseable fields."""
    # Use the file's own schema: an explicit one would mask a missing column by filling it with nulls.
    raw_rows = spark.read.parquet(table_path(data_dir, "extract_rows"))
    return extracts.conform_extract(raw_rows, EXTRACT_COLUMNS, keep=["row_id"])


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks, CSV files and raw extract rows into one staging table, tagging each row with its source."""
    raw_rows = spark.read.parquet(
        table_path(data_dir, "extract_rows")
    ).withColumnsRenamed(EXTRACT_COLUMNS)
    source_extracts = {
        "workbooks": ingest.workbook_extract(read_table(spark, data_dir, "workbooks")),
        "csv_files": ingest.csv_extract(
            read_csv_records(spark, table_path(data_dir, "csv_files"))
        ),
        "extract_rows": ingest.Extract(raw_rows),
    }
    return ingest.load_extracts(source_extracts, scratch_path(spark, "staging"))


def export_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the invoice lines to CSV for bulk loading, and return the rows read back from the export."""
    return ingest.export_staging_csv(
        read_table(spark, data_dir, "invoice_lines"), scratch_path(spark, "export")
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count, date range and missing customer IDs of each source sheet."""
    return staging.staging_profile(read_table(spark, data_dir, "invoice_lines"))


def sheet_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sheet overlaps and the revenue that would be double-counted without deduplication."""
    return staging.sheet_overlaps(read_table(spark, data_dir, "invoice_lines"))
