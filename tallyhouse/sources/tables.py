"""Readers for input tables and folders of source files, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.schemas import FEED_SCHEMA, STAGING_SCHEMA
from tallyhouse.sources.files import StoragePath
from tallyhouse.sources.parquet import read_parquet

INPUT_SCHEMAS = {
    "invoice_lines": STAGING_SCHEMA,
    "feed_lines": FEED_SCHEMA,
    "workbooks": "file_name string, file_bytes binary",
    "csv_files": "file_name string, file_text string",
    "category_rules": "rule_id bigint, category string, keyword string",
    "slicer_selections": (
        "selection_id bigint, sale_years array<int>, regions array<string>, categories array<string>, "
        "segments array<string>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`, either a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir` with its declared schema."""
    return read_parquet(spark, INPUT_SCHEMAS[name], [table_path(data_dir, name)])


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per .xlsx file in a folder or in a Parquet table of packed files.

    `file_bytes` is null for files that Spark treats as hidden because of their name.
    """
    if is_packed(path):
        return spark.read.schema(INPUT_SCHEMAS["workbooks"]).parquet(path)
    scanned_df = scan_files(spark, path, ".xlsx", "binaryFile").selectExpr(
        "path AS file_name", "content AS file_bytes"
    )
    return scanned_df.union(
        list_skipped_files(spark, path, ".xlsx").selectExpr(
            "file_name", "if(is_hidden, NULL, X'')"
        )
    )


def is_packed(path: str) -> bool:
    """Return whether `path` is a Parquet table with one row per file, a layout suited to many small files."""
    return path.rstrip("/").endswith(".parquet")


def scan_files(
    spark: SparkSession, folder: str, suffix: str, file_format: str, **options: str
) -> DataFrame:
    """Recursively read the files under `folder` that end in `suffix`, using the given Spark format."""
    return spark.read.load(
        folder,
        file_format,
        pathGlobFilter=f"*{suffix}",
        recursiveFileLookup=True,
        **options,
    )


def list_skipped_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return `file_name` and `is_hidden` for each file that `scan_files` silently skips.

    A file is hidden if its name or a parent folder's name starts with `_` or `.`. Other skipped files are empty.
    """
    listing_df = StoragePath(spark, folder).files().where(col("path").endswith(suffix))
    is_hidden = (
        expr("substring_index(path, '/', -depth)").rlike("(^|/)[_.]").alias("is_hidden")
    )
    skipped_df = listing_df.join(
        scan_files(spark, folder, suffix, "binaryFile"), "path", "left_anti"
    )
    return skipped_df.select(col("path").alias("file_name"), is_hidden)
