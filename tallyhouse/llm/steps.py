"""Checkpoint intermediate results to shared storage and clean up their shuffle files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.scratch import materialise, scratch_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = 1 << 20


def store(rows: DataFrame, step_name: str) -> DataFrame:
    """Write `rows` to the shared checkpoint directory so they survive executor loss, and read them back."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialise(rows, step_name, narrow=False)


def materialise_bucketed(
    rows: DataFrame, step_name: str, bucket_key: str, max_rows_per_file: int = 0
) -> DataFrame:
    """Materialise rows bucketed by `bucket_key`, so later aggregations and joins on it avoid shuffling them.

    Bucketing requires a catalog table. The table is dropped as soon as its files are resolved; the files are kept.
    """
    spark = rows.sparkSession
    table_name = f"{step_name}_{uuid4().hex}"
    limit_confs = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = rows.write.bucketBy(
        min(int(spark.conf.get(conf_key)) for conf_key in limit_confs), bucket_key
    )
    with _enable_shuffle_cleanup(spark):
        writer.saveAsTable(
            table_name,
            "parquet",
            path=scratch_path(spark, step_name),
            maxRecordsPerFile=max_rows_per_file,
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to `BATCH_BYTES`, since the JVM and the Python worker each hold several copies of a batch."""
    return _override_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete shuffle files eagerly, since a materialised table is never recomputed from them.

    A multi-step job then only needs enough local disk for its largest step.
    """
    return _override_conf(spark, SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
