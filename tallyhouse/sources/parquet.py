"""Parquet helpers for compressed files and input partitions that fit in a task's memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import StoragePath

MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
# An invoice line takes about 11 bytes in Parquet and 200 in a sort, so a task needs about 300 MB per partition.
MAX_PARTITION_BYTES = 16 << 20
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": MAX_PARTITION_BYTES,
}


def read_parquet(
    spark: SparkSession,
    schema: StructType | str,
    paths: Sequence[str],
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read Parquet files, limiting each input partition to about `MAX_PARTITION_BYTES`.

    Spark's default 128 MB partition holds over ten million lines, which spill in any downstream sort or
    high-cardinality aggregation. Split size can only be configured per session, so large tables are read in a copy
    of the caller's session. The result is bound to the caller's session, whose configuration is unchanged.
    """

    def scan(session: SparkSession) -> DataFrame:
        return session.read.load(list(paths), "parquet", schema, **(options or {}))

    df = scan(spark)
    storage_paths = (StoragePath(spark, path) for path in paths)
    num_partitions = (
        sum(
            storage_path.size()
            for storage_path in storage_paths
            if storage_path.exists()
        )
        // MAX_PARTITION_BYTES
        + 1
    )
    if num_partitions <= int(
        spark.conf.get(MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            scan_session.conf.set(name, value)
    scan_session.conf.set(MIN_PARTITIONS_SETTING, num_partitions)
    return df.limit(0).union(scan(scan_session))
