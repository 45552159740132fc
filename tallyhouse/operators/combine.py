"""Join, union and partitioning helpers, including support for aggregates with null keys or no keys."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    lit,
    pmod,
    sequence,
    struct,
)

from tallyhouse.sources.files import StoragePath

MORE_PARTITIONS_THAN_ANY_SHUFFLE = 1 << 24
MULTIPLIED_ROWS_PER_TASK = 8_000_000
SALT_BUCKETS = 16


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition the output of a scan evenly across all cores, without reducing the partition count."""
    return rows.repartition(
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            rows.rdd.getNumPartitions(),
        )
    )


def dealt_out(rows: DataFrame, expected_rows: float) -> DataFrame:
    """Repartition rows before they expand to `expected_rows`, as their current size would yield too few tasks."""
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        int(expected_rows // MULTIPLIED_ROWS_PER_TASK),
    )
    return rows.repartition(min(num_partitions, MORE_PARTITIONS_THAN_ANY_SHUFFLE))


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, varied: str
) -> DataFrame:
    """Left join with each key salted into `SALT_BUCKETS` buckets by hashing `varied`, which must vary within a key.

    Spark detects skew by compressed size, so it misses hot keys whose rows are narrow and compress well.
    """
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    salted = rows.withColumn("_salt", pmod(F.hash(varied), lit(SALT_BUCKETS)))
    return salted.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def exceeds_broadcast_threshold(dimension: DataFrame, times: int = 1) -> bool:
    """Return whether a stored table's total file size exceeds the broadcast threshold multiplied by `times`."""
    spark = dimension.sparkSession
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    number, unit = re.search(r"(-?\d+)([kmgtp]?)", setting).groups()
    threshold_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    size_bytes = sum(
        StoragePath(spark, unquote(path)).size() for path in dimension.inputFiles()
    )
    return size_bytes > times * threshold_bytes


def as_build_side(dimension: DataFrame) -> DataFrame:
    """Hint a stored dimension as the build side of a shuffle hash join, to avoid sorting the fact rows.

    No hint is added if the dimension is small enough to broadcast after column pruning.
    """
    return (
        dimension.hint("shuffle_hash")
        if exceeds_broadcast_threshold(dimension, times=2)
        else dimension
    )


def allow_skew_split(rows: DataFrame) -> DataFrame:
    """Let Spark split skewed join partitions. Apply between a join and an aggregate on the same keys, in either order.

    Spark splits a hot key in a shuffle join only if both sides come directly from a shuffle and no downstream
    operator relies on the output partitioning. A no-op coalesce discards the partitioning metadata, and adds no
    shuffle if the join is planned as a broadcast.
    """
    return rows.coalesce(MORE_PARTITIONS_THAN_ANY_SHUFFLE)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_metrics(
    rows: DataFrame, metrics: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join `metrics` on `keys`. Without keys, `metrics` must be one row and is read as a scalar subquery."""
    if keys:
        return null_safe_join(rows, metrics, keys, "left")
    metrics_struct = metrics.select(struct(*metrics.columns)).scalar()
    return rows.withColumn("_figures", metrics_struct).select(
        *rows.columns, "_figures.*"
    )


def merge_by_key(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that each supply some columns into one row per key: a full outer join in a single shuffle."""
    unioned = union_by_name(dfs)
    agg_exprs = [
        first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*agg_exprs)


def row_counts(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return the name and `row_count` of each table, including empty tables."""
    return union_by_name(
        df.select(lit(name).alias(name_column), count("*").alias("row_count"))
        for name, df in tables.items()
    )
