"""Exact, distributed row numbers, ranks and running sums for large tables and skewed groups.

A standard window sorts each group in a single task, which doesn't scale to a global ordering or a heavily
skewed group. This module samples the sort keys to build balanced range partitions, runs one small
aggregation to compute each partition's offset from the preceding ones, and applies a window within each
partition. Sampling affects only how the work is distributed, never the results.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyhouse.operators.combine import null_safe_join
from tallyhouse.sources.scratch import materialise

# Tables with fewer than twice this many rows are sorted in one task, which is faster than partitioning them.
MIN_RANGE_ROWS = 16_000
# Sorting this many fact rows takes about 200 MB; a task can hold twice that without spilling.
TARGET_RANGE_ROWS = 1_000_000
# Bounds the sample size, boundary count and per-partition totals regardless of input size. Partitions stay
# under 1 GB for 100 TB of input.
MAX_RANGES = 131_072
SAMPLE_ROWS_PER_RANGE = 100
MARKS_PER_RANGE = 4

_KEY, RANGE = "_key", "_range"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningTotal:
    """Specification for a running sum of the column `of` (nulls count as 0), or a 1-based row number if `of` is unset.

    The total resets whenever the first `within` sort keys change.
    """

    of: str | None = None
    within: int = 0


def add_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    totals: Mapping[str, RunningTotal],
    measured_on: DataFrame | None = None,
    row_count: int | None = None,
    in_ranges: (
        Callable[[DataFrame, RangePartitioning, DataFrame], DataFrame] | None
    ) = None,
) -> DataFrame:
    """Add a column for each of `totals`, computed in ascending `order` (nulls first) with a single shuffle.

    `order` must uniquely identify each row. The sort keys are scanned several times, so `rows` should be materialised.
    If it is a materialised DataFrame joined to lookups, pass the pre-join DataFrame as `measured_on`. Passing
    `row_count`, even an estimate, saves one scan.

    `in_ranges` is an optional callback that adds columns after range partitioning, when joins with co-partitioned
    data need no further shuffle. It receives the partitioned rows, the partitioning, and the base DataFrame
    (`measured_on` or `rows`) with all the sort keys needed to assign partition IDs.
    """
    sort_cols = [
        key if isinstance(key, str) else f"_key{index}"
        for index, key in enumerate(order)
    ]
    derived_keys = {
        name: key for name, key in zip(sort_cols, order) if isinstance(key, Column)
    }
    base_df = (rows if measured_on is None else measured_on).withColumns(derived_keys)
    partitioning = RangePartitioning.sample(
        base_df.select(sort_cols), base_df.count() if row_count is None else row_count
    )
    offsets = partitioning.inherited(base_df, totals)

    columns = {}
    for name, spec in totals.items():
        window = Window.partitionBy(RANGE, *sort_cols[: spec.within]).orderBy(
            *sort_cols[spec.within :]
        )
        local_total = F.sum(_addend(spec)) if spec.of else row_number()
        columns[name] = (
            local_total.over(window.rowsBetween(Window.unboundedPreceding, 0))
            + offsets[name]
        )
    partitioned_df = partitioning.send(
        partitioning.place(rows.withColumns(derived_keys))
    )
    if in_ranges:
        partitioned_df = in_ranges(partitioned_df, partitioning, base_df)
    return partitioned_df.withColumns(columns).drop(RANGE, *derived_keys)


def assign_surrogate_keys(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign deterministic surrogate keys 1..n to materialised rows, sorted by `order`."""
    return add_running_totals(rows, order, {output_col: RunningTotal()})


def rank_descending(
    rows: DataFrame,
    value: str,
    tiebreak_col: str,
    output_col: str,
    within: Sequence[str] = (),
    running_sum: str | None = None,
) -> DataFrame:
    """Rank materialised rows by `value` descending; ties share a rank and leave gaps.

    If `running_sum` is set, also add a column of that name with the cumulative sum of `value` up to and including
    each row. Ties are ordered by `tiebreak_col`, which must be unique.
    """
    depth = len(within)
    totals = {
        "_place": RunningTotal(within=depth),
        "_place_in_tie": RunningTotal(within=depth + 1),
    }
    if running_sum:
        totals[running_sum] = RunningTotal(value, depth)
    numbered_df = add_running_totals(rows, [*within, -col(value), tiebreak_col], totals)
    return numbered_df.withColumn(output_col, expr("_place - _place_in_tie + 1")).drop(
        "_place", "_place_in_tie"
    )


def dense_rank_descending(
    rows: DataFrame, value: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank materialised rows by `value` descending; ties share a rank without gaps, and nulls get a null rank."""
    values = materialise(
        rows.where(isnotnull(value)).select(*within, value).distinct(),
        "distinct-values",
    )
    ranks = add_running_totals(
        values, [*within, -col(value)], {output_col: RunningTotal(within=len(within))}
    )
    return null_safe_join(rows, ranks, [*within, value], "left")


def _addend(spec: RunningTotal) -> Column:
    return coalesce(spec.of, lit(0)) if spec.of else lit(1)


def _constant_array(json_values: Sequence[str], element_type: DataType) -> Column:
    """Build an array literal, passed to the JVM as a single JSON string that Spark constant-folds."""
    return from_json(
        lit(f"[{','.join(json_values)}]"), ArrayType(element_type), _JSON_OPTIONS
    )


def _select_range_boundaries(sample: DataFrame, count: int) -> list[str]:
    """Return `count` evenly spaced keys from the sorted sample as JSON, or an empty list if the sample is empty."""
    window = Window.partitionBy(lit(0)).orderBy("key")
    sample_size = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    keys_df = sample.select(struct("*").alias("key"))
    ranked_df = keys_df.withColumns(
        {"rank": row_number().over(window), "size": sample_size}
    )
    quantiles_df = ranked_df.withColumn(
        "marks",
        expr(f"ceil(rank * {count}L / size) - ceil((rank - 1) * {count}L / size)"),
    )
    boundary_rows = (
        quantiles_df.where("marks > 0")
        .select("rank", to_json("key", _JSON_OPTIONS), "marks")
        .collect()
    )
    return [
        key
        for _, key, repeat_count in sorted(boundary_rows)
        for _ in range(repeat_count)
    ]


def _extract_key_fields(json_key: str, fields: StructType) -> tuple:
    """Extract `fields` from a JSON-encoded sort key as a tuple for comparison."""
    key = json.loads(json_key, parse_float=Decimal)
    return tuple(key.get(name) for name in fields.names)


@dataclass(frozen=True)
class RangePartitioning:
    """Range partitioning over a sort order, with a power-of-two partition count.

    `cuts` holds the JSON-encoded boundaries: boundary `i` is the first key of partition `i + 1`. Rows with equal keys
    share a partition, so `is_even` is false if sampling found a hot key that fills a significant share of one.
    """

    key_type: StructType
    cuts: Sequence[str]
    is_even: bool = True

    @classmethod
    def sample(cls, keys_df: DataFrame, size: int) -> RangePartitioning:
        """Sample the keys to build roughly equal partitions: one per core, or more to limit partition size.

        Boundaries use the shortest key prefix that distinguishes the sample quantiles. Unless the data is
        skewed, that is just the first key, so assigning a row's partition reads only that column.
        """
        key_type = keys_df.schema.toNullable()
        cores = keys_df.sparkSession.sparkContext.defaultParallelism
        target_partitions = min(
            max(cores, size // TARGET_RANGE_ROWS), size // MIN_RANGE_ROWS, MAX_RANGES
        )
        if target_partitions < 2:
            return cls(key_type, [])
        num_partitions = 1 << (target_partitions - 1).bit_length()
        fraction = min(1.0, num_partitions * SAMPLE_ROWS_PER_RANGE / size)
        quantiles = _select_range_boundaries(
            keys_df.sample(fraction, seed=0), num_partitions * MARKS_PER_RANGE
        )
        prefixes = (
            StructType(key_type.fields[:depth]) for depth in range(1, len(key_type))
        )
        unique_prefixes = (
            prefix
            for prefix in prefixes
            if len({_extract_key_fields(key, prefix) for key in quantiles})
            == len(quantiles)
        )
        return cls(
            next(unique_prefixes, key_type),
            quantiles[MARKS_PER_RANGE::MARKS_PER_RANGE],
            len(set(quantiles)) == len(quantiles),
        )

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    def place(self, rows: DataFrame) -> DataFrame:
        """Add each row's partition ID using a binary search over the boundaries."""
        assigned_df = rows.withColumns(
            {_KEY: struct(*self.key_type.names).cast(self.key_type), RANGE: lit(0)}
        )
        width = self.count
        while width > 1:
            midpoint = get(
                _constant_array(self.cuts[width // 2 - 1 :: width], self.key_type),
                RANGE,
            )
            assigned_df = assigned_df.withColumn(
                RANGE, col(RANGE) * 2 + (col(_KEY) >= midpoint).cast("int")
            )
            width //= 2
        return assigned_df.drop(_KEY)

    def send(self, assigned_df: DataFrame) -> DataFrame:
        """Repartition rows by their assigned partition ID."""
        return assigned_df.repartitionById(self.count, RANGE)

    def inherited(
        self, rows: DataFrame, totals: Mapping[str, RunningTotal]
    ) -> dict[str, Column]:
        """Return an offset expression for each running total: the total for the row's group in preceding partitions.

        The expressions require the partition ID column added by `place`.
        """
        zero = lit(0).cast("bigint")
        if not self.cuts:
            return dict.fromkeys(totals, zero)
        upper_boundary_index = col(RANGE)
        lower_boundary_index = col(RANGE) - 1
        boundary_aggs = [
            F.sum(
                when(
                    self._in_group_of(upper_boundary_index, spec.within), _addend(spec)
                )
            ).alias(name)
            for name, spec in totals.items()
        ]
        subtotals_df = self.place(rows).groupBy(RANGE).agg(*boundary_aggs)
        subtotal_rows = subtotals_df.collect()
        offsets = {}
        for name, spec in totals.items():
            prefix_sums = self._carry(
                {row[RANGE]: row[name] or 0 for row in subtotal_rows}, spec.within
            )
            offset = get(
                _constant_array(prefix_sums, subtotals_df.schema[name].dataType),
                lower_boundary_index,
            )
            offsets[name] = when(
                self._in_group_of(lower_boundary_index, spec.within), offset
            ).otherwise(zero)
        return offsets

    def _in_group_of(self, boundary_index: Column, depth: int) -> Column:
        """Check whether a row's first `depth` keys match a boundary's; only that group can span the boundary."""
        if depth == 0:
            return boundary_index >= 0
        group_type = StructType(self.key_type.fields[:depth])
        return struct(*group_type.names).eqNullSafe(
            get(_constant_array(self.cuts, group_type), boundary_index)
        )

    def _carry(self, subtotals: Mapping[int, int | Decimal], depth: int) -> list[str]:
        """Return, for each boundary, the cumulative total of its group over all preceding partitions."""
        group_type = StructType(self.key_type.fields[:depth])
        prefix_sums = []
        running_total = 0
        previous_group = None
        for index, boundary in enumerate(self.cuts):
            group = _extract_key_fields(boundary, group_type)
            running_total = subtotals.get(index, 0) + (
                running_total if group == previous_group else 0
            )
            prefix_sums.append(str(running_total))
            previous_group = group
        return prefix_sums
