"""Tests comparing distributed row numbers, ranks and running sums with a pure Python reference."""

import random
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse.operators import ordering
from tallyhouse.operators.ordering import (
    RunningTotal,
    dense_rank_descending,
    rank_descending,
    add_running_totals,
)
from tests.support import values_by


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: about half share one group and a third share one value."""
    rng = random.Random(1)
    return [
        {
            "id": i,
            "group": rng.choice(
                ["hot"] * 6 + [None, "", 'q"\\', "é", "😀", f"g{i % 40}"]
            ),
            "value": Decimal(
                rng.choice([100, rng.randrange(-500, 500), rng.randrange(10**15)])
            )
            / 100,
        }
        for i in range(3_000)
    ]


@pytest.fixture
def table(spark, rows):
    schema = pa.schema(
        {"id": pa.int64(), "group": pa.string(), "value": pa.decimal128(22, 2)}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


@pytest.fixture(params=[1, 4, 64], autouse=True)
def ranges(request, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 1)
    monkeypatch.setattr(ordering, "TARGET_RANGE_ROWS", 1)
    monkeypatch.setattr(ordering, "MAX_RANGES", request.param)
    return request.param


def test_global_and_per_group_row_numbers_and_running_sums(table, rows):
    totals = {
        "place": RunningTotal(),
        "in_group": RunningTotal(within=1),
        "sum": RunningTotal("value"),
        "group_sum": RunningTotal("value", 1),
    }
    expected, counts, sums = {}, Counter(), Counter()
    for row in sorted(
        rows,
        key=lambda row: (
            row["group"] is not None,
            row["group"],
            row["value"],
            row["id"],
        ),
    ):
        counts[row["group"]] += 1
        sums[row["group"]] += row["value"]
        expected[row["id"]] = (
            counts.total(),
            counts[row["group"]],
            sums.total(),
            sums[row["group"]],
        )
    assert (
        values_by(
            add_running_totals(table, ["group", "value", "id"], totals), "id", *totals
        )
        == expected
    )


@pytest.mark.parametrize("within", [[], ["group"]])
def test_rank_and_dense_rank(table, rows, within):
    ranks, dense_ranks = {}, {}
    for row in rows:
        higher_values = [
            other["value"]
            for other in rows
            if other["value"] > row["value"]
            and (not within or other["group"] == row["group"])
        ]
        ranks[row["id"]], dense_ranks[row["id"]] = 1 + len(higher_values), 1 + len(
            set(higher_values)
        )
    assert (
        values_by(rank_descending(table, "value", "id", "rank", within), "id", "rank")
        == ranks
    )
    assert (
        values_by(dense_rank_descending(table, "value", "rank", within), "id", "rank")
        == dense_ranks
    )


def test_skewed_group_is_split_across_partitions(table, rows, ranges):
    numbered_df = add_running_totals(
        table, ["group", "id"], {"place": RunningTotal(within=1)}
    )
    partition_sizes = Counter(
        row.task
        for row in numbered_df.withColumn("task", spark_partition_id()).collect()
    )
    assert len(partition_sizes) == ranges
    assert max(partition_sizes.values()) < 1.5 * len(rows) / ranges


def test_small_groups_are_not_split_across_partitions(table, rows):
    sort_keys = [expr("id div 3"), "id"]
    numbered_df = add_running_totals(
        table, sort_keys, {"place": RunningTotal(), "in_group": RunningTotal(within=1)}
    )
    expected = {row["id"]: (row["id"] + 1, row["id"] % 3 + 1) for row in rows}
    assert values_by(numbered_df, "id", "place", "in_group") == expected
    assert (
        numbered_df.select(sort_keys[0], spark_partition_id()).distinct().count()
        == len(rows) / 3
    )


def test_empty_input_returns_no_rows(table):
    assert (
        add_running_totals(table.limit(0), ["id"], {"place": RunningTotal()}).collect()
        == []
    )
