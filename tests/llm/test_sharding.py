"""Tests that the column expression matches the published jump consistent hash and that slots are contiguous."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import queries, sharding
from tests.llm.support import (
    as_multiset,
    make_document,
    make_data_dir,
    edge_case_documents,
)
from tests.support import executed_plan


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * sharding.LCG_MULTIPLIER + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_arbitrary_precision_reference(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 8, 9, 1000, sharding.MAX_SHARDS)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    shard_columns = [sharding.jump_hash(col("key"), count) for count in shard_counts]
    actual = (
        spark.createDataFrame(pa.table({"key": keys}))
        .select("key", *shard_columns)
        .collect()
    )
    assert as_multiset(actual) == as_multiset(
        (key, *(reference_jump_hash(key, count) for count in shard_counts))
        for key in keys
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved = sharding.find_shard_moves(spark.range(9000), 8, 9, key="id").collect()
    assert {row.new_shard for row in moved} == {8}
    assert len(moved) == pytest.approx(1000, abs=100)


def test_manifest_handles_edge_cases(spark, tmp_path, tiny_ranges):
    rows = [
        *edge_case_documents(),
        *(make_document(n, "same") for n in range(300)),
        *[make_document(5, "copy")] * 100,
    ]
    manifest = queries.shard_manifest(spark, make_data_dir(tmp_path, rows))
    assert "Python" not in executed_plan(manifest)
    actual = manifest.collect()
    contents = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    assert as_multiset(row[:4] for row in actual) == as_multiset(
        (n, len(raw) + 1, zlib.crc32(raw), "key") for n, raw in contents
    )
    shard_sizes = Counter(row.shard for row in actual)
    assert sorted((row.shard, row.slot) for row in actual) == [
        (n, slot) for n in range(8) for slot in range(shard_sizes[n])
    ]
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row.doc_id for row in actual}
    )
    assert all(row.grown_shard in (row.shard, 8) for row in actual)


def test_written_shards_round_trip(spark, location):
    documents = spark.range(100).toDF("doc_id")
    sharding.write_shards(documents, location, 3)
    assigned = sharding.assign_shards(documents.withColumn("slot", lit("old")), 3).drop(
        "slot"
    )
    assert as_multiset(spark.read.parquet(location).collect()) == as_multiset(
        assigned.collect()
    )
    with pytest.raises(ValueError):
        sharding.shard_for_key("doc_id", 0)
