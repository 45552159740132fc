"""Tests for atomic multi-table commits and intermediate table storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tallyhouse.session import run_concurrently
from tallyhouse.sources import store as store_module
from tallyhouse.sources.scratch import materialise, scratch_step, get_checkpoint_folder
from tallyhouse.sources.store import TableStore, superseded_folders


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def parity():
    return (col("id") % 2).cast("string")


def test_failed_transaction_leaves_all_tables_unchanged(spark, location):
    store = TableStore(spark, location)
    with store.change() as txn:
        txn.write("a", spark.range(1))
    with pytest.raises(Exception, match="made to fail"), store.change() as txn:
        txn.write("a", spark.range(5))
        txn.write(
            "b", spark.range(5).where("assert_true(id < 4, 'made to fail') IS NULL")
        )
    assert collect_ids(store.current().read("a")) == [0]
    assert "b" not in store.current()


def test_overwrite_preserves_reader_snapshots_and_existing_files(spark, location):
    Path(location).mkdir()
    Path(location, "theirs.txt").write_text("kept")
    store = TableStore(spark, location)
    with store.change() as txn:
        previous_df = txn.write("a", spark.range(2))
    with store.change() as txn:
        txn.write("a", previous_df.selectExpr("id + 10 AS id"))
    assert (collect_ids(previous_df), collect_ids(store.current().read("a"))) == (
        [0, 1],
        [10, 11],
    )
    assert Path(location, "theirs.txt").read_text() == "kept"
    assert collect_ids(spark.read.parquet(*superseded_folders(spark, location))) == [
        0,
        1,
    ]


def test_current_returns_latest_of_many_versions(spark, location):
    store = TableStore(spark, location)
    for batch_id in range(1, 19):
        with store.change() as txn:
            assert txn.accept_batch(batch_id)
        with store.change() as txn:
            assert not txn.accept_batch(batch_id)
        assert store.current().number == batch_id


def test_second_concurrent_commit_fails(spark, location):
    store = TableStore(spark, location)
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        slow_txn.notes["by"] = "slow"
        with store.change() as quick_txn:
            quick_txn.notes["by"] = "quick"
    assert store.current().notes == {"by": "quick"}


def test_only_partitions_present_in_input_are_overwritten(spark, location):
    with TableStore(spark, location).change() as txn:
        txn.replace_parts("a", spark.range(4), parity())
        even_paths = txn.paths("a", ["0"])
        txn.replace_parts("a", spark.range(7, 8), parity())
    assert collect_ids(txn.read("a")) == [0, 2, 7]
    assert txn.paths("a", ["0"]) == even_paths
    assert superseded_folders(spark, location) == []
    assert collect_ids(txn.read("a", ["no such part"])) == []


def test_appended_partitions_are_compacted(spark, location, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PART", 2)
    with TableStore(spark, location).change() as txn:
        for start in range(0, 8, 2):
            assert collect_ids(
                txn.append("a", spark.range(start, start + 2), parity())
            ) == [start, start + 1]
            assert len(txn.paths("a", ["0"])) <= 2
    assert collect_ids(txn.read("a")) == list(range(8))


def test_compaction_skips_large_folder(spark, location, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PART", 2)
    with TableStore(spark, location).change() as txn:
        txn.append("a", spark.range(10, 20_000), parity())
        (large_folder,) = txn.paths("a", ["0"])
        for start in range(0, 10, 2):
            txn.append("a", spark.range(start, start + 2), parity())
    assert large_folder in txn.paths("a", ["0"]) and len(txn.paths("a", ["0"])) == 2
    assert collect_ids(txn.read("a")) == list(range(20_000))


def fake_session(master, checkpoint_dir):
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert (
        get_checkpoint_folder(fake_session("yarn", "hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialise(spark.range(3), "ids").inputFiles()
    )


def test_scratch_step_cleans_up_only_its_own_temporary_tables(spark):
    existing_df = materialise(spark.range(1), "before")
    with scratch_step(spark):
        temp_df, retained_df = run_concurrently(
            spark,
            lambda: materialise(spark.range(2), "passing"),
            lambda: materialise(spark.range(3), "lasting", lasting=True),
        )
        temp_files = [Path(uri.removeprefix("file://")) for uri in temp_df.inputFiles()]
        assert all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert (existing_df.count(), retained_df.count()) == (1, 3)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(fake_session(master, None))
