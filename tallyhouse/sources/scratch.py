"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import StoragePath
from tallyhouse.sources.parquet import WRITE_OPTIONS, read_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folder_lock = Lock()
_app_folders: dict[tuple[str, str], str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may fall back to the temp directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def get_app_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, which is created on first use and deleted on exit."""
    cache_key = (spark.sparkContext.applicationId, get_checkpoint_folder(spark))
    with _folder_lock:
        if (
            cache_key not in _app_folders
            or not StoragePath(spark, _app_folders[cache_key]).exists()
        ):
            _app_folders[cache_key] = StoragePath(
                spark, cache_key[1]
            ).folder_until_exit("tallyhouse")
    return _app_folders[cache_key]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's scratch folder."""
    return f"{get_app_folder(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialised in this block on exit. Final results must be written elsewhere."""
    with StoragePath(spark, get_app_folder(spark)).folder_for_block("step") as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialise(
    rows: DataFrame, purpose: str, lasting: bool = False, narrow: bool = True
) -> DataFrame:
    """Compute `rows` once by writing them to Parquet and reading them back.

    This truncates the lineage, allows downstream column pruning, and gives Spark accurate size statistics
    for choosing between a broadcast join and a shuffle join with skew handling.
    A `lasting` table is retained until the application ends, even if it is created inside a `scratch_step`.
    `narrow` applies Parquet options tuned for narrow rows, such as invoice lines; otherwise session settings apply.
    """
    spark = rows.sparkSession
    step_folder = None if lasting else _step_folder.get()
    path = (
        f"{step_folder}/{purpose}-{uuid4().hex}"
        if step_folder
        else scratch_path(spark, purpose)
    )
    rows.write.options(**(WRITE_OPTIONS if narrow else {})).parquet(path)
    return (
        read_parquet(spark, rows.schema, [path])
        if narrow
        else spark.read.schema(rows.schema).parquet(path)
    )
