"""Create a Spark session and run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Numeric overflow must fail the job rather than produce null.
    "spark.sql.ansi.enabled": "true",
    # Broadcast joins only when their runtime size allows it; otherwise split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column costs several JVM round trips per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build runs more distinct stages than the default cache size of 100, many of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Opening and listing local files is cheap, so split small inputs across all cores and list them on the driver.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Batch workloads need GC throughput rather than short pauses.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m",
}

MAX_CONCURRENT_JOBS = 8


def create_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session using the spark-submit master, or in local mode if `cores` is given."""
    builder = SparkSession.builder.appName("tallyhouse").config(map=SETTINGS)
    if cores is not None:
        builder = (
            builder.master(f"local[{cores}]")
            .config(map=LOCAL_SETTINGS)
            .config("spark.sql.shuffle.partitions", cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in the order of `jobs`. All jobs finish before any exception is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
