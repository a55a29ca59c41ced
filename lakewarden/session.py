"""Spark session configuration and parallelism helpers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs and micro-batches repeat many small plans. A shared class loader and a larger codegen
    # cache avoid recompiling their generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per column expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Compressed input bytes per task: for parsing, for hashing, and Spark's default split size.
HEAVY_WORK_BYTES = 192 * 2**10
LIGHT_WORK_BYTES = 512 * 2**10
SPLIT_BYTES = 128 * 2**20

MAX_SKETCHES = 10_000
MAX_CONCURRENT_ACTIONS = 16

# Delete a write's shuffle files as soon as it commits instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. The library also runs in any other session."""
    builder = SparkSession.builder.appName("lakewarden").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is the total size of its files."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_scan(
    df: DataFrame, bytes_per_task: int = HEAVY_WORK_BYTES
) -> DataFrame:
    """Repartition a scan with few files to parallelize expensive per-row work across cores.

    A scan that already has a file or a full split per core is returned unchanged, so large inputs
    never incur this shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_tasks = min(num_cores, size_bytes // bytes_per_task)
    if (
        num_tasks < 2
        or size_bytes > num_cores * SPLIT_BYTES
        or len(df.inputFiles()) >= num_tasks
    ):
        return df
    return df.repartition(num_tasks)


def limit_sketch_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task has to merge one sketch per partition."""
    return rows.coalesce(MAX_SKETCHES)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` across multiple writes and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast `value` with its class definitions, so executors do not need them installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all, and return the results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
