"""File and directory helpers for any Hadoop file system the session is configured to use."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from lakewarden.lake import Lake, safe_join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Cleanup callbacks to run when the innermost active `freeing_scratch` block exits.
_cleanup_stack: ContextVar[ExitStack] = ContextVar("clean_up")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, in the format Spark's file sources use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    epoch_millis = fs.getFileStatus(hadoop_path).getModificationTime()
    return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_millis)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_partition_values(
    spark: SparkSession, path: str, name: str, complete: bool = False
) -> list[str]:
    """List the ``{name}={value}`` partition values in `path`; with `complete`, committed ones only."""
    fs, pattern = _get_fs_and_path(
        spark, safe_join_path(path, f"{name}=*" + "/_SUCCESS" * complete)
    )
    matches = (status.getPath() for status in fs.globStatus(pattern) or [])
    return [
        (match.getParent() if complete else match).getName().split("=")[1]
        for match in matches
    ]


def list_partition_numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """List the ``{name}={number}`` partition numbers in `path`, in descending order."""
    return sorted(map(int, list_partition_values(spark, path, name)), reverse=True)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the Spark job that wrote `folder` committed."""
    return exists(spark, safe_join_path(folder, "_SUCCESS"))


def archive_existing_output(spark: SparkSession, folder: str) -> None:
    """Archive `folder` if it exists, so it can be rewritten without losing the previous output.

    The output is moved into the hidden sibling directory ``.replaced``, which readers skip.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        parent, name = folder.rsplit("/", 1)
        _, archive_path = _get_fs_and_path(
            spark, safe_join_path(parent, ".replaced", f"{name}-{uuid.uuid4().hex}")
        )
        if not (
            fs.mkdirs(archive_path.getParent()) and fs.rename(hadoop_path, archive_path)
        ):
            raise OSError(f"Cannot set {folder} aside")


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging path that replaces `folder` once the block succeeds.

    Until then, readers see the previous output. On failure, only the staging path is deleted.
    """
    parent, name = folder.rsplit("/", 1)
    staging_path = safe_join_path(parent, f".{name}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    try:
        yield staging_path
    except Exception:
        fs.delete(hadoop_path, True)
        raise
    archive_existing_output(spark, folder)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, folder)[1]):
        raise OSError(f"Cannot move {staging_path} to {folder}")


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_any_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet from any writer. Nanosecond timestamps, which Spark would reject, become longs.

    Spark checks the config lazily at scan time, so it is left enabled on the session.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return spark.read.parquet(path)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a temporary directory shared by all executors.

    It is deleted when the application or the enclosing `freeing_scratch` block exits. It is
    created under ``spark.checkpoint.dir``, which may be unset only in local mode.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = "file:" + tempfile.gettempdir()
    scratch_dir = safe_join_path(root, f"lakewarden-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if exit_stack := _cleanup_stack.get(None):
        exit_stack.callback(fs.cancelDeleteOnExit, hadoop_path)
        exit_stack.callback(fs.delete, hadoop_path, True)
    return scratch_dir


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty temporary lake for running a job without affecting real zones."""
    return Lake.under(create_scratch_dir(spark))


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: str | None = None,
) -> int:
    """Write Snappy Parquet and return the number of rows, counted during the write."""
    observation = Observation()
    observed_df = rows.observe(observation, expr("count(*) AS rows"))
    observed_df.write.parquet(
        path, mode=mode, partitionBy=partition_by, compression="snappy"
    )
    return observation.get["rows"]


def store(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and persist the result as a scratch table.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for downstream joins.
    """
    return store(
        rows,
        safe_join_path(create_scratch_dir(rows.sparkSession), "rows"),
        compression="zstd",
    )


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the block."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield


def materialize_and_clean_up(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_fn`, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with freeing_scratch():
        return outer_context.run(materialize, build_fn())
