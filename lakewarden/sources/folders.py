"""List a file system or object store zone as a DataFrame of objects with a `zone_uri` column.

Spark's file sources keep the entire listing on the driver and skip empty files and names starting
with '_'. This module lists files on the executors instead, using Arrow file systems and their own
credentials. Each file is read only by the task that decodes it.

A ``*.parquet`` directory committed by a Spark job is treated as one object: a multi-part snapshot.
"""

from __future__ import annotations

import errno
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from functools import cache, partial

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, expr, lit, posexplode, when

from lakewarden.functions.keys import PARQUET_SUFFIX
from lakewarden.functions.times import from_epoch_millis
from lakewarden.session import shuffle_partitions
from lakewarden.sources import storage
from lakewarden.sources.tables import create_single_partition_df

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# `size_bytes` is set for objects (files and snapshots) and null for ordinary directories.
ENTRIES_SCHEMA = (
    "object_key string, is_folder boolean, size_bytes bigint, modified_ms bigint"
)
PARTS_TYPE = pa.list_(pa.struct({"part_key": pa.string(), "bytes": pa.int64()}))
PIECE_BYTES = 64 * 2**20
# The listing is repartitioned at each level down to {env}/{domain}/{table}/{year}/{month}/{day}.
PARALLEL_LISTING_DEPTH = 5
# Matches keys with an empty, '.' or '..' path segment, or a NUL character.
INVALID_PATH_PATTERN = r"(\A|/)\.{0,2}(/|\z)|\x00"
# Non-retryable file errors. Any other error may be transient, so it fails the task for a retry.
PERMANENT_ERRNOS = {
    errno.ENOENT,
    errno.EACCES,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ELOOP,
}


def list_objects(
    spark: SparkSession,
    root: str,
    env: str,
    bucket: str | None = None,
    snapshots: bool = True,
) -> DataFrame:
    """List all committed objects in `env`, or the individual files if `snapshots` is False.

    `bucket` is the zone name and defaults to the zone URI.
    """
    root = storage.qualify_path(spark, root)
    entries = create_single_partition_df(
        spark, [{"object_key": env, "is_folder": True}], ENTRIES_SCHEMA
    )
    return _as_objects(
        _list_recursively(entries, root, PARALLEL_LISTING_DEPTH, snapshots),
        root,
        bucket or root,
    )


def find_objects(root: str, bucket: str | None, wanted: DataFrame) -> DataFrame:
    """Look up the objects in `wanted` by key, without listing the zone.

    Keys that belong to another bucket or are not valid paths within the zone are ignored.
    """
    root = storage.qualify_path(wanted.sparkSession, root)
    if "bucket_name" in wanted.columns:
        wanted = wanted.filter(col("bucket_name") == (bucket or root))
    keys = wanted.filter(~col("object_key").rlike(INVALID_PATH_PATTERN)).select(
        "object_key"
    )
    return _as_objects(
        _map_entries(keys.distinct(), _stat_objects, root), root, bucket or root
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the file at `path`, or all files under it, as (`file_path`, `last_modified`, `content`).

    `content` is null if the file was deleted after listing or is inaccessible.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(path)
    root, name = storage.qualify_path(spark, path).rsplit("/", 1)
    entries = _map_entries(
        create_single_partition_df(spark, [{"object_key": name}], ENTRIES_SCHEMA),
        _stat_objects,
        root,
    )
    files = _as_objects(
        _list_recursively(entries, root, shared_levels=1, snapshots=False), root, root
    )
    return (
        _repartition_entries(files.select("object_key", "last_modified"))
        .mapInArrow(
            partial(_with_contents, root=to_arrow_uri(root)),
            "object_key string, last_modified timestamp_ntz, content binary",
        )
        .withColumn("file_path", concat(lit(f"{root}/"), "object_key"))
        .select("file_path", "last_modified", "content")
    )


def write_file(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Atomically write a small file to `folder`, so readers never see partial content."""
    store, base_path = FileSystem.from_uri(
        to_arrow_uri(storage.qualify_path(spark, folder))
    )
    staging_path = f"{base_path.rpartition('/')[0] or base_path}/.{uuid.uuid4().hex}"
    store.create_dir(base_path)
    with store.open_output_stream(staging_path) as sink:
        sink.write(content)
    store.move(staging_path, f"{base_path}/{name}")


def split_objects(objects: DataFrame) -> DataFrame:
    """Return one row per input split, so large objects can be decoded in parallel.

    Each row represents split number `piece` (out of `pieces`) of the row groups in the file at
    `part_key`. `part` is the index of that file within its object.
    """

    @arrow_udf("array<struct<part_key: string, bytes: bigint>>")
    def list_parts(zones: pa.Array, keys: pa.Array, file_sizes: pa.Array) -> pa.Array:
        get_filesystem = cache(FileSystem.from_uri)
        rows = []
        for zone, key, size in zip(
            zones.to_pylist(), keys.to_pylist(), file_sizes.to_pylist()
        ):
            store, base_path = get_filesystem(zone)
            files = size is None and _ignore_permanent_errors(
                _list_data_files, store, f"{base_path}/{key}"
            )
            parts = [(f"{key}/{file.base_name}", file.size) for file in files or ()]
            rows.append(parts or [(key, size)])
        return pa.array(rows, PARTS_TYPE)

    file_size = when(~col("has_parts"), col("size_bytes"))
    exploded_parts = posexplode(list_parts("zone_uri", "object_key", file_size)).alias(
        "part", "file"
    )
    return (
        objects.select("*", exploded_parts)
        .withColumn(
            "pieces", expr(f"int(greatest(ceil(file.bytes / {PIECE_BYTES}), 1))")
        )
        .selectExpr(
            "* EXCEPT (file)",
            "file.part_key",
            "explode(sequence(0, pieces - 1)) AS piece",
        )
        .repartition(shuffle_partitions(objects.sparkSession), "part_key", "piece")
    )


def to_arrow_uri(root: str) -> str:
    """Convert a Hadoop URI to the format Arrow expects."""
    return re.sub("^s3[an]:", "s3:", root.removeprefix("file:")) or "/"


def is_permanent_error(error: OSError) -> bool:
    """Return whether `error` is non-retryable."""
    return error.errno in PERMANENT_ERRNOS or "is a directory" in str(error)


def _ignore_permanent_errors(func: Callable, *args):
    try:
        return func(*args)
    except OSError as error:
        if not is_permanent_error(error):
            raise
        return None


def _list_recursively(
    entries: DataFrame, root: str, shared_levels: int, snapshots: bool
) -> DataFrame:
    for level in range(shared_levels + 1):
        expand_level = partial(
            _expand_folders, recursive=level == shared_levels, snapshots=snapshots
        )
        entries = _map_entries(entries, expand_level, root)
    return entries


def _map_entries(entries: DataFrame, func: Callable, root: str) -> DataFrame:
    return _repartition_entries(entries).mapInArrow(
        partial(func, root=to_arrow_uri(root)), ENTRIES_SCHEMA
    )


def _repartition_entries(entries: DataFrame) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce these small, I/O-heavy partitions."""
    return entries.repartition(shuffle_partitions(entries.sparkSession), "object_key")


def _as_objects(entries: DataFrame, root: str, bucket: str) -> DataFrame:
    """Filter `entries` to objects and materialize them so downstream steps see the same listing."""
    # Skip the uncommitted output of running Spark jobs, which would otherwise be processed twice.
    objects = entries.filter(
        "size_bytes IS NOT NULL AND NOT contains(object_key, '/_temporary/')"
    )
    return storage.materialize(objects).select(
        "object_key",
        lit(bucket).alias("bucket_name"),
        from_epoch_millis("modified_ms").alias("last_modified"),
        "size_bytes",
        col("is_folder").alias("has_parts"),
        lit(to_arrow_uri(root)).alias("zone_uri"),
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool, snapshots: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each ordinary directory with its contents, passing objects through unchanged."""
    store, base_path = FileSystem.from_uri(root)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        for key in (
            batch["object_key"].filter(batch["size_bytes"].is_null()).to_pylist()
        ):
            selector = FileSelector(
                f"{base_path}/{key}", allow_not_found=True, recursive=recursive
            )
            infos = store.get_file_info(selector)
            if snapshots:
                infos = [_as_snapshot(store, info) for info in infos]
                snapshot_dirs = {
                    info.path
                    for info in infos
                    if not info.is_file and info.size is not None
                }
                infos = [
                    info
                    for info in infos
                    if info.path.rpartition("/")[0] not in snapshot_dirs
                ]
            yield _to_entries_batch(infos, base_path)


def _stat_objects(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    store, base_path = FileSystem.from_uri(root)

    def stat_object(key: str) -> FileInfo:
        return _as_snapshot(store, store.get_file_info(f"{base_path}/{key}"))

    for batch in batches:
        infos = (
            _ignore_permanent_errors(stat_object, key)
            for key in batch["object_key"].to_pylist()
        )
        yield _to_entries_batch([info for info in infos if info is not None], base_path)


def _with_contents(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    store, base_path = FileSystem.from_uri(root)

    def read_bytes(key: str) -> bytes:
        with store.open_input_file(f"{base_path}/{key}") as file:
            return file.read()

    for batch in batches:
        for row_index, key in enumerate(batch["object_key"].to_pylist()):
            content = pa.array([_ignore_permanent_errors(read_bytes, key)], pa.binary())
            yield batch.slice(row_index, 1).append_column("content", content)


def _as_snapshot(store: FileSystem, info: FileInfo) -> FileInfo:
    """Return `info`, with total part size and commit time if it is a committed snapshot."""
    if info.type == FileType.Directory and info.path.endswith(PARQUET_SUFFIX):
        if (commit_marker := store.get_file_info(f"{info.path}/_SUCCESS")).is_file:
            size = sum(part.size for part in _list_data_files(store, info.path))
            return FileInfo(
                info.path, info.type, mtime_ns=commit_marker.mtime_ns, size=size or None
            )
    return info


def _list_data_files(store: FileSystem, folder: str) -> list[FileInfo]:
    infos = store.get_file_info(FileSelector(folder))
    data_files = (
        info for info in infos if info.is_file and info.base_name[0] not in "._"
    )
    return sorted(data_files, key=lambda info: info.path)


def _to_entries_batch(infos: list[FileInfo], base_path: str) -> pa.RecordBatch:
    entries = [
        info for info in infos if info.type in (FileType.File, FileType.Directory)
    ]
    return pa.record_batch(
        {
            "object_key": pa.array(
                [info.path[len(base_path) + 1 :] for info in entries], pa.string()
            ),
            "is_folder": pa.array([not info.is_file for info in entries], pa.bool_()),
            "size_bytes": pa.array([info.size for info in entries], pa.int64()),
            "modified_ms": pa.array(
                [(info.mtime_ns or 0) // 10**6 for info in entries], pa.int64()
            ),
        }
    )
