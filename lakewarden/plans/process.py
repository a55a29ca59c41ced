"""Transform a single raw snapshot and write it to the processed zone."""

from __future__ import annotations

import hashlib
import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakewarden.functions.keys import PARQUET_SUFFIX
from lakewarden.lake import PATH_TIMESTAMP_FORMAT, Lake, Run, safe_join_path
from lakewarden.operators.transforms import transform_table
from lakewarden.session import LIGHT_WORK_BYTES, repartition_small_scan
from lakewarden.sources import storage
from lakewarden.sources.snapshots import read_snapshot, snapshot_location

log = logging.getLogger(__name__)

KEY_TIMESTAMP_PATTERN = re.compile(r"(?<=/)\d{4}/\d{2}/\d{2}/\d{6}(?=/)")


@dataclass(frozen=True)
class ProcessedSnapshot:
    location: str
    records: int
    rows: DataFrame


def process_snapshot(
    spark: SparkSession,
    lake: Lake,
    run: Run,
    source_bucket: str,
    source_key: str,
    domain: str,
    table_name: str,
) -> ProcessedSnapshot:
    """Mask and enrich a snapshot into the processed zone's ``{env}/{domain}/{table}/{timestamp}/``.

    The timestamp comes from the snapshot's key, falling back to its modification time. Reprocessing
    therefore replaces the previous output, once the new one is complete. A source that is not named
    ``{table}.parquet``, or whose timestamp another source already uses, gets ``{timestamp}-{digest}``.
    """
    source = snapshot_location(source_bucket, source_key)
    raw = repartition_small_scan(
        read_snapshot(spark, source, table_name), LIGHT_WORK_BYTES
    )
    rows = transform_table(raw, table_name, run, lake.mask_salt, lake.mask_length)
    key_match = KEY_TIMESTAMP_PATTERN.search(source_key)
    timestamp = (
        key_match[0]
        if key_match
        else storage.get_modification_time(spark, source).strftime(
            PATH_TIMESTAMP_FORMAT
        )
    )

    digest = hashlib.sha256(storage.qualify_path(spark, source).encode()).hexdigest()[
        :16
    ]
    target = lake.processed_path(domain, table_name, timestamp)
    marker_file = f"_SOURCE-{digest}"
    has_collision = storage.exists(spark, target) and not storage.exists(
        spark, safe_join_path(target, marker_file)
    )
    if has_collision or not source.endswith(f"/{table_name}{PARQUET_SUFFIX}"):
        target = f"{target}-{digest}"
    with storage.replacing(spark, target) as staging_path:
        record_count = storage.write_parquet(rows, staging_path)
        storage.touch(spark, safe_join_path(staging_path, marker_file))
    log.info("Wrote %d rows to %s", record_count, target)
    return ProcessedSnapshot(
        target, record_count, spark.read.schema(rows.schema).parquet(target)
    )
