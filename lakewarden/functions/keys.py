"""Helpers for parsing object keys of the form ``{env}/{domain}/{table}/{timestamp}/{file}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

PARQUET_SUFFIX = ".parquet"


def parse_object_key(key: str = "object_key") -> dict[str, Column]:
    """Extract `env`, `domain` and `table_name` from an object key.

    Missing segments default to 'unknown'; empty segments stay empty.
    """
    return {
        name: expr(f"coalesce(get(split({key}, '/'), {position}), 'unknown')")
        for position, name in enumerate(("env", "domain", "table_name"))
    }


def is_parquet() -> Column:
    return col("object_key").endswith(PARQUET_SUFFIX)


def is_in_folder(*segments: str) -> Column:
    """Check whether `object_key` is under the path `segments`. Supports predicate pushdown."""
    return col("object_key").startswith("/".join(segments) + "/")


def is_arrival(env: str) -> Column:
    """Check whether the object is a Parquet file that `env` should validate and process."""
    return is_in_folder(env) & is_parquet()


def object_uri(bucket: str = "bucket_name", key: str = "object_key") -> Column:
    """Build the object's URI. A bare bucket name defaults to S3; a path or URI is used as is."""
    return expr(
        f"concat(if({bucket} RLIKE '^(/|[a-z0-9]+:/)', '', 's3://'), {bucket}, '/', {key})"
    )
