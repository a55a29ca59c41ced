"""Date and time arithmetic on UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def timestamp_literal(timestamp: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def from_epoch_millis(millis: str) -> Column:
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({millis}) * INTERVAL '0.001' SECOND"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the signed duration from `start` to `end` in fractional seconds."""
    return expr(f"double(CAST(({end}) - ({start}) AS decimal(19,6)))")


def week_start(day: str) -> Column:
    """Return the Monday on or before `day`."""
    return expr(f"date_sub({day}, weekday({day}))")


def month_start(timestamp: str) -> Column:
    return expr(f"trunc(date({timestamp}), 'month')")


def month_index(timestamp: str) -> Column:
    """Return an index that increases by one for each calendar month."""
    return expr(f"year({timestamp}) * 12 + month({timestamp})")
