"""Business rules shared by transforms, summaries, streams and reports.

The flags use exact matching (case- and whitespace-sensitive) and are never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

HIGH_VALUE_THRESHOLD = 10_000

# Terminal states of a transform run.
SUCCEEDED = "SUCCEEDED"
FAILURE_STATES = ("FAILED", "STOPPED", "TIMEOUT")


def is_high_value() -> Column:
    return expr(f"coalesce(amount_claimed > {HIGH_VALUE_THRESHOLD}, false)")


def is_severe() -> Column:
    return expr("severity <=> 'severe'")


def is_ongoing() -> Column:
    return expr("outcome <=> 'ongoing'")


def has_succeeded() -> Column:
    return col("run_state").eqNullSafe(SUCCEEDED)


def has_ended() -> Column:
    return coalesce(col("run_state").isin(SUCCEEDED, *FAILURE_STATES), lit(False))


def is_error_message() -> Column:
    return expr("startswith(message, '[ERROR]')")
