"""Sums of monetary amounts. They ignore nulls and return 0 if there are no non-null values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def total(amount: str) -> Column:
    """Return the exact sum of a decimal amount."""
    return expr(f"CAST(coalesce(sum({amount}), 0) AS decimal(22,2))")


def float_total(amount: str) -> Column:
    """Sum a floating-point amount, using exact decimal arithmetic for whole cents.

    Only sub-cent remainders and values that overflow the decimal are summed in floating point, so
    the total of typical amounts does not depend on row order or partitioning.
    """
    decimal_amount = f"coalesce(try_cast({amount} AS decimal(18,2)), 0)"
    return expr(
        f"coalesce(double(sum({decimal_amount})) + sum({amount} - double({decimal_amount})), 0)"
    )
