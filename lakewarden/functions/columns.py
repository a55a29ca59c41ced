"""Small helpers for writing projections and aggregates."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lakewarden.schemas import TABLES, Table


def to_column(value: Column | str) -> Column:
    """Parse a string as a SQL expression, or return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def alias_columns(**values: Column | str) -> list[Column]:
    """Alias columns or SQL expressions by keyword: ``agg(*alias_columns(runs="count(*)"))``."""
    return [to_column(value).alias(name) for name, value in values.items()]


def declared_column_names(selector: Callable[[Table], Iterable[str]]) -> Column:
    """Return the column names `selector` yields for the row's `table_name` (empty if unknown)."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN array({', '.join(map(repr, selector(table)))})"
        for name, table in TABLES.items()
    )
    return expr(f"CASE table_name {when_clauses} ELSE array() END")
