"""Summary counts and totals reported after a load, extract or ingest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, when

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.money import float_total
from lakewarden.functions.rules import is_severe
from lakewarden.schemas import TABLES


def aggregate_grouping_sets(
    df: DataFrame, groupings: Mapping[str, Sequence[str]], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate `df` overall and by each of `groupings`, labelled in the `breakdown` column.

    Grouping sets replicate each input row once per set, so `df` should be pre-aggregated. They also
    return no grand total for empty input, so a placeholder row is added to guarantee one. The
    placeholder does not appear in the other breakdowns.
    """
    keys = list(
        dict.fromkeys(key for grouping in groupings.values() for key in grouping)
    )
    breakdown = lit("all")
    for name, grouping in groupings.items():
        grouping_id = int("".join("0" if key in grouping else "1" for key in keys), 2)
        breakdown = when(F.grouping_id() == grouping_id, name).otherwise(breakdown)
    placeholder_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        "true AS is_blank"
    )
    return (
        df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupingSets([[], *map(list, groupings.values())], *keys)
        .agg(
            *alias_columns(breakdown=breakdown, has_rows="bool_or(is_blank IS NULL)"),
            *agg_exprs,
        )
        .filter("has_rows OR breakdown = 'all'")
        .drop("has_rows")
    )


def summarise_claims(records: DataFrame) -> DataFrame:
    """Return record counts and claimed amounts (`exposure`) overall, by status and by claim type."""
    aggregated_df = records.groupBy("status", "claim_type").agg(
        *alias_columns(records="count(*)", exposure=float_total("amount_claimed"))
    )
    agg_exprs = alias_columns(
        records="coalesce(sum(records), 0)", exposure=float_total("exposure")
    )
    return _aggregate_by_dimension(aggregated_df, ["status", "claim_type"], agg_exprs)


def summarise_adverse_events(records: DataFrame) -> DataFrame:
    """Return total and severe record counts overall, by severity and by drug."""
    aggregated_df = records.groupBy("severity", "drug_name").agg(
        *alias_columns(records="count(*)", severe=count_if(is_severe()))
    )
    agg_exprs = alias_columns(
        records="coalesce(sum(records), 0)", severe_records="coalesce(sum(severe), 0)"
    )
    return _aggregate_by_dimension(aggregated_df, ["severity", "drug_name"], agg_exprs)


def severe_events(records: DataFrame) -> DataFrame:
    """Return the event ID, source file and position of each severe record, for follow-up."""
    return records.filter(is_severe()).select("file_id", "record_pos", "event_id")


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each source table, plus a grand total."""
    counts = (
        df.selectExpr(
            f"'{TABLES[name].qualified_name}' AS name", "count(*) AS row_count"
        )
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, counts)
        .rollup("name")
        .agg(F.sum("row_count").alias("row_count"))
        .selectExpr("coalesce(name, 'total') AS source_table", "row_count")
    )


def _aggregate_by_dimension(
    df: DataFrame, dimensions: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    dimensions_sql = ", ".join(dimensions)
    return aggregate_grouping_sets(
        df, {name: [name] for name in dimensions}, agg_exprs
    ).selectExpr(
        "breakdown AS dimension",
        f"coalesce({dimensions_sql}) AS label",
        f"* EXCEPT (breakdown, {dimensions_sql})",
    )
