"""Privacy checks that assess how well PII is protected. Results never contain plaintext names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, explode, expr, lit, sha2, unhex

from lakewarden.functions.columns import declared_column_names, alias_columns
from lakewarden.functions.keys import is_parquet
from lakewarden.functions.masking import mask
from lakewarden.operators.joins import fits_broadcast, lookup
from lakewarden.session import repartition_small_scan
from lakewarden.sources.objects import count_text_values
from lakewarden.sources.storage import materialize
from lakewarden.sources.tables import create_single_partition_df

# Attributes that, along with the report year, an outsider could use to re-identify a patient.
PATIENT_QUASI_IDENTIFIERS = (
    "patient_age_group",
    "patient_gender",
    "country",
    "drug_name",
)


def find_unmasked_names(objects: DataFrame, names: DataFrame) -> DataFrame:
    """Find string columns not configured for masking that contain a value from `names`.

    `names` must have a single column. The join key is the SHA-256 hash of each value, which avoids
    shuffling names or long strings.
    """
    digest = unhex(sha2("text", 256)).alias("digest")
    name_digests = names.toDF("text").filter("text <> ''").distinct().select(digest)
    masked_columns = declared_column_names(lambda table: table.name_columns)
    value_counts = (
        count_text_values(repartition_small_scan(objects.filter(is_parquet())))
        .filter(~array_contains(masked_columns, col("column_name")))
        .select("object_key", "column_name", "occurrences", "file_rows", digest)
    )
    if not fits_broadcast(name_digests):
        # Materialize so that skewed-key detection does not decode every file a second time.
        value_counts = materialize(value_counts)
    return (
        lookup(
            value_counts,
            name_digests,
            ["digest"],
            spread_by=["object_key"],
            how="left_semi",
        )
        .groupBy("object_key", "column_name")
        .agg(
            *alias_columns(matching_rows="sum(occurrences)", file_rows="max(file_rows)")
        )
    )


def find_mask_collisions(
    tables_by_column: Mapping[str, DataFrame], lengths: Sequence[int] = (4, 6, 8, 12)
) -> DataFrame:
    """Count the distinct values whose masks collide, per column and mask length."""
    value_dfs = (
        df.selectExpr(f"'{name}' AS column_name", f"{name} AS value").dropna()
        for name, df in tables_by_column.items()
    )
    mask_counts = (
        reduce(DataFrame.unionByName, value_dfs)
        .distinct()
        .withColumn("longest", mask("value", length=max(lengths)))
        .withColumn("mask_length", explode(lit(list(lengths))))
        .groupBy(
            "column_name", "mask_length", expr("left(longest, mask_length) AS mask")
        )
        .count()
        .drop("mask")
    )
    # Add zero counts so that empty tables still appear in the result.
    zero_counts = [
        {"column_name": c, "mask_length": n, "count": 0}
        for c in tables_by_column
        for n in lengths
    ]
    return (
        mask_counts.unionByName(
            create_single_partition_df(
                mask_counts.sparkSession, zero_counts, mask_counts.schema.toDDL()
            )
        )
        .groupBy("column_name", "mask_length")
        .agg(
            *alias_columns(
                distinct_values="sum(count)",
                distinct_masks="count_if(count > 0)",
                colliding_values="sum(if(count > 1, count, 0))",
            )
        )
    )


def assess_reidentification_risk(
    events: DataFrame, min_group_size: int = 5
) -> DataFrame:
    """Compute each report's k-anonymity (group size) and l-diversity (distinct event types).

    Reports are grouped by `PATIENT_QUASI_IDENTIFIERS` and report year. Those in a group smaller
    than `min_group_size` are flagged as at risk.
    """
    # Use a struct as the join key so that its fields are compared null-safely.
    join_key_sql = f"struct({', '.join(PATIENT_QUASI_IDENTIFIERS)}, year(report_date) AS report_year) AS traits"
    reports = events.selectExpr("event_id", "adverse_event_type", join_key_sql)
    group_stats = reports.groupBy("traits").agg(
        *alias_columns(
            group_size="count(*)", distinct_types="count(DISTINCT adverse_event_type)"
        )
    )
    return lookup(reports, group_stats, ["traits"], spread_by=["event_id"]).selectExpr(
        "event_id",
        "group_size",
        "distinct_types",
        f"group_size < {min_group_size} AS at_risk",
    )
