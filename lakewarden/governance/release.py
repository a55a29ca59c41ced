"""Publish k-anonymized adverse events for external use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.text import normalize_text
from lakewarden.lake import Lake, Run
from lakewarden.operators.joins import lookup
from lakewarden.schemas import ADVERSE_EVENTS
from lakewarden.sources import storage
from lakewarden.sources.sinks import write_batch

# Each generalization level suppresses one more quasi-identifier, starting from the last.
QUASI_IDENTIFIERS = (
    "drug",
    "report_year",
    "patient_age_group",
    "patient_gender",
    "country",
)
GENERALIZATION_LEVELS = (1, 2, 3)
SUPPRESSED_VALUE = "*"
SENSITIVE_ATTRIBUTES = ("adverse_event_type", "severity", "outcome")


def generalize(events: DataFrame, least_group: int = 5) -> DataFrame:
    """Assign each report a `release_level` and suppress its `QUASI_IDENTIFIERS` accordingly.

    A report gets the lowest level at which its equivalence class has at least `least_group`
    reports not already assigned to a lower level. If no level qualifies, its level is null. A null
    quasi-identifier is treated as a regular value.

    Levels are computed from the counts of distinct combinations, so reports are joined only once.
    """
    derived_columns = alias_columns(
        drug=normalize_text("drug_name"), report_year="year(report_date)"
    )
    quasi_ids = struct(
        *derived_columns, *QUASI_IDENTIFIERS[len(derived_columns) :]
    ).alias("traits")
    reports = events.select("event_id", quasi_ids, *SENSITIVE_ATTRIBUTES)
    groups = reports.groupBy("traits").count()
    groups = groups.withColumn(
        "release_level", expr(f"if(count >= {least_group}, 0, NULL)")
    )
    output_exprs = {name: f"traits.{name}" for name in QUASI_IDENTIFIERS}
    for level in GENERALIZATION_LEVELS:
        partition_keys = ", ".join(
            f"traits.{name}" for name in QUASI_IDENTIFIERS[:-level]
        )
        unassigned_count = f"sum(if(release_level IS NULL, count, 0)) OVER (PARTITION BY {partition_keys})"
        level_expr = f"coalesce(release_level, if({unassigned_count} >= {least_group}, {level}, NULL))"
        groups = groups.withColumn("release_level", expr(level_expr))
        name = QUASI_IDENTIFIERS[-level]
        output_exprs[name] = (
            f"if(release_level >= {level}, '{SUPPRESSED_VALUE}', traits.{name})"
        )
    levels = storage.materialize(groups.drop("count"))
    return lookup(reports, levels, ["traits"], spread_by=["event_id"]).select(
        "event_id",
        "release_level",
        *alias_columns(**output_exprs),
        *SENSITIVE_ATTRIBUTES,
    )


def release_folder(lake: Lake, run: Run) -> str:
    return lake.processed_path(ADVERSE_EVENTS.domain, "releases", run.id)


def release_events(
    events: DataFrame, lake: Lake, run: Run, least_group: int = 5
) -> DataFrame:
    """Write the generalized reports to `release_folder` and return them with their `event_id`.

    The release excludes IDs and is published only after the written rows pass `check_k_anonymity`.
    IDs of withheld reports are written to the ``withheld_reports`` control table.
    """
    reports = storage.materialize(generalize(events, least_group))
    released = reports.filter("release_level IS NOT NULL")
    withheld = reports.filter("release_level IS NULL").select("event_id")
    with storage.replacing(
        events.sparkSession, release_folder(lake, run)
    ) as staging_path:
        check_k_anonymity(
            storage.store(released.drop("event_id"), staging_path), least_group
        )
        write_batch(withheld, lake.control_path("withheld_reports"), run.id)
    return released


def check_k_anonymity(release: DataFrame, least_group: int) -> None:
    """Raise ValueError if any `QUASI_IDENTIFIERS` combination has fewer than `least_group` rows."""
    if (
        violation_count := release.groupBy(*QUASI_IDENTIFIERS)
        .count()
        .filter(col("count") < least_group)
        .count()
    ):
        raise ValueError(
            f"{violation_count} combinations of traits have fewer than {least_group} reports"
        )
