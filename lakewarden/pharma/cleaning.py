"""Duplicate case detection and fuzzy matching of misspelt drug names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.text import normalize_text
from lakewarden.operators.joins import lookup
from lakewarden.operators.spelling import fuzzy_match_names
from lakewarden.sources.storage import materialize

CASE_MATCH_COLUMNS = (
    "report_date",
    "patient_age_group",
    "patient_gender",
    "country",
    "adverse_event_type",
)


def find_duplicate_cases(events: DataFrame) -> DataFrame:
    """Return reports that match another report on `CASE_MATCH_COLUMNS`, drug and full narrative.

    Cases are keyed by the SHA-256 hash of those values to avoid shuffling the narratives.
    """
    match_key = struct(
        *CASE_MATCH_COLUMNS,
        *alias_columns(
            drug=normalize_text("drug_name"), story=normalize_text("narrative")
        ),
    )
    reports = materialize(
        events.filter("trim(narrative) <> ''").select(
            "event_id", "severity", sha2(to_json(match_key), 256).alias("digest")
        )
    )
    cases = reports.groupBy("digest").agg(
        *alias_columns(
            case_id="min(event_id)",
            case_reports="count(*)",
            severity_conflict="min(severity) <> max(severity)",
        )
    )
    duplicate_cases = cases.filter("case_reports > 1")
    duplicate_reports = lookup(
        reports, duplicate_cases, ["digest"], spread_by=["event_id"], how="inner"
    )
    return duplicate_reports.drop("digest", "severity")


def resolve_names(
    events: DataFrame, drugs: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find the closest catalogue drug name for each report without a known NDC code."""
    unmatched_events = lookup(
        events, drugs.select("ndc_code"), ["ndc_code"], ["event_id"], how="left_anti"
    )
    reported_names = unmatched_events.select(
        "event_id", normalize_text("drug_name").alias("name")
    )
    catalogue = drugs.select(normalize_text("drug_name").alias("name")).distinct()
    matches = fuzzy_match_names(
        reported_names.select("name").distinct(), catalogue, max_distance
    )
    return lookup(reported_names, matches, ["name"], spread_by=["event_id"]).selectExpr(
        "event_id", "name AS reported_name", "matched_name", "edit_distance"
    )
