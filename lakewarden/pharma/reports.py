"""Adverse event counts by drug, drug class and concomitant medication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, transform

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.rules import is_ongoing, is_severe
from lakewarden.functions.text import normalize_text, lower_case
from lakewarden.operators.joins import lookup
from lakewarden.operators.ranking import last_per_key
from lakewarden.sources.storage import materialize


def compute_monthly_trends(events: DataFrame, drugs: DataFrame) -> DataFrame:
    """Count reports per drug class and month, with the severe share and previous month's count."""
    period_columns = alias_columns(
        report_year="year(report_date)", report_month="month(report_date)"
    )
    monthly_counts = events.groupBy("ndc_code", *period_columns).agg(
        *alias_columns(
            reports="count(*)",
            severe=count_if(is_severe()),
            ongoing=count_if(is_ongoing()),
        )
    )
    previous_month_window = """PARTITION BY drug_class ORDER BY report_year * 12 + report_month
                      RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    drug_classes = drugs.select(
        "ndc_code", lower_case("drug_class").alias("drug_class")
    )
    return (
        monthly_counts.join(drug_classes, "ndc_code", "left")
        .groupBy("drug_class", "report_year", "report_month")
        .agg(
            *alias_columns(
                reports="sum(reports)",
                severe_reports="sum(severe)",
                ongoing_reports="sum(ongoing)",
            )
        )
        .selectExpr(
            "*",
            "severe_reports / reports AS severe_share",
            f"coalesce(sum(reports) OVER ({previous_month_window}), 0) AS previous_reports",
        )
    )


def build_safety_profiles(events: DataFrame, drugs: DataFrame) -> DataFrame:
    """Return report counts, report date range and most frequent reaction per catalogue drug."""
    reaction_stats = events.groupBy("ndc_code", "adverse_event_type").agg(
        *alias_columns(
            n="count(*)",
            severe=count_if(is_severe()),
            ongoing=count_if(is_severe() & is_ongoing()),
            first="min(report_date)",
            last="max(report_date)",
        )
    )
    drug_stats = reaction_stats.groupBy("ndc_code").agg(
        *alias_columns(
            reports="sum(n)",
            severe_reports="sum(severe)",
            severe_ongoing="sum(ongoing)",
            first_report="min(first)",
            last_report="max(last)",
            top_event_type="""min_by(adverse_event_type, struct(-n, adverse_event_type))
                              FILTER (WHERE adverse_event_type IS NOT NULL)""",
        )
    )
    return (
        drugs.select("ndc_code", "manufacturer")
        .join(drug_stats, "ndc_code", "left")
        .fillna(0, ["reports", "severe_reports", "severe_ongoing"])
    )


def find_comedications(records: DataFrame) -> DataFrame:
    """Count reports per suspected drug and comedication, using each event's latest feed record."""
    event_records = records.filter("event_id IS NOT NULL").select(
        "event_id",
        *alias_columns(
            origin="struct(received_at, file_id, record_pos)",
            drug=normalize_text("drug_name"),
            is_severe=is_severe(),
            others=transform(
                "concomitant_medications", lambda name: normalize_text(name)
            ),
        ),
    )
    comedications_expr = (
        "array_except(array_compact(coalesce(others, array())), array(drug, ''))"
    )
    # Append a null sentinel to compute per-drug totals in the same pass as the pair counts.
    counts = materialize(
        last_per_key(event_records, ["event_id"], ["origin"])
        .filter("drug <> ''")
        .withColumn(
            "comedication", expr(f"explode(array_append({comedications_expr}, NULL))")
        )
        .groupBy("drug", "comedication")
        .agg(*alias_columns(reports="count(*)", severe_reports="count_if(is_severe)"))
    )
    drug_totals = counts.filter("comedication IS NULL").selectExpr(
        "drug", "reports AS drug_reports"
    )
    pair_counts = counts.filter("comedication IS NOT NULL")
    return lookup(
        pair_counts, drug_totals, ["drug"], spread_by=["comedication"]
    ).selectExpr("* EXCEPT (drug_reports)", "reports / drug_reports AS share_of_drug")
