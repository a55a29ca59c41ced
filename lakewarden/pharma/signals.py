"""Safety signal detection: drug-reaction disproportionality and weekly report spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.rules import is_severe
from lakewarden.functions.text import normalize_text
from lakewarden.functions.times import week_start
from lakewarden.operators.joins import lookup
from lakewarden.pharma.prior import fit_prior_strength
from lakewarden.sources.storage import materialize

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def count_reactions(events: DataFrame) -> DataFrame:
    """The `reports` per `drug` and `adverse_event_type`, stored since it is read often."""
    labelled_events = events.filter("adverse_event_type IS NOT NULL")
    grouped_events = labelled_events.groupBy(
        normalize_text("drug_name").alias("drug"), "adverse_event_type"
    )
    return materialize(grouped_events.agg(*alias_columns(reports="count(*)")))


def compute_reporting_ratios(events: DataFrame, min_reports: int = 3) -> DataFrame:
    """Compute the proportional reporting ratio (PRR) of each drug-reaction pair.

    A pair is a signal if the lower bound of its 95% confidence interval exceeds 1. The PRR is null
    if no other drug has the reaction. See Evans, Waller and Davis (2001) for the PRR definition.
    """
    counts = count_reactions(events)
    contingency_df = _with_marginal_totals(
        counts.filter(col("reports") >= min_reports), counts
    ).selectExpr(
        "*",
        "nullif(type_reports - reports, 0) AS elsewhere",
        "nullif(all_reports - drug_reports, 0) AS other_reports",
    )
    variance_expr = "1 / reports - 1 / drug_reports + 1 / elsewhere - 1 / other_reports"
    return contingency_df.selectExpr(
        "drug",
        "adverse_event_type",
        "reports",
        "(reports / drug_reports) / (elsewhere / other_reports) AS prr",
        f"prr * exp(-{Z_95} * sqrt({variance_expr})) AS prr_low",
        "coalesce(prr_low > 1, false) AS is_signal",
    )


def compute_shrinkage_ratios(events: DataFrame) -> DataFrame:
    """Compute observed/expected ratios, shrunk towards 1 by a gamma prior fitted to all pairs."""
    counts = count_reactions(events)
    pairs = materialize(
        _with_marginal_totals(counts, counts).selectExpr(
            "drug",
            "adverse_event_type",
            "reports",
            "double(drug_reports) * type_reports / all_reports AS expected",
        )
    )
    prior_strength = fit_prior_strength(
        pairs, rows="drug", columns="adverse_event_type"
    )
    return pairs.withColumn("prior_strength", lit(prior_strength)).selectExpr(
        "*", "(reports + prior_strength) / (expected + prior_strength) AS shrunk_ratio"
    )


def detect_weekly_spikes(
    events: DataFrame,
    lookback_weeks: int = 8,
    spike_factor: int = 3,
    min_reports: int = 3,
) -> DataFrame:
    """Return weeks in which a drug's report count is at least `spike_factor` times its baseline.

    The baseline is the mean weekly count over the preceding `lookback_weeks`.
    """
    lookback_window = f"""PARTITION BY drug ORDER BY unix_date(week_start)
                       RANGE BETWEEN {7 * lookback_weeks} PRECEDING AND 7 PRECEDING"""
    return (
        events.groupBy(
            *alias_columns(
                drug=normalize_text("drug_name"), week_start=week_start("report_date")
            )
        )
        .agg(*alias_columns(reports="count(*)", severe_reports=count_if(is_severe())))
        .selectExpr(
            "drug",
            "week_start",
            "reports",
            f"coalesce(sum(reports) OVER ({lookback_window}), 0) AS prior_reports",
            "severe_reports",
        )
        .filter(
            f"reports >= {min_reports} AND {lookback_weeks} * reports >= {spike_factor} * prior_reports"
        )
    )


def _with_marginal_totals(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `drug_reports`, `type_reports` and `all_reports`, computed from `counts`, to `pairs`."""
    drug_totals = counts.groupBy("drug").agg(
        *alias_columns(drug_reports="sum(reports)")
    )
    type_totals = counts.groupBy("adverse_event_type").agg(
        *alias_columns(type_reports="sum(reports)")
    )
    pairs = lookup(pairs, drug_totals, ["drug"], spread_by=["adverse_event_type"])
    pairs = lookup(pairs, type_totals, ["adverse_event_type"], spread_by=["drug"])
    return pairs.withColumn("all_reports", counts.agg(F.sum("reports")).scalar())
