"""Entry points that run the drug-safety reports and models on a directory of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewarden.lake import Run
from lakewarden.pharma import cleaning, models, reports, signals
from lakewarden.session import repartition_small_scan
from lakewarden.sources.feeds import EVENT_FEED, read_records
from lakewarden.sources.storage import create_scratch_lake
from lakewarden.sources.tables import read_table, read_tables

TRAINING_CUTOFF = date(2025, 7, 1)


def adverse_event_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly report counts and the share of severe reports per drug class."""
    return reports.compute_monthly_trends(
        *read_tables(spark, data_dir, "adverse_events", "drugs")
    )


def drug_safety_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report counts, reporting period and most frequent reaction per catalogue drug."""
    return reports.build_safety_profiles(
        *read_tables(spark, data_dir, "adverse_events", "drugs")
    )


def comedication_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concomitant medications reported with each suspected drug in the JSON feed."""
    documents = repartition_small_scan(read_table(spark, data_dir, EVENT_FEED.name))
    return reports.find_comedications(read_records(documents, EVENT_FEED))


def duplicate_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that describe the same case under different IDs."""
    return cleaning.find_duplicate_cases(read_table(spark, data_dir, "adverse_events"))


def resolve_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each report without a known NDC code to a catalogue name within edit distance 2."""
    return cleaning.resolve_names(
        *read_tables(spark, data_dir, "adverse_events", "drugs")
    )


def drug_event_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportional reporting ratio of drug-reaction pairs with at least three reports."""
    return signals.compute_reporting_ratios(
        read_table(spark, data_dir, "adverse_events")
    )


def drug_signal_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed/expected ratios per drug and reaction, shrunk so rare pairs don't dominate."""
    return signals.compute_shrinkage_ratios(
        read_table(spark, data_dir, "adverse_events")
    )


def weekly_report_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weeks in which a drug's report count is at least three times its trailing average."""
    return signals.detect_weekly_spikes(read_table(spark, data_dir, "adverse_events"))


def severity_triage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each report dated on or after `TRAINING_CUTOFF` is severe."""
    events = read_table(spark, data_dir, "adverse_events")
    return models.score_severity(
        events, TRAINING_CUTOFF, create_scratch_lake(spark), Run()
    )


def event_type_coding_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the reaction type from the narrative for unlabelled and newer reports."""
    events = repartition_small_scan(read_table(spark, data_dir, "adverse_events"))
    return models.classify_event_types(
        events, TRAINING_CUTOFF, create_scratch_lake(spark), Run()
    )


def drug_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drugs with at least ten reports into up to eight clusters by reaction profile."""
    events = read_table(spark, data_dir, "adverse_events")
    return models.cluster_drugs(events, create_scratch_lake(spark), Run())
