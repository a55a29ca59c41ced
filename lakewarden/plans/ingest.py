"""Ingest a JSON feed as raw and masked copies, and summarise it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakewarden.lake import Lake, Run
from lakewarden.operators.masking import mask_records
from lakewarden.operators.summaries import (
    severe_events,
    summarise_adverse_events,
    summarise_claims,
)
from lakewarden.plans import audit
from lakewarden.session import cached, repartition_small_scan, run_concurrently
from lakewarden.sources import feeds
from lakewarden.sources.feeds import CLAIM_FEED, EVENT_FEED, Feed
from lakewarden.sources.sinks import write_batch

# Reports to build for each feed. The summary must come first, as `ingest_feed` returns it.
REPORTS = {
    CLAIM_FEED.name: {"summary": summarise_claims},
    EVENT_FEED.name: {
        "summary": summarise_adverse_events,
        "severe_events": severe_events,
    },
}


def landing_folders(lake: Lake, feed: Feed, subpath: str) -> tuple[str, str]:
    """Return the feed's landing paths in the raw zone and the processed zone."""
    table = feed.table
    return (
        lake.raw_path(table.domain, table.name, subpath),
        lake.processed_path(table.domain, table.name, "processed", subpath),
    )


def landed_datasets(lake: Lake, feed: Feed, subpath: str) -> list[dict]:
    folders = zip(landing_folders(lake, feed, subpath), ("raw", "processed"))
    return [
        audit.dataset(folder, zone_name, "json", feed.table)
        for folder, zone_name in folders
    ]


def quarantine_unreadable(
    parsed: DataFrame, feed: Feed, lake: Lake, batch: str
) -> DataFrame:
    """Quarantine unreadable documents with their raw text, so they can be requested again."""
    path = lake.quarantine_path(feed.name, "documents")
    return write_batch(feeds.get_unreadable_documents(parsed), path, batch)


def ingest_feed(documents: DataFrame, feed: Feed, lake: Lake, run: Run) -> DataFrame:
    """Write every record unchanged to the raw zone and masked to the processed zone.

    Both copies are written as JSON Lines under the run's timestamp and tagged. The feed's reports
    are stored in the control area, and its summary is returned. Documents are parsed only once.
    """
    spark = documents.sparkSession
    batch = f"{run.id}-{feed.name}"
    subpath = f"{run.stamp}/{feed.table.name}.json"
    raw_path, processed_path = landing_folders(lake, feed, subpath)
    with cached(feeds.parse_documents(repartition_small_scan(documents))) as parsed:
        records = feeds.get_readable_records(parsed)
        masked = mask_records(
            records, feed.table.personal, lake.mask_salt, lake.mask_length
        )
        typed = feeds.with_typed_fields(records, feed)
        report_writers = [
            lambda name=name, build_report=build_report: write_batch(
                build_report(typed), lake.control_path(feed.name, name), batch
            )
            for name, build_report in REPORTS[feed.name].items()
        ]
        feeds.write_records(records, raw_path)
        summary, *_ = run_concurrently(
            spark,
            *report_writers,
            lambda: feeds.write_records(masked, processed_path),
            lambda: quarantine_unreadable(parsed, feed, lake, batch),
            lambda: audit.tag_datasets(
                spark, lake, run, landed_datasets(lake, feed, subpath), batch
            ),
        )
    return summary
