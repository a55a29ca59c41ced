"""Streaming ingestion of JSON documents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.money import float_total
from lakewarden.functions.rules import is_high_value
from lakewarden.lake import Run
from lakewarden.operators.constraints import DATE_PATTERN
from lakewarden.operators.masking import mask_records
from lakewarden.operators.merge import get_rows_to_insert
from lakewarden.plans import audit, ingest
from lakewarden.schemas import ADVERSE_EVENTS, NOW
from lakewarden.session import cached, repartition_small_scan, run_concurrently
from lakewarden.sources import feeds
from lakewarden.sources.feeds import CLAIM_FEED, EVENT_FEED
from lakewarden.sources.sinks import (
    RangePartitionedTable,
    get_batch_path,
    read_batches,
    write_batch,
)
from lakewarden.sources.storage import archive_existing_output
from lakewarden.sources.tables import create_single_partition_df
from lakewarden.streaming.ledgers import IncrementalTable
from lakewarden.streaming.runner import Stream

log = logging.getLogger(__name__)

DAILY_CLAIMS = IncrementalTable(
    "received_date date, status string, records bigint, exposure double, high_value_records bigint",
    {"records": "sum", "exposure": "sum", "high_value_records": "sum"},
)


def ingest_claims(stream: Stream, documents: DataFrame) -> StreamingQuery:
    """Write raw and masked claim records per micro-batch and update the `DAILY_CLAIMS` totals."""
    lake = stream.lake
    pii_fields = CLAIM_FEED.table.personal

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_name = stream.batch(batch_id)
        relative_path = f"stream/{batch_name}/{CLAIM_FEED.table.name}.json"
        raw_path, processed_path = ingest.landing_folders(
            lake, CLAIM_FEED, relative_path
        )
        datasets = ingest.landed_datasets(lake, CLAIM_FEED, relative_path)
        for output_path in (raw_path, processed_path):
            archive_existing_output(spark, output_path)
        with cached(
            feeds.parse_documents(repartition_small_scan(batch_df))
        ) as parsed_df:
            records = feeds.get_readable_records(parsed_df)
            masked_df = mask_records(
                records, pii_fields, lake.mask_salt, lake.mask_length
            )
            feeds.write_records(records, raw_path)
            run_concurrently(
                spark,
                lambda: feeds.write_records(masked_df, processed_path),
                lambda: ingest.quarantine_unreadable(
                    parsed_df, CLAIM_FEED, lake, batch_name
                ),
                lambda: audit.tag_datasets(spark, lake, Run(), datasets, batch_name),
                lambda: DAILY_CLAIMS.update(
                    stream, _aggregate_daily_totals(records), batch_id
                ),
            )

    return stream.start(documents, process_batch)


def insert_events(
    stream: Stream, documents: DataFrame, target: RangePartitionedTable
) -> StreamingQuery:
    """Append events not yet in `target`, along with their source `file_id` and `record_pos`.

    The first valid record for each event is kept, assuming documents arrive in `file_id` order.
    Out-of-order documents are still inserted, and are listed under the stream's ``out_of_order``
    path. Inserts are idempotent: replaying a batch adds no rows.
    """
    lake = stream.lake
    quarantine_path = lake.quarantine_path(EVENT_FEED.name, "records")
    is_valid = " AND ".join(
        f"{field.name} IS NOT NULL"
        for field in ADVERSE_EVENTS.fields
        if not field.nullable
    )
    columns = ADVERSE_EVENTS.columns
    lineage_columns = ["file_id", "record_pos"]
    text_if_invalid = f"if({is_valid}, NULL, record_text) AS record_text"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = stream.batch(batch_id)
        observation = Observation()
        # Cast records once for all outputs. Only quarantined records keep their raw JSON.
        typed_df = _cast_to_event_schema(
            feeds.parse_documents(repartition_small_scan(batch_df))
        ).selectExpr(
            "* EXCEPT (record, record_text, concomitant_medications)", text_if_invalid
        )
        with cached(typed_df) as parsed_df:
            observed_df = parsed_df.drop(*columns).observe(
                observation, F.max("file_id").alias("highest")
            )
            ingest.quarantine_unreadable(observed_df, EVENT_FEED, lake, batch_name)
            file_ids = parsed_df.select("file_id").distinct()
            max_file_id = observation.get["highest"]
            events = feeds.get_readable_records(parsed_df, columns)
            valid_df = events.filter(is_valid).select(*columns, *lineage_columns)
            invalid_df = events.filter(f"NOT ({is_valid})").selectExpr(
                *lineage_columns, "record_text record"
            )
            existing_df = target.read(near=valid_df)
            run_concurrently(
                batch_df.sparkSession,
                lambda: target.append(
                    get_rows_to_insert(
                        valid_df, existing_df, "event_id", lineage_columns
                    )
                ),
                lambda: write_batch(invalid_df, quarantine_path, batch_name),
                lambda: _check_document_order(stream, file_ids, max_file_id, batch_id),
            )

    return stream.start(documents, process_batch)


def _check_document_order(
    stream: Stream, file_ids: DataFrame, max_file_id: int | None, batch_id: int
) -> None:
    """Report out-of-order documents and update the `file_id` high-water mark."""
    spark = file_ids.sparkSession
    batch_name = stream.batch(batch_id)
    high_water_mark = create_single_partition_df(
        spark, [{"file_id": max_file_id}], "file_id bigint"
    )
    if batch_id > 0:
        previous_path = get_batch_path(
            stream.path("latest"), stream.batch(batch_id - 1)
        )
        previous_max = read_batches(spark, previous_path, "file_id bigint").select(
            "file_id"
        )
        out_of_order_df = file_ids.withColumn(
            "came_after", previous_max.scalar()
        ).filter("file_id < came_after")
        if count := write_batch(
            out_of_order_df, stream.path("out_of_order"), batch_name
        ).count():
            log.warning("%d documents of %s came after a later one", count, batch_name)
        high_water_mark = high_water_mark.union(previous_max).selectExpr(
            "max(file_id) AS file_id"
        )
    write_batch(high_water_mark, stream.path("latest"), batch_name)


def _aggregate_daily_totals(records: DataFrame) -> DataFrame:
    return (
        feeds.with_typed_fields(records, CLAIM_FEED)
        .groupBy(expr("date(received_at) AS received_date"), "status")
        .agg(
            *alias_columns(
                records="count(*)",
                exposure=float_total("amount_claimed"),
                high_value_records=count_if(is_high_value()),
            )
        )
    )


def _cast_to_event_schema(records: DataFrame) -> DataFrame:
    """Cast feed records to the table's types and apply its defaults. Invalid dates become null."""
    defaults = {
        field.name: expr(
            f"if(map_contains_key(record, '{field.name}'), {field.name}, '{field.default}')"
        )
        for field in ADVERSE_EVENTS.fields
        if field.default not in (None, NOW)
    }
    report_date = rf"if(report_date RLIKE r'\A{DATE_PATTERN}\z', try_cast(report_date AS date), NULL)"
    return feeds.with_typed_fields(records, EVENT_FEED).withColumns(
        {**defaults, "report_date": expr(report_date), "created_at": col("received_at")}
    )
