"""Monitor file deliveries: track notifications per object and match arrivals to job runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from lakewarden.functions.columns import alias_columns
from lakewarden.functions.keys import is_arrival
from lakewarden.functions.times import seconds_between
from lakewarden.operators.joins import lookup
from lakewarden.operators.ordered import OrderedGroups, after
from lakewarden.sources.notifications import announced_objects
from lakewarden.streaming.ledgers import IncrementalTable, store_batch_and_read_history
from lakewarden.streaming.runner import Stream

DELIVERY_REGISTRY = IncrementalTable(
    "bucket_name string, object_key string, deliveries bigint, announcements bigint, "
    "first_sent_at timestamp_ntz, last_sent_at timestamp_ntz",
    {
        "deliveries": "sum",
        "announcements": "sum",
        "first_sent_at": "min",
        "last_sent_at": "max",
    },
)

RUN_MATCHES = IncrementalTable(
    "notification_id bigint, object_key string, sent_at timestamp_ntz, "
    "run struct<at:timestamp_ntz,run_id:string>",
    {"run": "min"},
)


def keep_register(stream: Stream, notifications: DataFrame) -> StreamingQuery:
    """Maintain `DELIVERY_REGISTRY`: total deliveries and distinct notifications per object."""
    dedup_keys = ["bucket_name", "object_key", "notification_id", "sent_at"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_counts = batch_df.groupBy(*dedup_keys).count()
        current_df, history_df = store_batch_and_read_history(
            stream, delivery_counts, batch_id, time="sent_at"
        )
        changes = (
            current_df.join(
                history_df.select(*dedup_keys)
                .distinct()
                .withColumn("is_repeat", lit(True)),
                dedup_keys,
                "left",
            )
            .groupBy("bucket_name", "object_key")
            .agg(
                *alias_columns(
                    deliveries="sum(count)",
                    announcements="count_if(is_repeat IS NULL)",
                    first_sent_at="min(sent_at)",
                    last_sent_at="max(sent_at)",
                )
            )
        )
        DELIVERY_REGISTRY.update(stream, changes, batch_id)

    records = announced_objects(notifications).dropna(
        subset=["bucket_name", "object_key"]
    )
    return stream.start(records, process_batch)


def match_runs(
    stream: Stream,
    notifications: DataFrame,
    job_runs: DataFrame,
    patience: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Match each arrival to the earliest run for its file that started within `patience`.

    Either stream can be arbitrarily late: an arrival is stored as unmatched, and its match is
    updated when a better run arrives. A stream-stream join would have to drop late rows, and
    would pair every arrival of a file with every run for that file.
    """
    arrivals = announced_objects(notifications).filter(is_arrival(stream.lake.env))
    runs = job_runs.selectExpr("source_key AS object_key", "started_on AS at", "run_id")
    events = arrivals.selectExpr(
        "object_key", "sent_at AS at", "notification_id"
    ).unionByName(runs.filter(is_arrival(stream.lake.env)), allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_df, history_df = store_batch_and_read_history(
            stream, batch_df.distinct(), batch_id, "at", margin=patience
        )
        batch_keys = current_df.select("object_key").distinct()
        matching_history = lookup(
            history_df,
            batch_keys,
            ["object_key"],
            spread_by=history_df.columns,
            how="left_semi",
        )
        RUN_MATCHES.update(
            stream,
            _join_next_runs(current_df.unionByName(matching_history), patience),
            batch_id,
        )

    return stream.start(events, process_batch)


def read_run_matches(spark: SparkSession, stream: Stream) -> DataFrame:
    """Return each arrival with its `run_id` and `wait_seconds`, both null while it is unmatched."""
    return RUN_MATCHES.read(spark, stream).select(
        "notification_id",
        "object_key",
        "sent_at",
        "run.run_id",
        seconds_between("sent_at", "run.at").alias("wait_seconds"),
    )


def _join_next_runs(events: DataFrame, patience: timedelta) -> DataFrame:
    """As-of join each arrival to the next run. On ties, the arrival's null `run_id` sorts first."""
    ordered_groups = OrderedGroups(["object_key"], ["at", "run_id", "notification_id"])
    return (
        ordered_groups.scan(
            events, run=after(F.min, "if(run_id IS NULL, NULL, struct(at, run_id))")
        )
        .filter("run_id IS NULL")
        .selectExpr(
            "notification_id",
            "object_key",
            "at AS sent_at",
            f"if(run.at <= at + INTERVAL {patience.total_seconds()} SECONDS, run, NULL) AS run",
        )
    )
