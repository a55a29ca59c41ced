"""Run a data lake job: ``python -m lakewarden JOB ...``."""

from __future__ import annotations

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakewarden.catalog import get_all_queries
from lakewarden.governance import erasure, release, zones
from lakewarden.lake import DEFAULT_ENV, Lake, Run, safe_join_path
from lakewarden.monitoring import lineage
from lakewarden.monitoring import runs as history
from lakewarden.operators.routing import ROUTES
from lakewarden.plans import arrivals, backfill, extract, load, refresh
from lakewarden.plans.audit import read_audit
from lakewarden.plans.chain import run_chain
from lakewarden.plans.history import process_and_record, read_job_runs
from lakewarden.plans.ingest import ingest_feed
from lakewarden.schemas import TABLES
from lakewarden.session import build_session, cached
from lakewarden.sources.database import Database
from lakewarden.sources.feeds import FEEDS, read_document_folder
from lakewarden.sources.folders import find_objects, list_objects
from lakewarden.sources.notifications import read_event_files, stream_event_files
from lakewarden.sources.objects import Fetch
from lakewarden.sources.sinks import RangePartitionedTable
from lakewarden.sources.tables import read_table, read_tables, stream_table
from lakewarden.streaming import counts, deliveries, feeds
from lakewarden.streaming.arrivals import process_arrivals
from lakewarden.streaming.runner import Stream

PASSWORD_ENV_VAR = "LAKEWARDEN_DB_PASSWORD"
SALT_ENV_VAR = "LAKEWARDEN_MASK_SALT"
MAX_DISPLAY_ROWS = 50

STATUS_REPORTS = {
    "recent": lambda job_runs, audit_entries: history.get_latest_runs(job_runs),
    "batches": lambda job_runs, audit_entries: history.compute_batch_progress(job_runs),
    "retries": lambda job_runs, audit_entries: history.trace_retry_chains(job_runs),
    "started": history.status_of_started_runs,
    "extracts": lambda job_runs, audit_entries: lineage.compute_freshness(
        audit_entries
    ),
}

LAKE_OPTIONS = {
    "--raw": {"required": True, "help": "root of the raw zone"},
    "--processed": {"required": True, "help": "root of the processed zone"},
    "--control": {
        "required": True,
        "help": "root of audit entries, tags, reports and checkpoints",
    },
    "--env": {
        "default": DEFAULT_ENV,
        "help": "environment, the first part of every key",
    },
    "--mask-length": {
        "type": int,
        "default": Lake.mask_length,
        "help": f"hex digits of a mask; a salt is read from ${SALT_ENV_VAR}",
    },
}
SOURCE_OPTIONS = {
    "--source": {
        "required": True,
        "help": "JDBC URL, 'catalog', a --store or a --data folder",
    },
    "--user": {"help": f"database user; the password is read from ${PASSWORD_ENV_VAR}"},
    "--connections": {"type": int, "default": Database.max_connections},
}
DATA_OPTIONS = {
    "--data": {"required": True, "help": "folder of input tables, each NAME.parquet"}
}
NOTIFICATION_OPTIONS = {
    "--data": {"help": "folder with the table notifications.parquet"},
    "--events": {"help": "folder of JSON files, each one notification"},
}
STORE_OPTIONS = {
    "--store": {"required": True, "help": "folder of the stored source tables"}
}
ROUTING_OPTIONS = {
    "--route": {"action": "append", "metavar": "DOMAIN=JOB", "help": "may be repeated"}
}
STREAM_OPTIONS = {
    "--interval": {"help": "keep running at this pace, such as '1 minute'"},
    "--files-per-batch": {"type": int, "help": "most input files in one micro-batch"},
}
BUCKET_OPTIONS = {
    "--bucket": {"help": "the raw zone's name in notifications (default: its URI)"}
}
TABLE_FILTER_OPTIONS = {"--table": {"action": "append", "choices": TABLES}}
KNOWN_TABLES_ONLY_OPTIONS = {
    "--known-tables-only": {
        "action": "store_true",
        "help": "hold back what cannot be masked",
    }
}
ARRIVAL_OPTIONS = LAKE_OPTIONS | NOTIFICATION_OPTIONS | BUCKET_OPTIONS | ROUTING_OPTIONS
PROCESS_OPTIONS = {
    name: {"required": True}
    for name in ("--source-bucket", "--source-key", "--domain", "--table")
}
INGEST_OPTIONS = {
    "--table": {"required": True, "choices": list(FEEDS)},
    "--input": {
        "required": True,
        "help": "folder of JSON files, each an array of records",
    },
}
EVENT_FILE_OPTIONS = {
    "--events": {"help": "announce each snapshot by a JSON file in this folder"}
}
NEW_ONLY_OPTIONS = {
    "--new-only": {"action": "store_true", "help": "skip the files that have had a run"}
}
REFRESH_OPTIONS = {
    "--table": {"required": True, "choices": list(TABLES)},
    "--snapshot": {"required": True, "help": "the new raw snapshot"},
    "--previous": {
        "help": "the snapshot of the last refresh; without it, all is processed"
    },
}
ERASE_OPTIONS = {
    "--requests": {
        "required": True,
        "help": "Parquet table of claimant_name and ssn_last4",
    },
    "--target": {
        "required": True,
        "help": "new folder for the cleaned copies and the report",
    },
}


def run_extract(spark: SparkSession, args: Namespace) -> None:
    """Snapshot source tables into the raw zone and publish a notification for each snapshot."""
    tables = [TABLES[name] for name in args.table or TABLES]
    source = _build_source(spark, args)
    extract.extract_tables(
        spark, source, _build_lake(args), Run(), tables, args.bucket, args.events
    )


def run_process(spark: SparkSession, args: Namespace) -> None:
    """Mask and enrich one raw snapshot."""
    run = Run()
    request = {
        "run_id": run.id,
        "job_name": ROUTES.get(args.domain),
        "table_name": args.table,
    }
    source = {
        name: getattr(args, name) for name in ("source_bucket", "source_key", "domain")
    }
    process_and_record(spark, _build_lake(args), run, [request | source])


def run_whole_chain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract, validate, route and process all source tables."""
    return run_chain(spark, _build_source(spark, args), _build_lake(args), Run())


def run_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a directory of JSON documents, writing raw and masked copies."""
    documents = read_document_folder(spark, args.input)
    return ingest_feed(documents, FEEDS[args.table], _build_lake(args), Run())


def run_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert valid rows from load_rows whose keys are not yet in the target tables."""
    targets = [_get_stored_table(spark, args, name) for name in TABLES]
    load_rows = read_table(spark, args.data, "load_rows")
    return load.load_tables(
        load.validate_submission(load_rows, _build_lake(args), Run()), targets
    )


def run_upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the claims in load_rows into the claims table."""
    load_rows = read_table(spark, args.data, "load_rows")
    merged = load.upsert(
        load_rows, _get_stored_table(spark, args, "claims"), _build_lake(args), Run()
    )
    return merged.groupBy("merge_action").count()


def run_dispatch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate files from notifications (default: the lake's extracts) and request their jobs."""
    lake = _build_lake(args)
    fetch = _build_fetcher(args)
    if args.events:
        notifications = read_event_files(spark, args.events)
    elif args.data:
        notifications = read_table(spark, args.data, "notifications")
    else:
        notifications = extract.read_announcements(spark, lake)
    job_starts = arrivals.dispatch_new(
        notifications, fetch, lake, Run(), _parse_routes(args)
    )
    return job_starts.groupBy("job_name", "status").count()


def run_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the transform jobs that dispatch has requested since the last invocation."""
    runs = backfill.run_requests(spark, _build_fetcher(args), _build_lake(args), Run())
    return runs.groupBy("job_name", "run_state").count()


def run_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process every Parquet file in the raw zone."""
    objects = list_objects(spark, args.raw, args.env, args.bucket)
    if args.new_only:
        objects = backfill.find_unprocessed_objects(
            objects, read_job_runs(spark, _build_lake(args))
        )
    return (
        backfill.backfill(objects, _build_lake(args), Run())
        .groupBy("table_name", "outcome")
        .count()
    )


def run_rerun(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reprocess files whose latest run failed."""
    job_runs = read_job_runs(spark, _build_lake(args))
    if args.data:
        job_runs = job_runs.unionByName(read_table(spark, args.data, "job_runs"))
    return backfill.rerun_failed(
        job_runs, _build_fetcher(args), _build_lake(args), Run()
    )


def run_refresh(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Refresh a processed table from a full snapshot and publish the changes."""
    lake = _build_lake(args)
    target = refresh.get_current_table(spark, lake, TABLES[args.table])
    if not args.previous:
        refresh.run_full_refresh(target, args.snapshot, lake, Run())
        return None
    changes = refresh.refresh(target, args.previous, args.snapshot, lake, Run())
    return changes.groupBy("change_type").count()


def run_erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy claims, claim_feed and raw_objects, excluding claims covered by erasure requests."""
    stores = read_tables(spark, args.data, "claims", "claim_feed", "raw_objects")
    return erasure.erase_claimants(
        spark.read.parquet(args.requests), *stores, args.target
    )


def run_release(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish adverse events, suppressing patient quasi-identifiers to achieve k-anonymity."""
    events = _build_source(spark, args)(TABLES["adverse_events"])
    released = release.release_events(
        events, _build_lake(args), Run(), args.least_group
    )
    return released.groupBy("release_level").count()


def run_status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the status of the lake's job runs and extracts."""
    lake = _build_lake(args)
    return STATUS_REPORTS[args.report](
        read_job_runs(spark, lake), read_audit(spark, lake)
    )


def run_inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files in a zone with their sizes."""
    return zones.inventory(
        list_objects(spark, args.zone, args.env, snapshots=False), args.env
    )


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in report or job on a directory of tables."""
    return get_all_queries()[args.name](spark, args.data)


def stream_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Validate, route and process files as their notifications arrive."""
    if args.events:
        notifications = stream_event_files(spark, args.events, args.files_per_batch)
    elif args.data:
        notifications = _read_input_stream(spark, args, "notifications")
    else:
        notifications = extract.stream_announcements(spark, _build_lake(args))
    process_arrivals(
        _build_stream(args),
        notifications,
        _build_fetcher(args),
        _parse_routes(args),
        not args.known_tables_only,
    ).awaitTermination()


def stream_claims(spark: SparkSession, args: Namespace) -> None:
    """Ingest claim_feed documents as they arrive."""
    feeds.ingest_claims(
        _build_stream(args), _read_input_stream(spark, args, "claim_feed")
    ).awaitTermination()


def stream_events(spark: SparkSession, args: Namespace) -> None:
    """Insert new events from event_feed as they arrive."""
    documents = _read_input_stream(spark, args, "event_feed")
    target = _get_stored_table(spark, args, "adverse_events")
    feeds.insert_events(_build_stream(args), documents, target).awaitTermination()


def stream_monitors(spark: SparkSession, args: Namespace) -> None:
    """Maintain the arrival register, run matches, log error rates and severe-event counts."""
    notifications, job_runs, logs, events = (
        _read_input_stream(spark, args, name)
        for name in ("notifications", "job_runs", "stage_logs", "adverse_events")
    )
    drugs = read_table(spark, args.data, "drugs")
    monitors = [
        deliveries.keep_register(_build_stream(args, "register"), notifications),
        deliveries.match_runs(
            _build_stream(args, "run-match"), notifications, job_runs
        ),
        counts.count_log_errors(_build_stream(args, "log-errors"), logs),
        counts.count_severe_events(_build_stream(args, "severe-events"), events, drugs),
    ]
    # Poll each streaming query in turn so that a failure in any of them is raised.
    while monitors:
        monitors = [monitor for monitor in monitors if not monitor.awaitTermination(1)]


COMMANDS = {
    "load": (run_load, LAKE_OPTIONS | DATA_OPTIONS | STORE_OPTIONS),
    "upsert": (run_upsert, LAKE_OPTIONS | DATA_OPTIONS | STORE_OPTIONS),
    "extract": (
        run_extract,
        LAKE_OPTIONS
        | SOURCE_OPTIONS
        | BUCKET_OPTIONS
        | TABLE_FILTER_OPTIONS
        | EVENT_FILE_OPTIONS,
    ),
    "dispatch": (run_dispatch, ARRIVAL_OPTIONS),
    "run-requests": (run_requests, LAKE_OPTIONS | BUCKET_OPTIONS),
    "process": (run_process, LAKE_OPTIONS | PROCESS_OPTIONS),
    "chain": (run_whole_chain, LAKE_OPTIONS | SOURCE_OPTIONS),
    "ingest": (run_ingest, LAKE_OPTIONS | INGEST_OPTIONS),
    "backfill": (run_backfill, LAKE_OPTIONS | BUCKET_OPTIONS | NEW_ONLY_OPTIONS),
    "rerun": (
        run_rerun,
        LAKE_OPTIONS
        | BUCKET_OPTIONS
        | {"--data": {"help": "folder with further job_runs"}},
    ),
    "refresh": (run_refresh, LAKE_OPTIONS | REFRESH_OPTIONS),
    "erase": (run_erase, DATA_OPTIONS | ERASE_OPTIONS),
    "release": (
        run_release,
        LAKE_OPTIONS | SOURCE_OPTIONS | {"--least-group": {"type": int, "default": 5}},
    ),
    "status": (
        run_status,
        {"report": {"choices": list(STATUS_REPORTS)}} | LAKE_OPTIONS,
    ),
    "inventory": (
        run_inventory,
        {"--zone": {"required": True}, "--env": LAKE_OPTIONS["--env"]},
    ),
    "stream-arrivals": (
        stream_arrivals,
        ARRIVAL_OPTIONS | KNOWN_TABLES_ONLY_OPTIONS | STREAM_OPTIONS,
    ),
    "stream-claims": (stream_claims, LAKE_OPTIONS | DATA_OPTIONS | STREAM_OPTIONS),
    "stream-events": (
        stream_events,
        LAKE_OPTIONS | DATA_OPTIONS | STORE_OPTIONS | STREAM_OPTIONS,
    ),
    "stream-monitors": (stream_monitors, LAKE_OPTIONS | DATA_OPTIONS | STREAM_OPTIONS),
    "query": (
        run_query,
        {"name": {"choices": list(get_all_queries()), "metavar": "NAME"}}
        | DATA_OPTIONS,
    ),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = argparse.ArgumentParser(prog="lakewarden", description=__doc__)
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option, settings in options.items():
            subparser.add_argument(option, **settings)
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakewarden").setLevel(logging.INFO)
    result = args.job(build_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        with cached(result):
            total = result.count()
            result.limit(MAX_DISPLAY_ROWS).show(MAX_DISPLAY_ROWS, truncate=False)
        if total > MAX_DISPLAY_ROWS:
            print(
                f"{total - MAX_DISPLAY_ROWS} of {total} rows are left out; --output writes them all."
            )


def _build_lake(args: Namespace) -> Lake:
    salt = os.environ.get(SALT_ENV_VAR, "")
    return Lake(
        args.raw, args.processed, args.control, args.env, salt, args.mask_length
    )


def _build_source(spark: SparkSession, args: Namespace) -> extract.Source:
    if args.source == "catalog":
        return extract.catalog_source(spark)
    if not args.source.startswith("jdbc:"):
        return extract.folder_source(spark, args.source)
    password = os.environ.get(PASSWORD_ENV_VAR, "")
    database = Database(args.source, args.user, password, args.connections)
    return extract.database_source(spark, database)


def _get_stored_table(
    spark: SparkSession, args: Namespace, name: str
) -> RangePartitionedTable:
    return RangePartitionedTable(spark, safe_join_path(args.store, name), TABLES[name])


def _build_fetcher(args: Namespace) -> Fetch:
    return partial(find_objects, args.raw, args.bucket)


def _parse_routes(args: Namespace) -> dict[str, str]:
    return dict(route.split("=", 1) for route in args.route) if args.route else ROUTES


def _build_stream(args: Namespace, name: str | None = None) -> Stream:
    return Stream(
        _build_lake(args), name or args.command.removeprefix("stream-"), args.interval
    )


def _read_input_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return stream_table(spark, args.data, table_name, args.files_per_batch)
