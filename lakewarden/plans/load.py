"""Load submitted rows into stored source tables. Loads and merges are idempotent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col

from lakewarden.functions.columns import alias_columns
from lakewarden.lake import Lake, Run
from lakewarden.operators import constraints, merge
from lakewarden.schemas import TABLES, Table
from lakewarden.session import repartition_small_scan, run_concurrently
from lakewarden.sources.sinks import RangePartitionedTable, write_batch
from lakewarden.sources.storage import materialize
from lakewarden.sources.tables import create_single_partition_df

LOAD_COUNTS_SCHEMA = (
    "table_name string, rows_before bigint, submitted bigint, rejected bigint, skipped bigint, "
    "inserted bigint, rows_after bigint"
)


@dataclass(frozen=True)
class ValidatedRows:
    """A submission's valid rows (cast, with defaults applied) and its submitted/rejected counts."""

    rows: DataFrame
    submitted: int
    rejected: int


@dataclass(frozen=True)
class LoadCounts:
    table_name: str
    rows_before: int
    submitted: int
    rejected: int
    skipped: int
    inserted: int
    rows_after: int


def validate_rows(
    load_rows: DataFrame, table: Table, lake: Lake, run: Run
) -> ValidatedRows:
    """Cast and validate the rows for `table`, and quarantine invalid ones with their violations."""
    submitted = load_rows.filter(col("target_table") == table.name)
    return _validate_and_quarantine(
        constraints.parse_rows(repartition_small_scan(submitted)), table, lake, run
    )


def insert_if_absent(
    load_rows: DataFrame, target: RangePartitionedTable, lake: Lake, run: Run
) -> LoadCounts:
    """Append each key's first valid row, with its `load_seq`, unless the key already exists."""
    return _insert(validate_rows(load_rows, target.table, lake, run), target)


def validate_submission(
    load_rows: DataFrame, lake: Lake, run: Run
) -> dict[str, ValidatedRows]:
    """Validate rows for every source table like `validate_rows`, reading and parsing only once.

    Rows for an unknown table are quarantined and excluded from all counts.
    """
    parsed = materialize(constraints.parse_rows(repartition_small_scan(load_rows)))
    _, *validated = run_concurrently(
        load_rows.sparkSession,
        lambda: _quarantine(
            constraints.get_unknown_table_rows(parsed), lake, f"{run.id}-unknown"
        ),
        *(
            partial(_validate_and_quarantine, parsed, table, lake, run)
            for table in TABLES.values()
        ),
    )
    return dict(zip(TABLES, validated))


def load_tables(
    validated: Mapping[str, ValidatedRows],
    targets: Sequence[RangePartitionedTable],
    rows_before: Mapping[str, int] | None = None,
) -> DataFrame:
    """Insert the result of `validate_submission` into `targets`; return each table's `LoadCounts`.

    The initial row count is skipped for tables listed in `rows_before`.
    """

    def load_table(target: RangePartitionedTable) -> dict:
        name = target.table.name
        return asdict(_insert(validated[name], target, (rows_before or {}).get(name)))

    spark = targets[0].spark
    load_counts = run_concurrently(
        spark, *(partial(load_table, target) for target in targets)
    )
    return create_single_partition_df(spark, load_counts, LOAD_COUNTS_SCHEMA)


def upsert(
    load_rows: DataFrame,
    target: RangePartitionedTable,
    lake: Lake,
    run: Run,
    version_column: str = "updated_at",
) -> DataFrame:
    """Upsert each key's latest row by `version_column`; return the table with its `merge_action`.

    Only changed key ranges are rewritten. They are committed once all are complete, so an
    interrupted merge leaves the table unchanged.
    """
    key = target.table.key
    incoming = validate_rows(load_rows, target.table, lake, run).rows
    changes = materialize(
        merge.get_rows_to_upsert(
            incoming, target.read(near=incoming), key, version_column
        )
    )
    target.rewrite(merge.apply_changes(target.read(near=changes), changes, key))
    actions = changes.select(key, "merge_action")
    return target.read().join(actions, key, "left").fillna({"merge_action": "kept"})


def _validate_and_quarantine(
    parsed: DataFrame, table: Table, lake: Lake, run: Run
) -> ValidatedRows:
    observation = Observation()
    metrics = alias_columns(
        submitted="count(*)", rejected="count_if(size(violations) > 0)"
    )
    checked = materialize(
        constraints.check_rows(parsed, table).observe(observation, *metrics)
    )
    _quarantine(constraints.get_rejected_rows(checked), lake, f"{run.id}-{table.name}")
    return ValidatedRows(constraints.get_valid_rows(checked, table), **observation.get)


def _insert(
    validated: ValidatedRows,
    target: RangePartitionedTable,
    rows_before: int | None = None,
) -> LoadCounts:
    if rows_before is None:
        rows_before = target.read().count()
    new_rows = merge.get_rows_to_insert(
        validated.rows, target.read(near=validated.rows), target.table.key
    )
    inserted = target.append(new_rows.select(*target.table.columns, "load_seq"))
    return LoadCounts(
        table_name=target.table.name,
        rows_before=rows_before,
        submitted=validated.submitted,
        rejected=validated.rejected,
        skipped=validated.submitted - validated.rejected - inserted,
        inserted=inserted,
        rows_after=target.read().count(),
    )


def _quarantine(rejected: DataFrame, lake: Lake, batch: str) -> None:
    write_batch(rejected, lake.quarantine_path("load_rows"), batch)
