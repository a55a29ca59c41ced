"""Read and write the processed zone datasets that are built from batches of raw files.

One output per input would repeat the raw zone's small-file problem and need a job per file. Instead,
files in a batch with compatible column types share a layout, and are written as one dataset::

    {processed}/files/{table}/layout={layout}/batch={batch}/

Each row includes its `env`, `source_key` and `source_row`. Values keep their source types, and
columns outside the table's declared schema go in the `extra_columns` struct. A file for an
unknown table is copied byte for byte::

    {processed}/files/other_tables/batch={batch}/layout={digest of the key}/

The manifest has one row per file and batch, with the file's `location` and columns. It is written
last and controls visibility: readers only see a file's rows from its latest successful batch.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    expr,
    isnull,
    lit,
    md5,
    nullif,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    StructField,
    StructType,
)

from lakewarden.functions.keys import parse_object_key
from lakewarden.lake import Lake, Run, safe_join_path
from lakewarden.operators.joins import lookup
from lakewarden.operators.ranking import last_per_key
from lakewarden.operators.transforms import (
    can_transform,
    get_float_amount_columns,
    transform_table,
)
from lakewarden.operators.validation import missing_transform_columns
from lakewarden.schemas import TABLES, Table
from lakewarden.session import run_concurrently
from lakewarden.sources import storage
from lakewarden.sources.objects import (
    copy_objects,
    key_range_aggregates,
    read_object_rows,
    select_objects,
)
from lakewarden.sources.parquet_bytes import ROWS_PER_PART
from lakewarden.sources.sinks import get_batch_path, read_batches, write_batch
from lakewarden.sources.tables import create_single_partition_df

OTHER_TABLES = "other_tables"
DATASETS = (*TABLES, OTHER_TABLES)
IS_COPY = f"table_name NOT IN {tuple(TABLES)}"
# Files are not merged into a layout if it would exceed this many columns with undeclared types.
MAX_UNDECLARED_TYPES = 100
INCOMPLETE_ERROR = (
    "Only %s of %s rows could be kept: an amount is no number, or the file has changed"
)

MANIFEST_SCHEMA = (
    "run_id string, bucket_name string, object_key string, last_modified timestamp_ntz, "
    "domain string, table_name string, outcome string, error_message string, rows_written bigint, "
    "output_columns array<string>, layout string, declared_columns string, location string, "
    "processed_at string"
)
OUTPUTS_SCHEMA = (
    "dataset string, shape string, layout string, declared_columns string, folder string, "
    "appended array<string>, refusal string"
)


@dataclass
class _Layout:
    """A table's compatible schema variants (`shapes`) and their undeclared types (`own_types`)."""

    table: Table
    own_types: dict[str, DataType] = field(default_factory=dict)
    shapes: list[Row] = field(default_factory=list)

    def takes(self, table: Table, undeclared_types: dict[str, DataType]) -> bool:
        merged_types = self.own_types | undeclared_types
        return (
            table == self.table
            and merged_types == undeclared_types | self.own_types
            and len(merged_types)
            == len(set(map(str.lower, merged_types)))
            <= MAX_UNDECLARED_TYPES
            and all(
                undeclared_types.get(name) == self.own_types.get(name)
                for name in table.columns
            )
        )

    @property
    def columns(self) -> StructType:
        declared_schema = StructType.fromDDL(self.table.ddl)
        types = {column.name: column.dataType for column in declared_schema}
        types |= (
            dict.fromkeys(get_float_amount_columns(self.table), DoubleType())
            | self.own_types
        )
        schema = StructType(
            [StructField(name, types.pop(name)) for name in declared_schema.names]
        )
        extra_schema = StructType(
            [StructField(name, types[name]) for name in sorted(types)]
        )
        return schema.add("extra_columns", extra_schema) if types else schema


class _WriteResult(NamedTuple):
    """One `OUTPUTS_SCHEMA` row per schema variant, and the source key digest of each written row."""

    outputs: list[dict]
    digests: DataFrame | None = None


def file_run_id(batch: str, key_column: str = "object_key") -> Column:
    """Return the run ID of a file's transform in `batch`, stable when the batch is replayed."""
    return concat_ws("-", lit(batch), md5(key_column))


def write_files(
    objects: DataFrame, profiles: DataFrame, lake: Lake, run: Run, batch: str
) -> DataFrame:
    """Transform and write the `objects` that have stored `profiles`; return their manifest rows.

    A file's `outcome` is 'transformed', 'copied' for an unknown table, or 'failed' if it cannot be
    read, lacks a required column, or was not written with all its rows. A failed file's rows are
    hidden from readers, and it does not block other files. A file whose profile has a
    `start_error` fails with that error without being opened.
    """
    spark = objects.sparkSession
    error_columns = [
        name for name in ("start_error", "read_error") if name in profiles.columns
    ]
    missing_columns = nullif(array_join(missing_transform_columns(), ", "), lit(""))
    files = profiles.withColumns(
        {
            "dataset": expr(f"if({IS_COPY}, '{OTHER_TABLES}', table_name)"),
            "shape": expr(f"if({IS_COPY}, '', undeclared_types)"),
            "digest": md5("object_key"),
            "fault": coalesce(
                *error_columns, concat(lit("Missing needed columns: "), missing_columns)
            ),
        }
    )
    valid_files = files.filter("fault IS NULL")
    variants = sorted(
        valid_files.groupBy("dataset", "shape").agg(*key_range_aggregates()).collect()
    )

    def select_variant_objects(selected: list[Row]) -> DataFrame:
        is_selected = col("shape").isin([variant.shape for variant in selected])
        keys = valid_files.filter(
            (col("dataset") == selected[0].dataset) & is_selected
        ).select("object_key")
        return select_objects(objects, keys, selected)

    layouts = _plan_layouts(
        variant for variant in variants if variant.dataset in TABLES
    )
    results = run_concurrently(
        spark,
        *(
            partial(
                _write_layout,
                select_variant_objects(layout.shapes),
                layout,
                lake,
                run,
                batch,
            )
            for layout in layouts
        ),
        *(
            partial(_copy, select_variant_objects([variant]), lake, batch)
            for variant in variants
            if not variant.shape
        ),
    )
    outputs = create_single_partition_df(
        spark,
        [output for result in results for output in result.outputs],
        OUTPUTS_SCHEMA,
    )
    digests = (result.digests for result in results if result.digests is not None)
    written_digests = reduce(
        DataFrame.union, digests, create_single_partition_df(spark, [], "digest string")
    )
    manifest = _build_manifest(
        files.join(outputs, ["dataset", "shape"], "left"),
        written_digests.groupBy("digest").count(),
    ).withColumns({"run_id": file_run_id(batch), "processed_at": lit(run.iso_time)})
    columns = StructType.fromDDL(MANIFEST_SCHEMA).names
    return write_batch(manifest.select(columns), _path(lake, "manifest"), batch)


def read_manifest(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_batches(spark, _path(lake, "manifest"), MANIFEST_SCHEMA)


def read_rows(spark: SparkSession, lake: Lake, *datasets: str) -> DataFrame:
    """Read the current rows of `datasets` (by default, all), with declared and derived columns.

    A column whose type varies across files is cast to double if all are fractional, else to string.
    """
    tables = [name for name in datasets or DATASETS if name in TABLES]
    written_files = read_manifest(spark, lake).filter("outcome <> 'failed'")
    table_files = written_files.filter(col("table_name").isin(tables))
    layouts = (
        table_files.groupBy("table_name", "declared_columns")
        .agg(collect_set("layout"))
        .collect()
    )
    written_tables = {group.table_name for group in layouts}
    layouts += [
        (name, TABLES[name].ddl, []) for name in tables if name not in written_tables
    ]
    dfs = [_read_layouts(spark, lake, *group) for group in sorted(layouts)]
    if OTHER_TABLES in (datasets or DATASETS):
        dfs.append(_read_copies(spark, lake))
    latest_entries = last_per_key(
        written_files.select("object_key", "batch", "layout", "processed_at"),
        ["object_key"],
        ["processed_at", "batch"],
    ).selectExpr(
        "object_key AS source_key", "md5(object_key) AS digest", "batch", "layout"
    )
    join_keys = ["digest", "batch", "layout"]
    rows = lookup(
        _union_parts(dfs), latest_entries, join_keys, ["source_row"], "inner"
    ).drop(*join_keys)
    return rows.withColumn("env", parse_object_key("source_key")["env"])


def read_record_keys(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read each current row's source, key, masked name and high-value or severe flag, across tables."""
    key_cases = " ".join(
        f"WHEN '{name}' THEN {table.key}" for name, table in TABLES.items()
    )
    return (
        read_rows(spark, lake)
        .withColumn("table_name", parse_object_key("source_key")["table_name"])
        .selectExpr(
            "source_key",
            "table_name",
            f"CASE table_name {key_cases} END AS record_key",
            "coalesce(claimant_name, policy_holder) AS masked_name",
            "coalesce(is_high_value, is_severe) AS flagged",
        )
    )


def read_file(spark: SparkSession, lake: Lake, source_key: str) -> DataFrame:
    """Read one file's processed rows: source columns in their original order, then appended ones."""
    written_files = read_manifest(spark, lake).filter("outcome <> 'failed'")
    entry = (
        written_files.filter(col("object_key") == source_key)
        .orderBy(desc("processed_at"))
        .first()
    )
    if entry is None:
        raise KeyError(f"{source_key} is not in the processed zone")
    rows = storage.read_any_parquet(spark, entry.location)
    if entry.outcome == "copied":
        return rows
    top_level = set(rows.columns) - {"source_key", "source_row", "extra_columns", "env"}
    columns = [
        name if name in top_level else col("extra_columns")[name].alias(name)
        for name in entry.output_columns
    ]
    return rows.filter(col("source_key") == source_key).select(columns)


def _path(lake: Lake, dataset: str, *parts: str) -> str:
    return safe_join_path(lake.processed, "files", dataset, *parts)


def _plan_layouts(variants: Iterable[Row]) -> list[_Layout]:
    """Greedily merge schema `variants` into layouts. Only incompatible ones are written separately."""
    layouts: list[_Layout] = []
    for variant in variants:
        table, undeclared_types = TABLES[variant.dataset], {}
        for name, type_json in json.loads(variant.shape).items():
            data_type = StructField.fromJson({"name": name, "type": type_json}).dataType
            if not (
                name in get_float_amount_columns(table)
                and isinstance(data_type, FractionalType)
            ):
                undeclared_types[name] = data_type
        layout = next(
            (
                candidate
                for candidate in layouts
                if candidate.takes(table, undeclared_types)
            ),
            None,
        )
        if layout is None:
            layouts.append(layout := _Layout(table))
        layout.own_types |= undeclared_types
        layout.shapes.append(variant)
    return layouts


def _write_layout(
    objects: DataFrame, layout: _Layout, lake: Lake, run: Run, batch: str
) -> _WriteResult:
    table, schema = layout.table, layout.columns

    def build_outputs(**details: object) -> list[dict]:
        return [
            {"dataset": table.name, "shape": variant.shape} | details
            for variant in layout.shapes
        ]

    if len(set(map(str.lower, layout.own_types))) < len(layout.own_types):
        return _WriteResult(
            build_outputs(refusal="Two columns differ only in the case of their names")
        )
    if not can_transform(schema, table):
        return _WriteResult(
            build_outputs(refusal="A column has a type that the transform cannot read")
        )
    raw = read_object_rows(objects, schema)
    for amount_column in set(get_float_amount_columns(table)) & set(layout.own_types):
        raw = raw.filter(
            f"{amount_column} IS NULL OR try_cast({amount_column} AS double) IS NOT NULL"
        )
    processed = transform_table(raw, table.name, run, lake.mask_salt, lake.mask_length)
    rows = processed.withColumn("env", parse_object_key()["env"]).withColumnsRenamed(
        {"object_key": "source_key", "row_pos": "source_row"}
    )
    schema_hash = hashlib.sha256(schema.json().encode()).hexdigest()[:16]
    path = _path(lake, table.name, f"layout={schema_hash}")
    declared_columns = (
        f"{name} {schema[name].dataType.simpleString()}" for name in table.columns
    )
    return _WriteResult(
        build_outputs(
            layout=schema_hash,
            declared_columns=", ".join(declared_columns),
            folder=get_batch_path(path, batch),
            appended=processed.columns[len(raw.columns) :],
        ),
        write_batch(rows, path, batch).select(md5("source_key")),
    )


def _copy(objects: DataFrame, lake: Lake, batch: str) -> _WriteResult:
    spark = objects.sparkSession
    folder = get_batch_path(_path(lake, OTHER_TABLES), batch)
    storage.archive_existing_output(spark, folder)
    copy_objects(objects, folder, concat(lit("layout="), md5("object_key")))
    output = {"dataset": OTHER_TABLES, "shape": "", "folder": folder, "appended": []}
    return _WriteResult(
        [output], read_batches(spark, folder, "layout string").select("layout")
    )


def _build_manifest(files: DataFrame, written_counts: DataFrame) -> DataFrame:
    row_count_error = f"if(count = row_count, NULL, format_string('{INCOMPLETE_ERROR}', count, row_count))"
    success_columns = {
        "outcome": f"if({IS_COPY}, 'copied', 'transformed')",
        "rows_written": "row_count",
        "output_columns": "array_union(columns, appended)",
        "layout": f"if({IS_COPY}, digest, layout)",
        "location": f"if({IS_COPY}, folder || '/layout=' || digest, folder)",
    }
    is_success = isnull("error_message")
    return (
        files.join(written_counts, "digest", "left")
        .fillna({"count": 0})
        .withColumn(
            "error_message", expr(f"coalesce(fault, refusal, {row_count_error})")
        )
        .withColumns(
            {name: when(is_success, expr(sql)) for name, sql in success_columns.items()}
        )
        .fillna({"outcome": "failed", "rows_written": 0})
        .withColumn("domain", parse_object_key()["domain"])
    )


def _read_layouts(
    spark: SparkSession,
    lake: Lake,
    table_name: str,
    declared_columns: str,
    layouts: list[str],
) -> DataFrame:
    empty_df = create_single_partition_df(
        spark, [], f"source_key string, source_row bigint, {declared_columns}"
    )
    rows = transform_table(empty_df, table_name, Run()).selectExpr(
        "*", "'' AS layout", "'' AS batch"
    )
    if layouts:
        reader = spark.read.schema(rows.schema).option(
            "basePath", _path(lake, table_name)
        )
        rows = reader.parquet(
            *(_path(lake, table_name, f"layout={name}") for name in layouts)
        )
    return rows.selectExpr("* EXCEPT (source_key)", "md5(source_key) AS digest")


def _read_copies(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the manifest join keys and `source_row` of every row in the copied files."""
    path, row_index = _path(lake, OTHER_TABLES), "0L"
    if storage.exists(spark, path):
        part_number = "bigint(regexp_extract(_metadata.file_name, '[0-9]+', 0))"
        row_index = f"{part_number} * {ROWS_PER_PART} + _metadata.row_index"
    rows = read_batches(spark, path, "layout string")
    return rows.selectExpr("*", "layout AS digest", f"{row_index} AS source_row")


def _union_parts(dfs: list[DataFrame]) -> DataFrame:
    types = defaultdict(set)
    for column in (column for df in dfs for column in df.schema):
        types[column.name].add(column.dataType)

    def cast_to_common_type(name: str) -> Column:
        all_fractional = all(
            isinstance(data_type, FractionalType) for data_type in types[name]
        )
        return col(name).cast("double" if all_fractional else "string")

    aligned_dfs = (
        df.withColumns(
            {
                name: cast_to_common_type(name)
                for name in df.columns
                if len(types[name]) > 1
            }
        )
        for df in dfs
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), aligned_dfs)
