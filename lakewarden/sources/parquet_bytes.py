"""Executor-side Parquet decoding for `lakewarden.sources.objects`.

Spark's built-in reader requires one schema for all files and fails the job on a corrupt file.
These functions only decode each object's bytes; masking and all other processing stay in Spark.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql.pandas.types import from_arrow_type

from lakewarden.sources.folders import is_permanent_error

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate limits on the decoded rows and raw file bytes a task holds in memory at a time.
CHUNK_ROWS = 32_768
BUFFER_BYTES = 2**22
# Row positions in part n of a snapshot start at n * ROWS_PER_PART.
ROWS_PER_PART = 2**40
TEXT_TYPES = (pa.string(), pa.large_string(), pa.string_view())

# Table name -> column name -> declared Spark type name.
Declared = Mapping[str, Mapping[str, str]]
Batches = Iterator[pa.RecordBatch]


def profile(batches: Batches, schema: pa.Schema, declared: Declared) -> Batches:
    """Profile each split of an object, decoding all of its rows."""
    for splits in batches:
        profiles = [reader.check() for reader in _iter_readers(splits, declared)]
        yield _with_profiles(schema, splits, profiles)


def unpack_typed(batches: Batches, schema: pa.Schema, declared: Declared) -> Batches:
    """Yield each split's rows cast to `schema`, up to the split's first decoding error.

    Columns not declared by the table go into the `extra_columns` struct.
    """
    for splits in batches:
        for table_name, split_indices, row_pos, rows in _iter_chunks(
            enumerate(_iter_readers(splits, declared))
        ):
            values = {
                name: _cast_column(rows, schema.field(name))
                for name in declared[table_name]
            }
            if "extra_columns" in schema.names:
                extra_fields = list(schema.field("extra_columns").type)
                columns = [_cast_column(rows, field) for field in extra_fields]
                values["extra_columns"] = pa.StructArray.from_arrays(
                    columns, fields=extra_fields
                )
            metadata = _select_origin_columns(schema, splits).take(split_indices)
            yield _build_record_batch(schema, metadata, values | {"row_pos": row_pos})


def unpack_texts(
    batches: Batches, schema: pa.Schema, declared: Declared, must_have: Sequence[str]
) -> Batches:
    """Yield each split's profile, and its rows as the ``text_{column}`` strings in `schema`."""
    for splits in batches:
        profiles: list[dict] = []
        for _, split_indices, row_pos, rows in _iter_chunks(
            _iter_readable_splits(splits, declared, profiles)
        ):
            if set(must_have) <= set(rows.column_names):
                names = (
                    name for name in rows.column_names if f"text_{name}" in schema.names
                )
                values = {f"text_{name}": _as_text(rows[name]) for name in names}
                metadata = _select_origin_columns(schema, splits).take(split_indices)
                yield _build_record_batch(
                    schema, metadata, values | {"row_pos": row_pos}
                )
        yield _with_profiles(schema, splits, profiles)


def count_texts(batches: Batches, schema: pa.Schema, declared: Declared) -> Batches:
    """Yield per-chunk value counts for each string column of each readable split."""
    for splits in batches:
        profiles: list[dict] = []
        for _, split_indices, _, rows in _iter_chunks(
            _iter_readable_splits(splits, declared, profiles)
        ):
            row_counts = pa.array(
                [split_profile.get("row_count") for split_profile in profiles],
                pa.int64(),
            )
            for field in rows.schema:
                is_dictionary = pa.types.is_dictionary(field.type)
                if (
                    field.type.value_type if is_dictionary else field.type
                ) not in TEXT_TYPES:
                    continue
                text_values = pa.table(
                    {"origin": split_indices, "text": _as_text(rows[field.name])}
                ).drop_null()
                groups = text_values.group_by(["origin", "text"], use_threads=False)
                for counts in groups.aggregate([([], "count_all")]).to_batches():
                    values = {
                        "column_name": pa.repeat(field.name, len(counts)),
                        "text": counts["text"],
                        "occurrences": counts["count_all"],
                        "file_rows": row_counts.take(counts["origin"]),
                    }
                    yield _build_record_batch(
                        schema,
                        _select_origin_columns(schema, splits).take(counts["origin"]),
                        values,
                    )


def copy(batches: Batches, target: str) -> Batches:
    """Copy each part file that still exists to ``{target}/{folder}/part-N.parquet``, unchanged."""
    fs, base_path = FileSystem.from_uri(target)
    for parts in batches:
        destinations = zip(parts["folder"].to_pylist(), parts["part"].to_pylist())
        for (subdir, part_number), reader in zip(
            destinations, _iter_readers(parts, {})
        ):
            try:
                source = reader.open()
            except OSError:
                continue
            fs.create_dir(f"{base_path}/{subdir}")
            # Write to a hidden file, which readers skip, so they never see a partial copy.
            staging_path = f"{base_path}/{subdir}/.{uuid.uuid4().hex}"
            with source, fs.open_output_stream(staging_path) as sink:
                while data := source.read(BUFFER_BYTES):
                    sink.write(data)
            fs.move(staging_path, f"{base_path}/{subdir}/part-{part_number}.parquet")
        yield parts.select(["object_key"])


def drop_rows(contents: pa.Array, positions: pa.Array) -> pa.Array:
    """Rewrite each file with non-null `positions` to drop those rows, preserving its schema."""
    files = (
        (
            _drop_rows(content.as_buffer(), row_positions.values)
            if row_positions.is_valid
            else content.as_py()
        )
        for content, row_positions in zip(contents, positions)
    )
    return pa.array(files, pa.binary())


def to_spark_compatible_type(
    kind: pa.DataType, declared: str | None = None
) -> pa.DataType:
    """Return the type Spark reads such a Parquet column as, or else the closest lossless type.

    The `declared` type is used only if it merely restores type information the writer dropped.
    """
    types = pa.types
    if isinstance(kind, pa.BaseExtensionType):
        return to_spark_compatible_type(kind.storage_type, declared)
    if types.is_dictionary(kind):
        return to_spark_compatible_type(kind.value_type, declared)
    if types.is_struct(kind):
        return pa.struct(
            [(field.name, to_spark_compatible_type(field.type)) for field in kind]
        )
    if types.is_map(kind):
        return pa.map_(
            to_spark_compatible_type(kind.key_type),
            to_spark_compatible_type(kind.item_type),
        )
    if types.is_nested(kind):
        return pa.list_(to_spark_compatible_type(kind.value_type))
    is_binary = "binary" in str(kind)
    if declared == "string" and (is_binary or types.is_integer(kind)):
        return pa.string()
    if types.is_timestamp(kind) and (declared == "timestamp_ntz" or kind.unit != "ns"):
        return pa.timestamp(
            "us", "UTC" if kind.tz and declared != "timestamp_ntz" else None
        )
    if types.is_timestamp(kind) and declared == "date":
        return pa.timestamp("us")
    if types.is_temporal(kind):
        return (
            pa.date32()
            if types.is_date(kind)
            else pa.type_for_alias(f"int{kind.bit_width}")
        )
    if types.is_unsigned_integer(kind):
        bit_width = 2 * kind.bit_width
        return (
            pa.type_for_alias(f"int{bit_width}")
            if bit_width <= 64
            else pa.decimal128(20)
        )
    if types.is_decimal(kind):
        return (
            pa.decimal128(kind.precision, kind.scale)
            if kind.precision <= 38
            else pa.string()
        )
    if kind in (*TEXT_TYPES, pa.null()):
        return pa.string()
    return pa.binary() if is_binary else pa.float32() if kind == pa.float16() else kind


class _StoredFile:
    """File wrapper that keeps transient storage errors from being reported as file corruption."""

    closed = False

    def __init__(self, file: pa.NativeFile) -> None:
        self.seek = file.seek
        self.tell = file.tell
        self.size = file.size
        self.close = file.close
        self.read = partial(_call_store, file.read)


class _SplitReader:
    """Reader for one split: a whole object, or a range of row groups in one of its part files."""

    def __init__(
        self,
        open_file: Callable[[], pa.NativeFile],
        piece: dict,
        profile_schema: Callable,
    ):
        self.open = open_file
        self.table_name = piece["table_name"]
        self._piece = piece
        self._shape_of = profile_schema
        self._profile: dict = {}
        self._kept: list | None = None

    def check(self) -> dict:
        """Decode all rows and return the split's profile. Cache the rows if the split is small."""
        cached_batches, row_count = [], 0
        for row_offset, batch in self.rows():
            row_count += len(batch)
            cached_batches = (
                [*cached_batches, (row_offset, batch)]
                if row_count <= CHUNK_ROWS
                else None
            )
        self._kept = cached_batches
        return self._profile | {
            "row_count": None if "read_error" in self._profile else row_count
        }

    def rows(self) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Yield (first row position, batch) pairs, stopping early if the split is corrupt."""
        try:
            yield from self._decoded() if self._kept is None else self._kept
        except MemoryError:
            # This doesn't indicate a corrupt file, so let Spark retry the task.
            raise
        except (pa.ArrowException, OSError, ValueError) as error:
            self._profile = {"read_error": f"{type(error).__name__}: {error}"}

    def _decoded(self) -> Iterator[tuple[int, pa.RecordBatch]]:
        with self.open() as source:
            buffer_size = (
                0 if isinstance(source, pa.BufferReader) else BUFFER_BYTES // 4
            )
            file = pq.ParquetFile(
                source, buffer_size=buffer_size, coerce_int96_timestamp_unit="us"
            )
            self._profile, cast_schema = self._shape_of(
                self.table_name, _serialize_schema(file.schema_arrow)
            )
            split_index = self._piece["piece"]
            num_splits = self._piece["pieces"]
            start, end = (
                file.num_row_groups * n // num_splits
                for n in (split_index, split_index + 1)
            )
            row_offset = self._piece["part"] * ROWS_PER_PART
            row_offset += sum(
                file.metadata.row_group(row_group).num_rows
                for row_group in range(start)
            )
            for row_group in range(start, end):
                for batch in file.iter_batches(
                    CHUNK_ROWS, [row_group], use_threads=False
                ):
                    batch.validate(full=True)
                    yield row_offset, batch.cast(cast_schema) if cast_schema else batch
                    row_offset += len(batch)


def _iter_readers(splits: pa.RecordBatch, declared: Declared) -> Iterator[_SplitReader]:
    get_fs_and_path = cache(FileSystem.from_uri)
    profile_schema = cache(partial(_profile_schema, declared))

    def open_split(split_index: int) -> pa.NativeFile:
        if "file_bytes" in splits.column_names:
            return pa.BufferReader(splits["file_bytes"][split_index].as_buffer() or b"")
        fs, base_path = get_fs_and_path(splits["zone_uri"][split_index].as_py())
        path = f"{base_path}/{splits['part_key'][split_index].as_py()}"
        file = _StoredFile(_call_store(fs.open_input_file, path))
        fits_in_buffer = file.size() <= BUFFER_BYTES
        return (
            pa.BufferReader(file.read()) if fits_in_buffer else pa.PythonFile(file, "r")
        )

    split_specs = splits.select(["table_name", "part", "piece", "pieces"]).to_pylist()
    for split_index, split_spec in enumerate(split_specs):
        yield _SplitReader(partial(open_split, split_index), split_spec, profile_schema)


def _call_store(action: Callable, *arguments):
    """Run a storage call, raising transient errors as `RuntimeError` so Spark retries the task."""
    try:
        return action(*arguments)
    except OSError as error:
        if is_permanent_error(error):
            raise
        raise RuntimeError(f"The store failed: {error}") from error


def _serialize_schema(schema: pa.Schema) -> bytes:
    """Serialize a schema for use as a key. The bytes hash much faster than the schema itself."""
    return schema.remove_metadata().serialize().to_pybytes()


def _profile_schema(
    declared: Declared, table_name: str, spelled: bytes
) -> tuple[dict, pa.Schema | None]:
    """Return the profile fields for a serialized schema, and the schema to cast its rows to.

    The cast schema is None unless a declared string column is stored as binary.
    """
    schema = pa.ipc.read_schema(pa.py_buffer(spelled))
    if len(set(schema.names)) < len(schema):
        raise ValueError("The file has several columns of the same name")
    column_types = []
    undeclared_types = {}
    cast_schema = schema
    for index, field in enumerate(schema):
        declared_type = declared.get(table_name, {}).get(field.name)
        spark_type = from_arrow_type(
            to_spark_compatible_type(field.type, declared_type),
            prefer_timestamp_ntz=True,
        )
        column_types.append(
            declared_type
            if declared_type and field.type == pa.null()
            else spark_type.simpleString()
        )
        if column_types[-1] != declared_type:
            undeclared_types[field.name] = spark_type.jsonValue()
        elif declared_type == "string" and "binary" in str(field.type):
            cast_schema = cast_schema.set(index, field.with_type(pa.string()))
    schema_profile = {
        "columns": schema.names,
        "column_types": column_types,
        "undeclared_types": json.dumps(undeclared_types, sort_keys=True),
    }
    return schema_profile, None if cast_schema is schema else cast_schema


def _iter_readable_splits(
    splits: pa.RecordBatch, declared: Declared, profiles: list[dict]
) -> Iterator[tuple[int, _SplitReader]]:
    """Yield (index, reader) for each fully readable split; append every profile to `profiles`."""
    for split_index, reader in enumerate(_iter_readers(splits, declared)):
        profiles.append(reader.check())
        if "read_error" not in profiles[-1]:
            yield split_index, reader


def _iter_chunks(
    readers: Iterator[tuple[int, _SplitReader]],
) -> Iterator[tuple[str, np.ndarray, np.ndarray, pa.Table]]:
    """Yield (table name, split index per row, row positions within each object, rows).

    Small files with the same table and schema are batched, so each column is cast once per chunk.
    """
    pending_batches: dict[tuple, list] = defaultdict(list)
    pending_row_count = 0

    def flush():
        while pending_batches:
            (table_name, *_), entries = pending_batches.popitem()
            split_indices, positions, batches = zip(*entries)
            row_split_indices = np.repeat(
                split_indices, [len(batch) for batch in batches]
            )
            yield table_name, row_split_indices, np.concatenate(
                positions
            ), pa.Table.from_batches(batches)

    for split_index, reader in readers:
        for row_offset, batch in reader.rows():
            schema_key = reader.table_name, _serialize_schema(batch.schema)
            pending_batches[schema_key].append(
                (split_index, row_offset + np.arange(len(batch)), batch)
            )
            pending_row_count += len(batch)
            if pending_row_count >= CHUNK_ROWS:
                yield from flush()
                pending_row_count = 0
    yield from flush()


def _drop_rows(content: pa.Buffer, positions: pa.Array) -> bytes:
    file = pq.ParquetFile(pa.BufferReader(content), coerce_int96_timestamp_unit="us")
    keep_mask = np.ones(file.metadata.num_rows, bool)
    keep_mask[positions.to_numpy()] = False
    has_int96 = any(column.physical_type == "INT96" for column in file.schema)
    sink = pa.BufferOutputStream()
    with pq.ParquetWriter(
        sink, file.schema_arrow, use_deprecated_int96_timestamps=has_int96
    ) as writer:
        for batch in file.iter_batches(CHUNK_ROWS, use_threads=False):
            batch_mask, keep_mask = np.split(keep_mask, [len(batch)])
            columns = [
                _drop_unused_dictionary_values(column)
                for column in batch.filter(batch_mask).columns
            ]
            writer.write_batch(pa.record_batch(columns, schema=batch.schema))
    return sink.getvalue().to_pybytes()


def _drop_unused_dictionary_values(column: pa.Array) -> pa.Array:
    """Remove unreferenced dictionary values, including those in nested columns.

    Dictionaries are written in full, so values from dropped rows would otherwise stay in the file.
    """
    data_type = column.type
    if pa.types.is_dictionary(data_type):
        used_indices = column.indices.unique().drop_null().sort()
        indices = pc.index_in(column.indices, used_indices).cast(data_type.index_type)
        values = column.dictionary.take(used_indices)
        return pa.DictionaryArray.from_arrays(
            indices, values, ordered=data_type.ordered
        )
    if pa.types.is_struct(data_type):
        field_arrays = [
            _drop_unused_dictionary_values(column.field(i))
            for i in range(data_type.num_fields)
        ]
        return pa.StructArray.from_arrays(
            field_arrays, fields=list(data_type), mask=column.is_null()
        )
    if pa.types.is_nested(data_type):
        buffers = column.buffers()[: data_type.num_buffers]
        children = [_drop_unused_dictionary_values(column.values)]
        return pa.Array.from_buffers(
            data_type, len(column), buffers, -1, column.offset, children
        )
    return column


def _cast_column(rows: pa.Table, field: pa.Field) -> pa.Array:
    if field.name not in rows.column_names:
        return pa.nulls(len(rows), field.type)
    column = rows[field.name].combine_chunks()
    if pa.types.is_decimal(column.type) and pa.types.is_floating(field.type):
        # Cast via string, since a direct decimal cast may not give the nearest double.
        column = column.cast(pa.string())
    return column.cast(field.type, safe=not pa.types.is_timestamp(field.type))


def _as_text(column: pa.ChunkedArray) -> pa.Array:
    """Cast a column to strings that round-trip, falling back to `str` if the cast fails."""
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp(column.type.unit))
    try:
        return column.cast(pa.string()).combine_chunks()
    except (pa.ArrowNotImplementedError, pa.ArrowInvalid):
        return pa.array(
            [str(value) if value.is_valid else None for value in column], pa.string()
        )


def _select_origin_columns(schema: pa.Schema, splits: pa.RecordBatch) -> pa.RecordBatch:
    return splits.select([name for name in splits.column_names if name in schema.names])


def _with_profiles(
    schema: pa.Schema, splits: pa.RecordBatch, profiles: list
) -> pa.RecordBatch:
    field_names = {name for split_profile in profiles for name in split_profile}
    values = {
        name: [split_profile.get(name) for split_profile in profiles]
        for name in field_names
    }
    return _build_record_batch(schema, _select_origin_columns(schema, splits), values)


def _build_record_batch(
    schema: pa.Schema, metadata: pa.RecordBatch, values: Mapping
) -> pa.RecordBatch:
    """Build a batch with `schema` from `metadata` and `values`; missing columns are null."""
    values = {**dict(zip(metadata.column_names, metadata.columns)), **values}
    arrays = [
        (
            pa.array(values[field.name], field.type)
            if field.name in values
            else pa.nulls(len(metadata), field.type)
        )
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
