"""JSON feeds: documents (`file_id`, `received_at`, `json_text`) that each hold an array of records.

A document is readable only if it is a single, complete array of objects. A truncated document
yields no records, since the producer will have to resend it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    concat,
    lit,
    map_keys,
    map_values,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.functions.json_values import (
    MEMBERS_ARROW_TYPE,
    json_field,
    split_json_arrays,
)
from lakewarden.schemas import ADVERSE_EVENTS, CLAIMS, Table
from lakewarden.sources.folders import read_files

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSED_FIELDS = {
    "json_text": pa.binary(),
    "record_pos": pa.int32(),
    "record_text": pa.string(),
    "record": MEMBERS_ARROW_TYPE,
}
CHARS_PER_BATCH = 2**22
# Spark's text writer forces a ".txt" extension. These options make the CSV writer emit raw lines.
JSON_LINES_OPTIONS = {
    "extension": "json",
    "quote": "",
    "sep": "\x01",
    "escapeQuotes": "false",
}


@dataclass(frozen=True)
class Feed:
    """A feed definition: its name, corresponding source table and field types."""

    name: str
    table: Table
    fields: Mapping[str, str]


CLAIM_FEED = Feed(
    "claim_feed",
    CLAIMS,
    {
        "claim_id": "string",
        "policy_number": "string",
        "claimant_name": "string",
        "ssn_last4": "string",
        "claim_date": "string",
        "claim_type": "string",
        "amount_claimed": "double",
        "status": "string",
        "adjuster_id": "string",
        "incident_location": "string",
        "medical_expenses": "double",
    },
)

EVENT_FEED = Feed(
    "event_feed",
    ADVERSE_EVENTS,
    {
        "event_id": "string",
        "report_date": "string",
        "drug_name": "string",
        "ndc_code": "string",
        "patient_age_group": "string",
        "patient_gender": "string",
        "adverse_event_type": "string",
        "severity": "string",
        "outcome": "string",
        "reporter_type": "string",
        "country": "string",
        "concomitant_medications": "array<string>",
        "narrative": "string",
    },
)

FEEDS = {feed.table.name: feed for feed in (CLAIM_FEED, EVENT_FEED)}


def read_document_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under `path` as a document, regardless of its name.

    `file_id` is a hash of `file_path`. A file that is empty or cannot be opened gets an empty
    `json_text` and is treated as unreadable.
    """
    return read_files(spark, path).selectExpr(
        "xxhash64(file_path) AS file_id",
        "last_modified AS received_at",
        "coalesce(string(content), '') AS json_text",
        "file_path",
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse documents into one row per record, plus one row per unreadable document.

    Only unreadable documents keep their `json_text`. `record` maps field names to raw JSON values,
    which distinguishes missing fields from nulls. `record_text` is the original record on one line.
    """
    metadata = documents.drop("json_text")
    schema = StructType(
        [*metadata.schema, *from_arrow_schema(pa.schema(PARSED_FIELDS))]
    )
    return (
        documents.select(*metadata.columns, col("json_text").cast("binary"))
        .mapInArrow(_split_documents, schema)
        .withColumn("json_text", col("json_text").cast("string"))
    )


def get_unreadable_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where("record_pos IS NULL").drop(
        "record_pos", "record_text", "record"
    )


def get_readable_records(
    parsed: DataFrame, extra_columns: Sequence[str] = ("record",)
) -> DataFrame:
    """Return `file_id`, `received_at`, `record_pos`, `record_text` and extra columns per record."""
    records = parsed.where("record_pos IS NOT NULL")
    return records.select(
        "file_id", "received_at", "record_pos", "record_text", *extra_columns
    )


def with_typed_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Add a typed column per feed field. A type mismatch nulls only the affected value."""
    return records.withColumns(
        {
            name: json_field("record", name, data_type)
            for name, data_type in feed.fields.items()
        }
    )


def read_records(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return typed records from all readable documents, without deduplicating."""
    records = get_readable_records(parse_documents(documents))
    return with_typed_fields(records, feed).drop("record_text", "record")


def write_records(records: DataFrame, path: str) -> None:
    """Write records as JSON Lines, using `record_text` if present or else serializing `record`."""
    line = (
        col("record_text")
        if "record_text" in records.columns
        else _as_json(col("record"))
    )
    records.select(line).write.options(**JSON_LINES_OPTIONS).csv(path)


def read_landed_records(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read typed records from all JSON Lines files landed under `path`."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    parsed = parse_documents(lines.selectExpr("'[' || value || ']' AS json_text"))
    record_expr = (
        "coalesce(record, raise_error('A landed line is no JSON object')) AS record"
    )
    return with_typed_fields(parsed.selectExpr(record_expr), feed).drop("record")


def store_as_json(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new JSON Lines table with explicit nulls and read it back."""
    df.write.json(path, ignoreNullFields=False)
    reader = df.sparkSession.read.option("maxStringLen", 2**31 - 1)
    return reader.json(path, schema=df.schema, mode="FAILFAST")


def _as_json(record: Column) -> Column:
    def format_plain(name: Column, value: Column) -> Column:
        return concat(lit('"'), name, lit('":'), value)

    def format_escaped(name: Column, value: Column) -> Column:
        return concat(btrim(to_json(array(name)), lit("[]")), lit(":"), value)

    # Calling to_json per field name is expensive, so only do it for records that need escaping.
    needs_escaping = array_join(map_keys(record), "").rlike(r'["\\\x00-\x1f]')
    members = when(needs_escaping, transform_values(record, format_escaped)).otherwise(
        transform_values(record, format_plain)
    )
    return concat(lit("{"), array_join(map_values(members), ","), lit("}"))


def _split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each `json_text` into rows of the document's other columns plus `PARSED_FIELDS`."""

    def build_batch(documents: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        doc_indices, *columns = zip(*rows)
        metadata = documents.drop_columns(["json_text"])
        arrays = {
            name: metadata[name].take(pa.array(doc_indices))
            for name in metadata.column_names
        }
        parsed = {
            name: pa.array(values, PARSED_FIELDS[name])
            for name, values in zip(PARSED_FIELDS, columns)
        }
        return pa.record_batch(arrays | parsed)

    for documents in batches:
        rows, batch_chars = [], 0
        for doc_index, records in enumerate(split_json_arrays(documents["json_text"])):
            if records is None:
                rows.append(
                    (
                        doc_index,
                        documents["json_text"][doc_index].as_py(),
                        None,
                        None,
                        None,
                    )
                )
            for record_pos, (text, members) in enumerate(records or ()):
                rows.append((doc_index, None, record_pos, text, members))
                if (batch_chars := batch_chars + len(text)) >= CHARS_PER_BATCH:
                    yield build_batch(documents, rows)
                    rows, batch_chars = [], 0
        if rows:
            yield build_batch(documents, rows)
