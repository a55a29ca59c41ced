"""Apply erasure requests to every store of unmasked claims: the table, the feed and the raw zone.

Only the claim IDs extracted from documents and objects are joined with the IDs to erase, so any
number of requests can be processed in one batch. Only matching documents and objects are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, lit

from lakewarden.functions.json_values import json_field, without_elements
from lakewarden.lake import safe_join_path
from lakewarden.operators.joins import lookup
from lakewarden.schemas import CLAIMS
from lakewarden.session import repartition_small_scan, run_concurrently
from lakewarden.sources import storage
from lakewarden.sources.feeds import CLAIM_FEED, parse_documents
from lakewarden.sources.objects import decode_as_text, without_rows
from lakewarden.sources.tables import create_single_partition_df

REPORT_SCHEMA = "store_name string, item string, outcome string, rows_erased bigint, rows_kept bigint"


@dataclass(frozen=True)
class _StoreSpec:
    """Describes a table with key column `item` and a payload column `content` of multiple claims.

    `index` returns one (`item`, `position`, `claim_id`) row per claim, plus a row with a null
    position for each unreadable item. `without` removes the given positions from a payload.
    """

    name: str
    item: str
    content: str
    index: Callable[[DataFrame], DataFrame]
    without: Callable[[str, str], Column]


def erase_claimants(
    requests: DataFrame,
    claims: DataFrame,
    documents: DataFrame,
    objects: DataFrame,
    target: str,
) -> DataFrame:
    """Copy the three stores to a new `target` directory, excluding claims covered by `requests`.

    Each request (`claimant_name`, `ssn_last4`) is resolved to claim IDs through `claims`, and every
    row or record with a matching `claim_id` is removed. Unreadable documents and objects may still
    contain such claims, so they are quarantined under ``review`` in `target` instead of copied.

    Returns the ``report`` written to `target`, with one `REPORT_SCHEMA` row per 'erased' or
    'unchecked' item. The directory is published only after the copies are read back and verified.
    The inputs are not modified; their owner is responsible for replacing them with the copies.
    """
    spark = claims.sparkSession
    claimant_cols = list(CLAIMS.personal)
    target = storage.qualify_path(spark, target)
    if storage.exists(spark, target):
        raise FileExistsError(target)
    claimants = storage.materialize(requests.select(claimant_cols).distinct())
    matched_claims = lookup(
        claims.select(CLAIMS.key, *claimant_cols),
        claimants,
        claimant_cols,
        [CLAIMS.key],
        "left_semi",
    )
    ids = storage.materialize(matched_claims.select(CLAIMS.key).distinct())
    with storage.replacing(spark, target) as folder:
        reports = run_concurrently(
            spark,
            partial(_erase_from_table, claims, ids, folder),
            partial(_erase_from_items, _FEED_STORE, documents, ids, folder),
            partial(_erase_from_items, _RAW_ZONE, objects, ids, folder),
        )
        reduce(DataFrame.unionByName, reports).write.parquet(
            safe_join_path(folder, "report")
        )
    return spark.read.schema(REPORT_SCHEMA).parquet(safe_join_path(target, "report"))


def _erase_from_table(claims: DataFrame, ids: DataFrame, folder: str) -> DataFrame:
    retained_df = claims.join(ids, CLAIMS.key, "left_anti").select(claims.columns)
    written_df = storage.store(
        retained_df, safe_join_path(folder, f"{CLAIMS.name}.parquet")
    )
    _verify_erased(written_df.join(ids, CLAIMS.key, "left_semi"), CLAIMS.name)
    rows_kept = written_df.count()
    counts = {"rows_erased": claims.count() - rows_kept, "rows_kept": rows_kept}
    report_row = {
        "store_name": CLAIMS.name,
        "item": CLAIMS.name,
        "outcome": "erased",
    } | counts
    return create_single_partition_df(
        claims.sparkSession, [report_row], REPORT_SCHEMA
    ).filter("rows_erased > 0")


def _erase_from_items(
    store: _StoreSpec, items: DataFrame, ids: DataFrame, folder: str
) -> DataFrame:
    index = storage.materialize(store.index(repartition_small_scan(items)))
    affected_df = storage.materialize(_find_affected_items(index, ids))
    flagged_df = repartition_small_scan(items).join(
        affected_df.withColumnRenamed("item", store.item), store.item, "left"
    )
    cleaned_df = flagged_df.filter("is_unreadable IS NOT TRUE").withColumn(
        store.content, store.without(store.content, "positions")
    )
    written_df = storage.store(
        cleaned_df.select(items.columns),
        safe_join_path(folder, f"{store.name}.parquet"),
    )
    _verify_erased(
        _find_affected_items(storage.materialize(store.index(written_df)), ids),
        store.name,
    )

    unreadable_keys = affected_df.filter("is_unreadable").select(
        col("item").alias(store.item)
    )
    quarantined_df = items.join(unreadable_keys, store.item, "left_semi")
    quarantined_df.write.parquet(
        safe_join_path(folder, "review", f"{store.name}.parquet")
    )
    return affected_df.join(index.groupBy("item").count(), "item").selectExpr(
        f"'{store.name}' AS store_name",
        "string(item) AS item",
        "if(is_unreadable, 'unchecked', 'erased') AS outcome",
        "bigint(array_size(positions)) AS rows_erased",
        "count - array_size(positions) AS rows_kept",
    )


def _find_affected_items(index: DataFrame, ids: DataFrame) -> DataFrame:
    """Return items containing any of `ids`, with the matching `positions`, plus unreadable items."""
    claims = index.filter("claim_id IS NOT NULL")
    matched_claims = lookup(
        claims, ids, [CLAIMS.key], ["item", "position"], "left_semi"
    )
    return (
        matched_claims.groupBy("item")
        .agg(
            collect_list("position").alias("positions"),
            lit(False).alias("is_unreadable"),
        )
        .union(index.filter("position IS NULL").selectExpr("item", "NULL", "true"))
    )


def _verify_erased(violations: DataFrame, store_name: str) -> None:
    if not violations.isEmpty():
        raise RuntimeError(
            f"The copy of {store_name} is not provably free of the erased claims"
        )


def _index_documents(documents: DataFrame) -> DataFrame:
    parsed_df = parse_documents(documents.select("file_id", "json_text"))
    claim_id = json_field("record", CLAIMS.key, "string")
    return parsed_df.select("file_id", "record_pos", claim_id).toDF(
        "item", "position", CLAIMS.key
    )


def _index_objects(objects: DataFrame) -> DataFrame:
    return (
        decode_as_text(objects, [CLAIMS.key], must_have=[CLAIMS.key])
        .filter("row_pos IS NOT NULL OR read_error IS NOT NULL")
        .select("object_key", "row_pos", f"text_{CLAIMS.key}")
        .toDF("item", "position", CLAIMS.key)
    )


_FEED_STORE = _StoreSpec(
    CLAIM_FEED.name, "file_id", "json_text", _index_documents, without_elements
)
_RAW_ZONE = _StoreSpec(
    "raw_objects", "object_key", "file_bytes", _index_objects, without_rows
)
