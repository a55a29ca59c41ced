"""Queries that run each corpus operator with production settings on a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, octet_length, xxhash64

from lakewarden.llm import (
    decontamination,
    embeddings,
    licenses,
    packing,
    pii,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from lakewarden.llm.rows import text_or_empty
from lakewarden.llm.tables import read_corpus_table

NUM_SHARDS = 40
# Hold out the labels of 20% of the documents to evaluate the toxicity classifier.
IS_HELD_OUT = "(crc32(string(doc_id)) % 5 = 0) IS TRUE"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity. `predicted` uses a 0.5 threshold, `rejected` a per-language one."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({IS_HELD_OUT})"
    )
    return toxicity.classify_toxicity(
        docs, train_labels_df, columns=["doc_id"]
    ).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "threshold",
        "rejected",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces_df = packing.tokenize_into_pieces(
        read_corpus_table(spark, data_dir, "documents")
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum overlap."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks_df = decontamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "zeroifnull(array_max(leaks.overlap)) AS overlap",
        "array_join(transform(leaks, leak -> string(leak.item_id)), ',') AS items",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its group, and whether it is kept."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the unobfuscated ones."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    plain_spans_expr = "filter(spans, span -> NOT span.is_disguised)"
    return pii.find_personal_data(docs).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({plain_spans_expr}, s -> s.kind = '{k}'))) AS n_{k}"
            for k in pii.PII_KINDS
        ),
        f"sha2({format_spans_sql(plain_spans_expr)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document counts and an output digest."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        repeats.remove_repeats(docs)
        .withColumn("n_bytes", octet_length(text_or_empty()).cast("bigint"))
        .selectExpr(
            "doc_id",
            "n_bytes",
            "n_bytes - octet_length(kept) AS n_removed",
            "bigint(size(removed)) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size. Identical texts share a shard."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.document_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    return sharding.assign_shards(
        docs, NUM_SHARDS, group=col("text_hash"), size=col("size"), order=col("doc_id")
    ).selectExpr(
        *docs.columns[:3], "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, licence category and matched sentence IDs."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )
