"""Corpus tables, each stored as a Parquet file or directory named ``{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewarden.lake import safe_join_path

# Required columns for each table; additional columns are allowed.
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read corpus table `name`, including all columns present in its files."""
    if name not in SCHEMAS:
        raise ValueError(f"A corpus has no table {name!r}")
    return spark.read.parquet(safe_join_path(data_dir, f"{name}.parquet"))
