"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py DATA OUTPUT``.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
including extra columns. Null and empty texts pass the toxicity and contamination filters, count as
duplicates of each other, and are packed as a single EOS token. Duplicate rows are reduced to one.
Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from lakewarden.llm.decontamination import drop_contaminated
from lakewarden.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from lakewarden.llm.pii import redact_personal_data
from lakewarden.llm.queries import IS_HELD_OUT
from lakewarden.llm.simhash import drop_near_duplicates
from lakewarden.llm.tables import read_corpus_table
from lakewarden.llm.toxicity import drop_toxic
from lakewarden.session import build_session
from lakewarden.sources.storage import materialize_and_clean_up


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's toxicity threshold."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    return drop_toxic(docs, labels)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash Hamming distance <= 3)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders."""
    return redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token `ids` and pack them into 2048-token sequences."""
    return pack_pieces(tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir`, materializing each result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
