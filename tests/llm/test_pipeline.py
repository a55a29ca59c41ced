"""The toxic term, benchmark item and email address in these tests are synthetic."""

from __future__ import annotations

import random

import corpus_pipeline
from lakewarden.llm.tables import SCHEMAS, read_corpus_table
from lakewarden.sources.storage import store
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, write_corpus
from tests.support import assert_rows_equal


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    rng = random.Random(16)
    clean_rows = [(n, generate_text(rng, 60)) for n in range(200)]
    item = generate_text(rng, 40)
    toxic_rows = [
        (n, f"{generate_text(rng, 30)} grubnik {generate_text(rng, 30)}")
        for n in range(200, 250)
    ]
    duplicate_rows = [
        (300, clean_rows[0][1]),
        (301, clean_rows[1][1].replace(" ", "\n")),
    ]
    leak_row = (400, f"{generate_text(rng, 50)} {item}")
    pii_row = (500, "Write to ada [at] example.org")
    rows = [
        *make_edge_case_rows(),
        *clean_rows,
        *toxic_rows,
        *duplicate_rows,
        leak_row,
        pii_row,
    ]
    labels = [(n, int(n >= 200)) for n in range(240)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=documents(spark, rows),
        labels=spark.createDataFrame(labels, SCHEMAS["labels"]),
        benchmark=spark.createDataFrame([(1, item)], SCHEMAS["benchmark"]),
    )
    blank_or_duplicate_rows = [
        (9002, ""),
        (9003, " \t\r\n"),
        (None, None),
        make_edge_case_rows()[5],
    ]
    removed_by_stage = [
        toxic_rows,
        duplicate_rows + blank_or_duplicate_rows,
        [leak_row],
        [pii_row],
    ]

    docs_df = source_df = read_corpus_table(spark, corpus_dir, "documents")
    for (name, stage), removed_rows in zip(corpus_pipeline.STAGES, removed_by_stage):
        docs_df = store(stage(spark, docs_df, corpus_dir), str(tmp_path / name))
        for row in removed_rows:
            rows.remove(row)
        rows += [(500, "Write to <EMAIL>")] * (name == "pii")
        assert docs_df.dtypes == source_df.dtypes
        assert_rows_equal(docs_df.select("doc_id", "text"), rows)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id"), [row[:1] for row in rows]
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    corpus_pipeline.main([write_corpus(spark, tmp_path), str(tmp_path / "sequences")])
    assert (
        spark.read.parquet(str(tmp_path / "sequences")).select("input_ids").collect()
        == []
    )
