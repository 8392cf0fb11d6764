"""Tests for the corpus pipeline on synthetic documents, with one case targeting each stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from snapledger.llm.staging import persist_table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.llm.test_language import generate_text
from tests.support import bag

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, n_chars BIGINT"
QUESTION = generate_text("en", 12, random.Random(0))


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    documents(spark, [(1, QUESTION)], "item_id BIGINT, text STRING").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def corpus(spark, rows):
    return documents(
        spark, [(doc_id, text, "en", len(text or "")) for doc_id, text in rows], SCHEMA
    )


def test_each_stage_changes_only_its_target_documents(spark, data_dir):
    rng = random.Random(1)
    original, passage, unique_text, question_prefix, clean_text = (
        generate_text("en", n, rng) for n in (200, 60, 80, 80, 9000)
    )
    texts = {
        1: f"{original} {passage}",
        2: "12 34 !!",
        3: f"{original} edited {passage}",
        4: f"{unique_text}\n{passage}",
        5: passage,
        6: f"{question_prefix} {QUESTION}",
        7: clean_text,
    }
    docs_df, doc_ids_per_stage = corpus(spark, list(texts.items())), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = persist_table(stage(spark, docs_df, data_dir), name)
        doc_ids_per_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_per_stage == [
        [1, 3, 4, 5, 6, 7],
        [1, 4, 5, 6, 7],
        [1, 4, 6, 7],
        [1, 4, 7],
    ]
    expected_df = corpus(spark, [(1, texts[1]), (4, unique_text), (7, clean_text)])
    assert (docs_df.dtypes, bag(docs_df)) == (expected_df.dtypes, bag(expected_df))
    chunks_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert bag(chunks_df.filter("piece < 2").select("doc_id")) == {
        (1,): 1,
        (4,): 1,
        (7,): 2,
    }


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [0, 1, 2, 8]),
        ("near_duplicates", [5, 7]),
        ("substring_dedup", []),
        ("decontamination", []),
    ],
)
def test_stage_drops_only_expected_edge_case_rows(spark, data_dir, name, dropped):
    actual_df = dict(corpus_pipeline.STAGES)[name](
        spark, corpus(spark, EDGE_CASE_DOCUMENTS[:-1]), data_dir
    )
    assert bag(actual_df) == bag(
        corpus(
            spark,
            [row for n, row in enumerate(EDGE_CASE_DOCUMENTS[:-1]) if n not in dropped],
        )
    )


def test_empty_table_passes_through_all_stages(spark, data_dir):
    corpus(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
