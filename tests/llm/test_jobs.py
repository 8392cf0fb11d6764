"""The ready-made corpus jobs on the sample tables, against SQL and held-out labels."""

from __future__ import annotations

import pytest

from snapledger.llm import jobs, jobs_sql
from snapledger.sources.inputs import read_input
from tests.llm.test_packing import count_sequences
from tests.llm.test_tokens import library_encoder
from tests.support import assert_matches_sql, bag, connect_duckdb, fetch_sql_rows


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_overlap",
        "document_perplexities",
        "repeated_passages",
        "page_verdicts",
        "near_duplicate_groups",
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(jobs, name)(spark, sample_dir),
        sample_dir,
        getattr(jobs_sql, name.upper()),
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = jobs.document_languages(spark, sample_dir).where("held_out")
    labelled_df = predictions_df.join(
        read_input(spark, sample_dir, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.99


def test_toxicity_meets_held_out_f1_target_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = jobs.document_toxicity(spark, sample_dir).toPandas()
    connection = connect_duckdb(sample_dir)
    connection.register("scores", scores)
    f1_sql = """SELECT 2 * sum(toxic * predicted) / sum(toxic + predicted)
            FROM scores JOIN labels USING (doc_id) WHERE held_out"""
    assert connection.sql(f1_sql).fetchall()[0][0] > 0.85

    flipped_labels_sql = "SELECT doc_id, if(held_out, 1 - toxic, toxic) AS toxic FROM labels JOIN scores USING (doc_id)"
    connection.execute(f"COPY ({flipped_labels_sql}) TO '{tmp_path}/labels.parquet'")
    connection.execute(f"COPY (FROM documents) TO '{tmp_path}/documents.parquet'")
    rerun_scores = dict(
        jobs.document_toxicity(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert rerun_scores == pytest.approx(dict(zip(scores.doc_id, scores.score)))


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, large_dir):
    ground_truth_sql = """SELECT q.vec_id, e.vec_id FROM embeddings q JOIN embeddings e ON q.vec_id <> e.vec_id
               WHERE q.vec_id % 20 = 0
               QUALIFY row_number() OVER (PARTITION BY q.vec_id
                                          ORDER BY list_dot_product(q.embedding, e.embedding) DESC) <= 20"""
    actual = bag(jobs.nearest_embeddings(spark, large_dir).select("query_id", "vec_id"))
    assert (
        actual & bag(fetch_sql_rows(large_dir, ground_truth_sql))
    ).total() >= 0.9 * actual.total()


def test_token_counts_match_tokenizer_library(spark, sample_dir):
    encode = library_encoder(jobs.COUNTING_TOKENIZER)
    rows = fetch_sql_rows(
        sample_dir, "SELECT doc_id, strlen(text), text FROM documents"
    )
    counts = [(doc_id, size, len(encode(text))) for doc_id, size, text in rows]
    assert bag(jobs.document_token_counts(spark, sample_dir)) == bag(
        (*row, row[2] > 512) for row in counts
    )


def test_sample_packing_overhead_is_under_one_percent(spark, sample_dir):
    placements = (
        jobs.packed_documents(spark, sample_dir)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    assert (
        count_sequences(placements, 4096)
        < 1.01 * sum(row.length for row in placements) / 4096
    )
