"""Tests for Stupid Backoff scores against a recursive, Counter-based reference implementation."""

from __future__ import annotations

from collections import Counter
from math import log10

import pytest

from snapledger.llm import counting
from snapledger.llm.backoff import backoff_scores
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    generate_overlapping_corpus,
    sliding_windows,
    split_words,
)
from tests.support import bag, get_executed_plan


def reference_scores(rows, order: int) -> list[tuple]:
    texts = [split_words(ascii_lower(text)) for _, text in rows]
    counts = Counter(
        ngram
        for words in texts
        for n in range(order)
        for ngram in sliding_windows(words, n + 1)
    )
    counts[()] = sum(map(len, texts))

    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / counts[()]
        return (
            (counts[ngram] - 1) / (counts[ngram[:-1]] - 1)
            if counts[ngram] > 1
            else 0.4 * score_ngram(ngram[1:])
        )

    def sum_log_scores(words: list[str]) -> float:
        return sum(
            log10(score_ngram(tuple(words[max(end - order, 0) : end])))
            for end in range(1, len(words) + 1)
        )

    return [
        (doc_id, len(words), round(sum_log_scores(words), 5))
        for (doc_id, _), words in zip(rows, texts)
    ]


@pytest.mark.parametrize(
    ("order", "partition_bytes"),
    [(4, 2**20), (1, 1)],
    ids=["hash join", "spilling join"],
)
def test_scores_use_counts_from_all_batches(spark, monkeypatch, order, partition_bytes):
    monkeypatch.setattr(counting, "BATCH_BYTES", 1000)
    monkeypatch.setattr(counting, "_STORED_BYTES_PER_PARTITION", partition_bytes)
    monkeypatch.setattr(counting, "_MAX_PARTITIONS", 64)
    rows = [
        *generate_overlapping_corpus(order, 200, 60, 30),
        (9100, "the very " * 30_000),
        *EDGE_CASE_DOCUMENTS,
    ]
    scores = backoff_scores(documents(spark, rows), order).collect()
    assert bag((r.doc_id, r.n_words, round(r.log10_score, 5)) for r in scores) == bag(
        reference_scores(rows, order)
    )
    assert all((row.perplexity is None) == (row.n_words == 0) for row in scores)


def test_count_and_join_share_one_shuffle(spark, monkeypatch):
    original_shared_totals = counting._shared_totals
    plans = []

    def record_plan(*args):
        plans.append(get_executed_plan(original_shared_totals(*args)))
        return original_shared_totals(*args)

    monkeypatch.setattr(counting, "_shared_totals", record_plan)
    scores_df = backoff_scores(
        documents(spark, [(1, "a b"), (2, "a b"), (3, "y z")]), order=1
    )
    assert dict(scores_df.select("doc_id", "perplexity").collect()) == pytest.approx(
        {1: 5, 2: 5, 3: 15}
    )
    assert [(plan.count("MapInArrow"), plan.count("- Exchange")) for plan in plans] == [
        (1, 1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert backoff_scores(documents(spark, [])).collect() == []
