"""Tests for substring deduplication against a reference that indexes every sliding window in a dict."""

from __future__ import annotations

import random

import pytest

from snapledger.llm import substrings
from snapledger.llm.substrings import deduplicate_substrings
from snapledger.settings import configured
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_overlapping_corpus,
    sliding_windows,
    split_words,
)
from tests.support import bag


def reference_substring_dedup(rows, window: int) -> list[tuple]:
    min_doc_ids: dict[tuple, int] = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(sliding_windows(split_words(text), window), doc_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = [] if doc_id is None else sliding_windows(words, window)
        duplicate_starts = (
            start for start, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return results


@pytest.mark.parametrize(
    ("window", "vocabulary", "max_subtree"),
    [(50, 1000, 1024), (12, 2, 6), (5, 30, 1), (1, 3000, 4)],
    ids=["long windows", "crowded prefixes", "only longest prefixes", "single words"],
)
def test_removes_exactly_the_words_in_duplicate_windows(
    spark, window, vocabulary, max_subtree
):
    periodic_rows = [
        (9100, "ha " * 20_000),
        (9101, "ha ho " * 40 + "ha " * 60),
        (9102, "ho ha " * 90),
    ]
    rows = [
        *generate_overlapping_corpus(window, 150, vocabulary, 3 * window + 9),
        *periodic_rows,
        *EDGE_CASE_DOCUMENTS,
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        result = deduplicate_substrings(
            documents(spark, rows), window, max_subtree
        ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in result
    ]
    assert bag(actual) == bag(reference_substring_dedup(rows, window))


@pytest.mark.parametrize("max_subtree", [2, 1024])
def test_periodic_runs_match_reference_for_any_period(spark, max_subtree):
    rng, window = random.Random(1), 9

    def make_periodic_run() -> list[str]:
        period = rng.randint(1, window + 3)
        phase = rng.randrange(window)
        size = rng.choice([window - 1, window, window + 1, 7 * window])
        return [f"p{period}w{(phase + offset) % period}" for offset in range(size)]

    # Synthetic texts of a few periodic runs each. Some contain only one window of a run that others contain in full.
    rows = [
        (
            n,
            " ".join(
                word for _ in range(rng.randint(1, 3)) for word in make_periodic_run()
            ),
        )
        for n in range(120)
    ]
    result = deduplicate_substrings(
        documents(spark, rows), window, max_subtree
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in result
    ]
    assert bag(actual) == bag(reference_substring_dedup(rows, window))


def test_leaf_join_input_does_not_grow_with_periodic_run_length(spark, monkeypatch):
    original_join_lookup = substrings.join_lookup
    join_row_counts = {100: 0, 1000: 0}

    def count_join_rows(rows, *args):
        join_row_counts[repetitions] += rows.count()
        return original_join_lookup(rows, *args)

    monkeypatch.setattr(substrings, "join_lookup", count_join_rows)
    for repetitions in join_row_counts:
        # Synthetic texts that repeat one pair of words.
        deduped_df = deduplicate_substrings(
            documents(spark, [(n, "tick tock " * repetitions) for n in range(20)]),
            max_subtree=8,
        )
        assert bag(deduped_df.select("doc_id", "n_removed")) == bag(
            (n, 2 * repetitions * (n > 0)) for n in range(20)
        )
    assert 0 < join_row_counts[100] == join_row_counts[1000] <= 3 * 20


def test_preserves_remaining_text_and_other_columns(spark):
    rows = [(1, "a b c a b c"), (2, " Keep\tthis a  b\nc\nand this a b c "), (3, None)]
    result = (
        deduplicate_substrings(documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        "a b c a b c",
        " Keep\tthis\nand this ",
        None,
    ]
    assert [list(map(tuple, row.repeats)) for row in result] == [
        [],
        [(2, 5), (7, 10)],
        [],
    ]
    assert {(row.spans, row.row_key, row.document) for row in result} == {("own",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
