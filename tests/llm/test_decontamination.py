"""Tests for benchmark decontamination against a brute-force n-gram search. The benchmark is synthetic."""

from __future__ import annotations

import re

import pytest

from snapledger.llm.decontamination import drop_contaminated, mark_contamination
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    generate_overlapping_corpus,
    sliding_windows,
)
from tests.support import bag


def benchmark(spark, items):
    return documents(spark, items, "item_id BIGINT, text STRING")


def normalise_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(
    doc_id: int | None, text: str | None, items, window: int
) -> tuple:
    words = normalise_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        size = min(window, len(normalise_words(item_text)))
        item_ngrams = set(sliding_windows(normalise_words(item_text), size)) - {()}
        for start, ngram in enumerate(sliding_windows(words, size)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    clean_words = tuple(
        word for position, word in enumerate(words) if position not in hit_positions
    )
    return (
        doc_id,
        len(words),
        len(hit_positions),
        tuple(sorted(matched_item_ids - {None})),
        clean_words,
    )


@pytest.mark.parametrize("max_broadcast", [10_000, 0], ids=["hash set", "filter"])
def test_marks_exactly_the_words_in_benchmark_ngrams(spark, at_scale, max_broadcast):
    overlapping_rows = generate_overlapping_corpus(1, 160, 25, 30)
    items = [
        *overlapping_rows[-12:],
        (900, "VERY, same!"),
        (900, "ΟΔΟΣ straße"),
        (None, "one"),
        (901, None),
        (902, "?!"),
    ]
    rows = [
        *overlapping_rows[:-12],
        (9100, "οδος straße" + " very same and" * 20_000),
        *EDGE_CASE_DOCUMENTS,
    ]
    marked_rows = mark_contamination(
        documents(spark, rows), benchmark(spark, items), 5, max_broadcast
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            tuple(r.item_ids),
            tuple(normalise_words(r.clean_text)),
        )
        for r in marked_rows
    ]
    assert bag(actual) == bag(reference_contamination(*row, items, 5) for row in rows)


def test_removes_contaminated_spans_or_whole_documents(spark):
    rows = [
        (1, "Quiz: What is\ntwo plus two? Four."),
        (2, "What is two?"),
        (2, "What is two?"),
        (3, None),
    ]
    corpus_df = documents(spark, rows)
    benchmark_df = benchmark(spark, [(7, "what is two plus two")])
    marked_row = mark_contamination(corpus_df, benchmark_df).filter("n_hit > 0").first()
    assert (marked_row.clean_text, marked_row.hit_spans, marked_row.spans) == (
        "Quiz? Four.",
        [(1, 6)],
        "own",
    )
    assert bag(drop_contaminated(corpus_df, benchmark_df)) == bag(
        documents(spark, rows[1:])
    )


def test_empty_benchmark_or_corpus_has_no_contamination(spark):
    corpus_df = documents(spark, EDGE_CASE_DOCUMENTS)
    assert bag(drop_contaminated(corpus_df, benchmark(spark, []))) == bag(corpus_df)
    assert (
        mark_contamination(
            documents(spark, []), benchmark(spark, [(1, "one")])
        ).collect()
        == []
    )
