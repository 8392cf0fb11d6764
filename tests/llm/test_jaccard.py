"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from snapledger.llm import jaccard
from snapledger.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    generate_overlapping_corpus,
    sliding_windows,
    split_words,
)
from tests.support import bag


def shingle_sets(rows, size: int) -> list[frozenset]:
    texts = (split_words(ascii_lower(text)) for _, text in rows)
    return [
        frozenset(sliding_windows(words, min(size, len(words))) if words else ())
        for words in texts
    ]


def reference_similar_pairs(
    sets: list[frozenset], threshold: str
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if left
        and Fraction(len(left & right), len(left | right)) >= Fraction(threshold)
    ]


@pytest.mark.parametrize(
    ("size", "threshold", "orders", "vocabulary", "length"),
    [(4, "0.85", 3, 500, 70), (1, "0.6", 2, 12, 14), (2, "1", 1, 2, 6)],
    ids=["chains of edits", "all shingles common", "equal sets only"],
)
def test_components_match_all_pairs_reference(
    spark, monkeypatch, size, threshold, orders, vocabulary, length
):
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 4)
    rows = [
        *generate_overlapping_corpus(size, 250, vocabulary, length),
        *EDGE_CASE_DOCUMENTS,
    ]
    sets = shingle_sets(rows, size)
    components = [{index} for index in range(len(rows))]
    for left, right in reference_similar_pairs(sets, threshold):
        merged = components[left] | components[right]
        for index in merged:
            components[index] = merged
    min_doc_ids = [
        min((rows[n][0] for n in component if rows[n][0] is not None), default=None)
        for component in components
    ]
    actual_df = JaccardJoin(size, float(threshold), orders).components(
        documents(spark, rows)
    )
    assert bag(actual_df) == bag(
        zip((doc_id for doc_id, _ in rows), map(len, sets), min_doc_ids)
    )


def test_links_and_members_reconstruct_all_similar_pairs(spark):
    rows = generate_overlapping_corpus(7, 120, 40, 30)
    links_df, members_df = JaccardJoin(2, 0.7).links(documents(spark, rows))
    set_id_by_doc = dict(members_df.collect())
    edges = {frozenset(link[:2]) for link in links_df.collect()}
    actual_pairs = [
        (i, j)
        for (i, left), (j, right) in combinations(
            enumerate(set_id_by_doc[doc_id] for doc_id, _ in rows), 2
        )
        if left is not None and (left == right or {left, right} in edges)
    ]
    assert actual_pairs == reference_similar_pairs(shingle_sets(rows, 2), "0.7")


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    rng = random.Random(1)
    original = [f"w{n}" for n in range(200)]
    comparison_counts = []
    edit_positions = (rng.randrange(200) for _ in range(1500))
    rows = [
        (n, " ".join([*original[:pos], f"edit{n}", *original[pos + 1 :]]))
        for n, pos in enumerate(edit_positions)
    ]
    original_verified = JaccardJoin._verified

    def count_comparisons(join, candidates, *args):
        comparison_counts.append(candidates.toDF("a", "b").distinct().count())
        return original_verified(join, candidates, *args)

    monkeypatch.setattr(JaccardJoin, "_verified", count_comparisons)
    assert bag(
        JaccardJoin().components(documents(spark, rows)).select("component_id")
    ) == {(0,): len(rows)}
    assert sum(comparison_counts) < 5 * len(rows)


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    rows = [
        *((n, "a b c d e") for n in (5, 5, None)),
        (7, "A b c d"),
        (8, "a b c"),
        (9, None),
        (10, None),
    ]
    deduped_df = JaccardJoin(1, 0.8).drop_near_duplicates(documents(spark, rows))
    assert bag(deduped_df) == bag(documents(spark, [rows[0], *rows[4:]]))


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []
