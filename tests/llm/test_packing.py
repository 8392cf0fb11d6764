"""Tests that sequence packing preserves every token and leaves little unused capacity."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from snapledger.llm.packing_plan import plan_packing
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_overlapping_corpus
from tests.llm.test_tokens import library_encoder
from tests.support import bag

TOKENIZER = "word_bpe_49k.json"


def count_sequences(placements, capacity: int) -> int:
    """Count sequences, asserting that (sequence, offset, length) placements fill them from 0 without gaps or overflow."""
    used_tokens: dict[int, int] = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == used_tokens[sequence_id] <= capacity - length
        used_tokens[sequence_id] += length
    assert sorted(used_tokens) == list(range(len(used_tokens)))
    return len(used_tokens)


def count_planned_sequences(histogram, capacity: int, groups: int = 256) -> int:
    plan = plan_packing(histogram, capacity, groups)
    items = [
        (placement, index) for placement in plan for index in range(placement.count)
    ]
    ranks = sorted((p.length, p.first_rank + index) for p, index in items)
    assert ranks == sorted(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    placements = (
        (p.first_sequence + n // p.each, p.offset + n % p.each * p.length, p.length)
        for p, n in items
    )
    return count_sequences(placements, capacity)


@settings(max_examples=150, deadline=None, database=None)
@given(
    histogram=st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    groups=st.integers(1, 30),
)
def test_plan_places_every_item_without_overlap(histogram, groups):
    assert count_planned_sequences(histogram, 60, groups) <= sum(histogram.values())


def test_bin_configurations_outperform_best_fit_alone():
    """Best-fit decreasing would pair the length-40 items and need 700 sequences."""
    assert count_planned_sequences({40: 600, 30: 1200}, 100, groups=6) == 600


def test_packing_overhead_is_under_half_a_percent_for_realistic_lengths():
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(6.6, 1)) + 1, 4096) for _ in range(50_000)]
    assert count_planned_sequences(Counter(lengths), 4096) < 1.005 * sum(lengths) / 4096


def test_plan_size_does_not_grow_with_item_count():
    plan = plan_packing({length: 10**9 + length for length in range(1, 513)}, 512)
    assert len(plan) < 5 * 512


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *generate_overlapping_corpus(1, 200, 500, 40),
        *[(9100, "a common length")] * 150,
        *EDGE_CASE_DOCUMENTS,
    ]
    chunks_df = chunk_documents(
        documents(spark, rows), TOKENIZER, end_id=1, capacity=64
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'own' AS rank", "'replaced' AS offset"), capacity=64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    placements = packed_df.collect()
    assert count_sequences(
        ((r.sequence_id, r.offset, r.length) for r in placements), 64
    ) == len(sequences)

    encoded = (
        (doc_id, [*library_encoder(TOKENIZER)(text or ""), 1]) for doc_id, text in rows
    )
    expected = [
        (n, pos // 64, pos, "own", *ids[pos : pos + 64])
        for n, ids in encoded
        for pos in range(0, len(ids), 64)
    ]
    actual = [
        (
            r.doc_id,
            r.piece,
            r.start,
            r.rank,
            *sequences[r.sequence_id][r.offset :][: r.length],
        )
        for r in placements
    ]
    assert bag(actual) == bag(expected)


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        pack_chunks(documents(spark, [(length,)], "length INT"), capacity=64)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_chunks(
            chunk_documents(documents(spark, []), TOKENIZER, end_id=1)
        ).collect()
        == []
    )
