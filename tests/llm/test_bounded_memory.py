"""Tests that results are independent of the batch slicing and buffer limits that bound task memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from snapledger.llm import language
from snapledger.llm.jaccard import JaccardJoin
from snapledger.llm.substrings import deduplicate_substrings
from snapledger.llm.tasks import (
    BUFFER_SETTINGS,
    SLICE_BYTES,
    configure_buffer_limits,
    slice_batches,
)
from snapledger.settings import configured
from tests.llm.corpus import documents

LONG_TEXT_WORD_COUNT = SLICE_BYTES // 8


def make_long_text(prefix: str) -> str:
    """Build a synthetic text of distinct words, long enough that two cannot fit in one slice."""
    return " ".join(f"{prefix}{i}" for i in range(LONG_TEXT_WORD_COUNT))


def test_slicing_preserves_row_order_and_does_not_split_long_texts():
    texts = ["ab", None, "cd", "a text beyond the limit", "", "e"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], limit=4)
    ]
    assert sum(slices, []) == texts
    assert ["a text beyond the limit"] in slices


def test_detects_duplicates_across_slices_of_one_batch(spark):
    rows = [
        (1, make_long_text("a")),
        (2, None),
        (3, make_long_text("b")),
        (4, f"a new start {make_long_text('a')}"),
    ]
    corpus_df = documents(spark, rows).coalesce(1)
    removed_counts = dict(
        deduplicate_substrings(corpus_df).select("doc_id", "n_removed").collect()
    )
    assert removed_counts == {1: 0, 2: 0, 3: 0, 4: LONG_TEXT_WORD_COUNT}
    component_ids = dict(
        JaccardJoin().components(corpus_df).select("doc_id", "component_id").collect()
    )
    assert component_ids == {1: 1, 2: 2, 3: 3, 4: 1}


def test_language_ngram_counts_are_unchanged_by_buffer_flushes(monkeypatch):
    batches = [
        pa.record_batch({"lang": ["x"], "text": [text]})
        for text in ("abab ab", "42", "ab cd")
    ]

    def collect_ngrams() -> tuple[int, list[int]]:
        chunks = [
            np.repeat(ngrams, counts)
            for _, ngrams, counts in language._count_ngrams(iter(batches))
        ]
        return len(chunks), sorted(np.concatenate(chunks).tolist())

    default_flushes, default_ngrams = collect_ngrams()
    monkeypatch.setattr(language, "_HELD_NGRAMS", 1)
    small_buffer_flushes, small_buffer_ngrams = collect_ngrams()
    assert (default_flushes, small_buffer_flushes) == (1, 2)
    assert default_ngrams == small_buffer_ngrams


def test_buffer_defaults_do_not_override_user_settings(spark):
    for key in BUFFER_SETTINGS:
        spark.conf.unset(key)
    user_settings = {"spark.sql.execution.arrow.maxBytesPerBatch": "9m"}
    with configured(spark, user_settings):
        configure_buffer_limits(spark)
        assert {
            key: spark.conf.get(key) for key in BUFFER_SETTINGS
        } == BUFFER_SETTINGS | user_settings
