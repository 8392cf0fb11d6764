"""Tests for corpus-wide n-gram counts against a plain Python Counter. All texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from snapledger.llm import counting
from snapledger.llm.arrays import to_list_array
from snapledger.llm.staging import StagingArea
from snapledger.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_overlapping_corpus,
    split_words,
)
from tests.support import bag, get_executed_plan


def word_counts(spark, rows) -> Counter:
    """Return each row's ID with the corpus-wide count of each of its words, as a multiset."""

    def look_up_counts(batch, counts):
        words = Words.split(batch["text"])
        return batch["doc_id"], to_list_array(counts.of(words.hashes), words.offsets)

    with StagingArea(spark) as staging:
        extractors = [lambda texts: Words.split(texts).hashes]
        schema = "doc_id BIGINT, counts ARRAY<BIGINT>"
        counts_df = counting.map_with_counts(
            documents(spark, rows), extractors, look_up_counts, schema, staging
        )
        return bag((row.doc_id, tuple(row.counts)) for row in counts_df.collect())


@pytest.mark.parametrize(
    "rows",
    [
        [
            *generate_overlapping_corpus(1, 100, 200, 30),
            (9100, "the very " * 5000),
            *EDGE_CASE_DOCUMENTS,
        ],
        [(doc_id, f"w{doc_id} " * 400) for doc_id in range(5)],
        [(1, None), (1, None), (None, " ")],
    ],
    ids=["odd rows", "nothing shared", "no words"],
)
def test_counts_are_exact_with_many_partitions_per_task(spark, monkeypatch, rows):
    monkeypatch.setattr(counting, "BATCH_BYTES", 1000)
    monkeypatch.setattr(counting, "_STORED_BYTES_PER_PARTITION", 100)
    monkeypatch.setattr(counting, "_MAX_PARTITIONS", 1)
    totals = Counter(word for _, text in rows for word in split_words(text))
    assert word_counts(spark, rows) == bag(
        (n, tuple(totals[word] for word in split_words(text))) for n, text in rows
    )


def test_ngrams_are_read_once_and_never_exploded(spark, monkeypatch):
    original_shared_totals = counting._shared_totals
    plans = []

    def record_plan(*args):
        plans.append(get_executed_plan(original_shared_totals(*args)))
        return original_shared_totals(*args)

    monkeypatch.setattr(counting, "_shared_totals", record_plan)
    assert word_counts(spark, [(1, "a b a"), (2, "b c")]) == bag(
        [(1, (2, 2, 2)), (2, (2, 1))]
    )
    assert [re.findall("Generate|ReusedExchange", plan) for plan in plans] == [[]]


def test_total_count_can_exceed_32_bits():
    partial_counts = pa.table(
        {"batch": [0, 1, 2], "first": [0] * 3, "ngrams": [[7]] * 3}
    )
    partial_counts = partial_counts.append_column(
        "counts", pa.array([[2**31 - 1]] * 3, pa.list_(pa.int32()))
    )
    _, sizes, contents = counting._count_and_join(partial_counts)
    counts = counting.CorpusCounts(
        pa.table({"extractor": [0], "bytes": sizes[:1], "content": contents[:1]})
    )
    assert counts.of(np.array([7], np.uint64)).tolist() == [3 * (2**31 - 1)]
