"""Skew tests for the corpus operators, using large-table plans with at least a third of the rows in one group."""

from __future__ import annotations

import random

import pytest

from snapledger.llm.decontamination import mark_contamination
from snapledger.llm.documents import ROW_KEY_EXPR, with_annotations
from snapledger.llm.jaccard import JaccardJoin
from snapledger.llm.substrings import deduplicate_substrings
from snapledger.llm.urls import classify_urls
from snapledger.operators.skew import HotKeys
from snapledger.settings import configured
from snapledger.sources.small import create_local_df
from tests.llm.corpus import documents
from tests.support import bag, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def split_keys(monkeypatch) -> set[str]:
    """Record the join columns in which a hot key is detected."""
    skewed_columns = set()
    original_find = HotKeys.find

    def record_skewed_columns(rows, keys, **kwargs):
        if hot_keys := original_find(rows, keys, **kwargs):
            skewed_columns.update(keys)
        return hot_keys

    monkeypatch.setattr(HotKeys, "find", record_skewed_columns)
    return skewed_columns


def make_words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}x{i}" for i in range(count)]


def test_large_exact_and_near_duplicate_groups_trigger_skew_handling(spark, split_keys):
    rng = random.Random(1)
    original = make_words("near", 20)
    near_duplicates = [
        [*original[:pos], f"edit{n}", *original[pos + 1 :]]
        for n, pos in enumerate(rng.choices(range(20), k=400))
    ]
    texts = [
        *near_duplicates,
        *[make_words("same", 20)] * 400,
        *(make_words(f"own{n}", 20) for n in range(400)),
    ]
    components_df = JaccardJoin(shingle_words=1).components(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    expected = enumerate([*[0] * 400, *[400] * 400, *range(800, 1200)])
    assert bag(components_df.select("doc_id", "component_id")) == bag(expected)
    assert split_keys >= {"fingerprint", "component", "token"} and split_keys & {
        "node",
        "other",
    }


def test_frequent_passage_triggers_skew_handling(spark, split_keys):
    rows = [
        (n, " ".join(make_words(f"own{n}", 4) + make_words("shared", 9) * (n % 3 == 0)))
        for n in range(300)
    ]
    deduped_df = deduplicate_substrings(documents(spark, rows), window=2, max_subtree=8)
    assert bag(deduped_df.select("doc_id", "n_removed")) == bag(
        (n, 9 * (n > 0 and n % 3 == 0)) for n in range(300)
    )
    assert "leaf" in split_keys


def test_frequent_benchmark_passage_triggers_skew_handling(spark, split_keys):
    rows = [
        (n, " ".join(make_words(f"own{n}", 4) + make_words("quiz", 11) * (n % 3 == 0)))
        for n in range(300)
    ]
    items = [
        (1, " ".join(make_words("quiz", 11))),
        (2, " ".join(make_words("quiz", 10))),
    ]
    marked_df = mark_contamination(
        documents(spark, rows), documents(spark, items, "item_id BIGINT, text STRING")
    )
    actual_df = marked_df.selectExpr("doc_id", "n_hit", "size(item_ids)")
    assert bag(actual_df) == bag((n, 0, 0) if n % 3 else (n, 11, 2) for n in range(300))
    assert "phrase" in split_keys


def test_pages_with_hot_url_are_not_shuffled(spark):
    pages_df = spark.range(3000).selectExpr(
        "'https://example.org/' || IF(id < 10, 'open/' || id, 'closed') AS url"
    )
    rules_df = create_local_df(
        spark,
        [("example.org", "/closed", "block")],
        "host STRING, path STRING, verdict STRING",
    )
    classified_df = classify_urls(pages_df, rules_df)
    assert bag(classified_df.select("verdict")) == {("allow",): 10, ("block",): 2990}
    assert count_shuffled_rows(classified_df) < 100


def test_annotation_join_spreads_duplicate_rows_across_partitions(spark):
    docs_df = spark.range(0, 1600, 1, 16).selectExpr(
        "IF(id < 10, id, NULL) AS doc_id", "'same' AS text"
    )
    annotations_df = (
        docs_df.filter("doc_id IS NULL OR doc_id = 3")
        .selectExpr(ROW_KEY_EXPR, "true AS found")
        .distinct()
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_rows = (
            with_annotations(docs_df, annotations_df)
            .selectExpr("found", "spark_partition_id() AS task")
            .collect()
        )
    assert bag(row[:1] for row in joined_rows) == {(True,): 1591, (None,): 9}
    assert max(bag(row[1:] for row in joined_rows).values()) <= 800
