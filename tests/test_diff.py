"""Tests for computing change logs between two versions of a table."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapledger import Comparison, Layout, apply_change_log, change_log
from snapledger.operators.diff import diff_rows, find_deleted_keys
from snapledger.sources.small import create_local_df
from tests.support import PEOPLE, bag, people

STORED = [
    ("1", "Ada", "Ulm"),
    ("2", "Bo", "Jena"),
    ("3", "Cy", None),
    ("4", "Di", "Hof"),
]
DELIVERED = [
    ("1", "Ada", "Ulm"),
    ("2", "Bo", "Gera"),
    ("3", "Cy", "Kiel"),
    ("5", "Ed", None),
]
CHANGES_IGNORING_NULLS = [
    ("2", "Bo", "Gera", "U"),
    ("4", None, None, "D"),
    ("5", "Ed", None, "I"),
]

values = st.sampled_from([None, "", "a", "A", "a "])
tables = st.dictionaries(st.sampled_from("123456"), st.tuples(values, values)).map(
    lambda rows: [(key, *attributes) for key, attributes in rows.items()]
)


@pytest.mark.parametrize(
    ("comparison", "expected"),
    [
        (Comparison.PLAIN, CHANGES_IGNORING_NULLS),
        (Comparison.EXACT, [*CHANGES_IGNORING_NULLS, ("3", "Cy", "Kiel", "U")]),
    ],
)
def test_only_exact_comparison_detects_change_from_null(spark, comparison, expected):
    changes_df = change_log(
        people(spark, STORED), people(spark, DELIVERED), PEOPLE, comparison
    )
    assert bag(changes_df) == bag(expected)


def test_null_keys_on_either_side_produce_deletes(spark, either_scale):
    target_df = people(spark, [(None, "Ada", "Ulm")] * 30)
    source_df = people(spark, [(None, "Bo", "Hof")])
    expected = {(None, None, None, "D"): 30, (None, "Bo", "Hof", "D"): 1}
    assert bag(change_log(target_df, source_df, PEOPLE)) == expected


def test_duplicate_keys_produce_one_update_per_differing_pair(spark, either_scale):
    stored = [("1", "Ada", f"town {n % 7}") for n in range(300)] + [
        ("2", "Bo", None)
    ] * 40
    delivered = [("1", "Ada", f"town {n % 5}") for n in range(50)] + [
        ("3", "Cy", None)
    ] * 40
    expected = Counter(
        (*new, "U")
        for old in stored
        for new in delivered
        if old[0] == new[0] and old != new
    )
    expected.update({("2", None, None, "D"): 40, ("3", "Cy", None, "I"): 40})
    assert (
        bag(change_log(people(spark, stored), people(spark, delivered), PEOPLE))
        == expected
    )


def test_handles_typed_columns_special_names_and_composite_key(spark):
    schema = "`a.b` INT, `key 2` BIGINT, `se``lect` DOUBLE, tags ARRAY<INT>"
    layout = Layout(("a.b", "key 2", "se`lect", "tags"), ("a.b", "key 2"))
    nan = float("nan")
    target_df = create_local_df(
        spark, [(1, 1, nan, [1]), (1, 2, 0.0, None), (2, 1, 1.5, [1, 2])], schema
    )
    source_df = create_local_df(
        spark, [(1, 1, nan, [1]), (1, 2, -0.0, None), (2, 1, 1.5, [2, 1])], schema
    )
    assert list(map(tuple, change_log(target_df, source_df, layout).collect())) == [
        (2, 1, 1.5, [2, 1], "U")
    ]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(stored=tables, delivered=tables)
def test_applying_change_log_reproduces_snapshot(spark, stored, delivered):
    target_df = people(spark, stored)
    changes_df = change_log(target_df, people(spark, delivered), PEOPLE)
    assert bag(apply_change_log(target_df, changes_df, PEOPLE).rows()) == bag(delivered)


def test_diff_rows_counts_duplicates(spark):
    ada = ("1", "Ada", None)
    null_row = (None, None, None)
    changes_df = diff_rows(
        people(spark, [ada] * 3 + [null_row]),
        people(spark, [ada] + [null_row] * 3),
        PEOPLE,
    )
    assert bag(changes_df) == {(*ada, "DELETE"): 2, (*null_row, "INSERT"): 2}


def test_deleted_keys_are_distinct_and_non_null(spark):
    target_df = people(spark, [*STORED, *STORED, (None, "Ed", None)])
    assert bag(find_deleted_keys(target_df, people(spark, DELIVERED), ["id"])) == bag(
        [("4",)]
    )


def test_keys_must_be_columns():
    with pytest.raises(ValueError, match="some of the columns"):
        Layout(("name",), ("id",))
