"""Tests for merge clauses and deletes by key."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from snapledger import merge
from snapledger.operators.merge import split_by_keys
from tests.support import PEOPLE, bag, people

ADA = ("1", "Ada", "Ulm")
BO = ("2", "Bo", "Jena")
CY = ("3", "Cy", None)
KEYLESS = (None, "Di", "Ulm")


def test_each_clause_applies_only_when_its_condition_is_true(spark, either_scale):
    source_rows = [
        ("1", "Ada", None, "U"),
        ("2", None, None, "D"),
        ("3", "not applied", None, "I"),
        ("4", "Ed", "Hof", "I"),
        ("5", "not applied", None, "U"),
        ("6", "not applied", None, None),
    ]
    result = merge(
        people(spark, [ADA] * 200 + [BO, CY, KEYLESS]),
        people(spark, source_rows, "cdc STRING"),
        PEOPLE,
        delete="source.cdc = 'D'",
        update="source.cdc = 'U'",
        insert="source.cdc = 'I'",
    )
    assert bag(result.report()) == {
        ("1", "Ada", None, "updated"): 200,
        (*BO, "deleted"): 1,
        (*CY, "kept"): 1,
        (*KEYLESS, "kept"): 1,
        ("4", "Ed", "Hof", "inserted"): 1,
    }


def test_deletes_unmatched_target_rows_only_when_condition_is_true(spark):
    target_df = people(spark, [ADA, BO, CY, KEYLESS])
    result = merge(
        target_df, people(spark, [ADA]), PEOPLE, delete_unmatched="target.city = 'Ulm'"
    )
    assert bag(result.rows()) == bag([ADA, BO, CY])


def test_noop_update_emits_no_changes(spark):
    result = merge(
        people(spark, [ADA, BO]),
        people(spark, [("1", None, "Ulm"), ("2", None, "Gera")]),
        PEOPLE,
        update="true",
        assignments={"name": "coalesce(source.name, target.name)"},
    )
    assert bag(result.changes()) == bag(
        [(*BO, "DELETE", True), ("2", "Bo", "Gera", "INSERT", True)]
    )


def test_fails_when_multiple_source_rows_match_target_key(spark):
    source_df = people(spark, [("1", "Ada", "Hof"), ("1", "Ada", "Kiel")])
    with pytest.raises(PySparkException, match="several source rows match"):
        merge(people(spark, [ADA]), source_df, PEOPLE, update="true").rows().collect()


def test_inserts_all_duplicate_source_rows_for_new_key(spark):
    result = merge(
        people(spark, [ADA]), people(spark, [BO, BO, KEYLESS]), PEOPLE, insert="true"
    )
    assert bag(result.rows()) == bag([ADA, BO, BO, KEYLESS])


def test_split_by_keys_does_not_drop_or_duplicate_rows(spark, either_scale):
    rows = [ADA] * 200 + [BO] + [KEYLESS] * 50
    lookup_rows = [ADA, ADA, CY, KEYLESS]
    matched_df, unmatched_df = split_by_keys(
        people(spark, rows), people(spark, lookup_rows), PEOPLE.keys
    )
    assert (bag(matched_df), bag(unmatched_df)) == ({ADA: 200}, {BO: 1, KEYLESS: 50})


def test_assignments_apply_to_updates_but_not_to_inserts(spark, either_scale):
    result = merge(
        people(spark, [ADA, KEYLESS]),
        people(spark, [("1", "Ada", "Hof"), BO, CY]),
        PEOPLE,
        update="true",
        insert="source.city IS NOT NULL",
        assignments={"city": "concat(target.city, ' and ', source.city)"},
        unique_source=True,
    )
    assert bag(result.rows()) == bag([("1", "Ada", "Ulm and Hof"), KEYLESS, BO])
