"""Tests for feed specs, parsing, masking and ingestion. The feed and secrets are synthetic."""

from __future__ import annotations

import json
import os
import unicodedata
from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

import numpy as np
import pytest

from snapledger import FeedSpec, FieldSpec, ingest_files, settings
from snapledger.functions.parsing import parse_date, parse_number
from snapledger.functions.sql import literal
from snapledger.functions.text import normalize_nfc
from snapledger.quality.masking import mask_integer, mask_text
from snapledger.quality.validation import Validator
from snapledger.sources.small import create_local_df
from snapledger.sources.workspace import Workspace
from tests.support import bag, month

SECRET = "made-up secret"
SPEC = FeedSpec.from_json(
    json.dumps(
        {
            "name": "accounts",
            "targetName": "accounts_clean",
            "encoding": "ISO-8859-1",
            "recordDelimiter": "~",
            "fieldDelimiter": ";",
            "severity": "Fatal",
            "validationSeverities": [{"validation": "maxValue", "severity": "Error"}],
            "threshold": 0.2,
            "failureThreshold": "0.7",
            "confidentialityLevel": 2,
            "outputFormat": "ORC",
            "fields": [
                {
                    "name": "acc",
                    "targetName": "account",
                    "type": "Number",
                    "primaryKey": True,
                    "nullable": False,
                    "minValue": 0,
                    "maxValue": 9999,
                    "anonymizationStrategy": "ranDOM",
                    "confidentialityLevel": 4,
                },
                {
                    "name": "amount",
                    "type": "number",
                    "decimalSeparator": ",",
                    "decimalPrecision": 2,
                    "consistencyChecks": "<= $cap; > -0,5",
                    "metrics": ["Count", "Mean", "Min"],
                },
                {"name": "cap", "type": "number", "exclude": True},
                {
                    "name": "town",
                    "format": "[A-Za-zöü]+",
                    "length": 5,
                    "severity": "error",
                },
                {
                    "name": "opened",
                    "type": "date",
                    "format": ["dd.MM.yyyy", "yyyyMMdd"],
                    "maxValue": "CurrentDate",
                    "validationSeverities": [
                        {"validation": "format", "severity": "Warning"}
                    ],
                },
            ],
        }
    )
)
EXPECTED_VIOLATIONS = {
    "2;1;5;Ulm;soon": ("format", "WARNING", False),
    "3;9,5;5;Ulm;": ("consistency", "FATAL", True),
    "10000;1;5;Ulm;": ("maxValue", "ERROR", True),
    "4;1;5;Ulm;20240102": ("maxValue", "ERROR", True),
    "5;1;5;Bremen;": ("length", "ERROR", True),
    "6;1;5;Ulm;": ("primaryKey", "FATAL", True),
    "+06;2;5;Hof;": ("primaryKey", "FATAL", True),
    ";1;5;Ulm;": ("nullable", "FATAL", True),
    "7;1": ("fieldCount", "FATAL", True),
}
VALID_RECORDS = ["1;2,50;5;Köln;31.12.2023", "8;;;;", "9;4;;;20240101"]


def evaluate_expression(spark, expression: str, texts: list) -> list:
    df = create_local_df(spark, [(text,) for text in texts], "text STRING")
    return [row[0] for row in df.selectExpr(expression).collect()]


def write_delivery_files(directory, deliveries: dict[int, list[str]]) -> str:
    directory.mkdir()
    for month_number, lines in deliveries.items():
        (directory / f"{month(month_number)}.dat").write_bytes(
            "~".join(lines).encode(SPEC.encoding)
        )
    return str(directory)


def test_parse_number_is_strict(spark):
    valid_inputs = {"007": 7, "+7": 7, "-0": 0, "9" * 18: 10**18 - 1}
    invalid_inputs = ["9" * 19, "1.0", "1e3", " 4", "4\n", "４", "+", "", None]
    assert evaluate_expression(
        spark, parse_number("text"), [*valid_inputs, *invalid_inputs]
    ) == [
        *valid_inputs.values(),
        *[None] * len(invalid_inputs),
    ]


def test_parse_date_requires_valid_date_and_exact_format(spark):
    valid_inputs = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "3 Mar 2020": date(2020, 3, 3),
    }
    invalid_inputs = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-01",
        "2024-01-01\n",
        "03 Mar 2020",
        "",
        None,
    ]
    date_expr = parse_date("text", ["yyyy-MM-dd", "d MMM yyyy"])
    assert evaluate_expression(spark, date_expr, [*valid_inputs, *invalid_inputs]) == [
        *valid_inputs.values(),
        *[None] * 7,
    ]


def test_normalize_nfc_composes_text_and_preserves_compatibility_characters(spark):
    texts = [
        "Mu\u0308ller",
        "\u212b",
        "\u1100\u1161",
        "q\u0307\u0323",
        "\ufb01",
        "\U0001f600",
        "plain",
        "",
    ]
    expected = [unicodedata.normalize("NFC", text) for text in texts]
    assert evaluate_expression(spark, normalize_nfc("text"), [*texts, None]) == [
        *expected,
        None,
    ]


def test_sql_literal_round_trips_special_characters(spark):
    texts = [
        "it's' OR '",
        "back\\slash\\",
        "${spark.app.name}",
        "a\nb\r",
        "\\u0041",
        "%_\\%",
        "\U0001f600",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


@pytest.mark.parametrize(("low", "high"), [(0, 99_999), (-5, 991), (3, 4), (7, 7)])
def test_masked_integers_are_a_permutation_of_their_range(spark, low, high):
    masked_df = mask_integer(
        spark.range(low - 1, high + 2), "id", low, high, SECRET, "field"
    )
    below_range, *in_range, above_range = masked_df.toArrow()[0].to_pylist()
    assert (below_range, sorted(in_range), above_range) == (
        None,
        list(range(low, high + 1)),
        None,
    )
    if high - low > 200:
        assert np.mean(np.arange(low, high + 1) == in_range) < 0.02
        assert abs(np.corrcoef(range(len(in_range)), in_range)[0, 1]) < 0.1


@pytest.mark.parametrize(
    "mask", [mask_text, partial(mask_integer, low=1 - 10**18, high=10**18 - 1)]
)
def test_masking_depends_on_secret_and_field(spark, mask):
    df = create_local_df(spark, [(1,), (1,), (2,), (None,)], "n BIGINT")
    masking_keys = [(SECRET, "a"), (SECRET, "b"), ("another", "a")]
    masked_dfs = [
        mask(df, "n", secret=secret, field=field) for secret, field in masking_keys
    ]
    results = [[row.n for row in masked_df.collect()] for masked_df in masked_dfs]
    assert all(
        first == duplicate != distinct and null_value is None
        for first, duplicate, distinct, null_value in results
    )
    assert len({result[0] for result in results}) == 3
    assert SECRET not in masked_dfs[0]._jdf.queryExecution().toString()


def test_invalid_rules_are_reported_and_skipped(spark):
    field = FieldSpec(
        "n",
        type="number",
        min_value="low",
        formats=("(",),
        consistency_checks="> 1;?;< $x",
    )
    validator = Validator(spark, FeedSpec("feed", (field,)), "day")
    assert [(c.validation, c.check_no) for c in validator.checks] == [
        ("type", None),
        ("consistency", 1),
    ]
    assert {rule.rule for rule in validator.unusable} == {"low", "(", "?", "< $x"}


def test_field_spec_rejects_unknown_type_or_metric():
    with pytest.raises(ValueError, match="type of n"):
        FieldSpec("n", type="money")
    with pytest.raises(ValueError, match="metrics of n"):
        replace(FieldSpec("n"), metrics=("Median",))


def test_spec_driven_ingestion_end_to_end(spark, tmp_path, either_scale):
    input_dir = write_delivery_files(
        tmp_path / "in",
        {
            1: [*VALID_RECORDS, "", *EXPECTED_VIOLATIONS],
            2: VALID_RECORDS,
            3: [VALID_RECORDS[0], "x", "y", "z"],
        },
    )
    result = ingest_files(
        spark, input_dir, SPEC, str(tmp_path / "out"), SECRET, Workspace(spark, "test")
    )

    verdicts_df = result.verdicts.read().drop("record_count", "rejected_share")
    assert bag(verdicts_df) == bag(
        [
            (month(1), 6, 2, "warning"),
            (month(2), 0, 0, "passed"),
            (month(3), 3, 0, "failed"),
        ]
    )
    violations_df = result.quarantine.read([month(1)]).select(
        "line_text", "validation", "severity", "rejected"
    )
    assert bag(violations_df) == bag(
        (line, *violation) for line, violation in EXPECTED_VIOLATIONS.items()
    )
    valid_rows = [
        (1, Decimal("2.50"), "Köln", date(2023, 12, 31)),
        (8, None, None, None),
        (9, Decimal(4), None, month(1)),
    ]
    accepted_rows = [(month(n), *row) for n in (1, 2) for row in valid_rows] + [
        (month(1), 2, Decimal(1), "Ulm", None)
    ]
    assert bag(result.accepted) == bag(accepted_rows)
    assert bag(result.metrics["amount"].read()) == bag(
        [(month(1), 3, 2.5, 1), (month(2), 2, 3.25, 2.5)]
    )

    published_df = result.target.read()
    assert bag(published_df.drop("account")) == bag(result.accepted.drop("account"))
    masked_accounts = {row.account for row in published_df.collect()}
    assert len(masked_accounts) == 4 and masked_accounts.isdisjoint({1, 2, 8, 9})
    assert published_df.schema["account"].metadata == {
        "table_level": 2,
        "confidentiality_level": 4,
        "anonymised": True,
    }
    assert list((tmp_path / "out" / "accounts_clean").rglob("*.orc"))


def test_reingestion_overwrites_delivery_and_leaves_no_unmasked_copy(spark, tmp_path):
    entries_before = set(os.listdir(settings.get_shared_dir(spark)))
    runs = [
        {1: VALID_RECORDS, 2: VALID_RECORDS, 3: VALID_RECORDS},
        {2: VALID_RECORDS[:1], 3: ["broken"]},
    ]
    for run_index, deliveries in enumerate(runs):
        input_dir = write_delivery_files(tmp_path / f"run {run_index}", deliveries)
        target = ingest_files(
            spark, input_dir, SPEC, str(tmp_path / "out"), SECRET
        ).target
    assert bag(target.read().select("delivery_date")) == {
        (month(1),): 3,
        (month(2),): 1,
    }
    assert set(os.listdir(settings.get_shared_dir(spark))) == entries_before
