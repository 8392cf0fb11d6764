"""Tests for language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from snapledger.llm.language import LanguageBloomFilters
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import bag

LANGUAGES = [f"l{i}" for i in range(11)]
LABELLED_SCHEMA = "lang STRING, text STRING"


def generate_text(language: str, word_count: int, rng: random.Random) -> str:
    syllable_rng = random.Random(language)
    syllables = [
        "".join(syllable_rng.choices("abcdefghiklmnoprstuäéñ", k=2)) for _ in range(25)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    )


@pytest.fixture(scope="module")
def filters(spark) -> LanguageBloomFilters:
    """Fit filters on texts that each include a few words of the first language, plus rows with no label or text."""
    rng = random.Random(1)
    rows = [
        (lang, f"{generate_text(lang, 200, rng)}. {generate_text('l0', 5, rng)}")
        for lang in LANGUAGES * 15
    ]
    return LanguageBloomFilters.fit(
        documents(
            spark, [*rows, (None, "xyz"), ("l1", None), ("mute", "42")], LABELLED_SCHEMA
        )
    )


def test_identifies_short_held_out_texts_when_language_bitmask_exceeds_one_byte(
    spark, filters
):
    rng = random.Random(2)
    rows = [(lang, generate_text(lang, 8, rng).title()) for lang in LANGUAGES * 20]
    assert sorted(filters.languages) == sorted(LANGUAGES)
    assert (
        filters.identify(documents(spark, rows, LABELLED_SCHEMA))
        .filter("lang <> lang_pred OR score < 0.7")
        .count()
        == 0
    )


def test_long_text_is_not_truncated(spark, filters):
    rng = random.Random(3)
    text = f"{generate_text('l1', 100_000, rng)} {generate_text('l2', 200_000, rng)}"
    assert filters.identify(documents(spark, [(1, text)])).first().lang_pred == "l2"


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "12 ½ ² _ €"), (2, "漢"), (3, "ª")]
    predictions = filters.identify(documents(spark, rows)).collect()
    assert bag((row.doc_id, row.text) for row in predictions) == bag(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter and row.found == "own"


def test_drops_texts_in_unknown_languages(spark, filters):
    rows = [
        (1, generate_text("l3", 20, random.Random(4))),
        (2, "это не похоже ни на что"),
        (3, "123"),
        (4, None),
    ]
    assert bag(filters.drop_unidentified(documents(spark, rows))) == bag(
        documents(spark, rows[:1])
    )


def test_score_corrects_for_false_positives_in_saturated_filter():
    rng = np.random.default_rng(1)
    cells = (rng.random((1, 2**16)) < 0.7).astype(np.uint8)
    noise = pa.array(["".join(map(chr, rng.integers(0x4E00, 0x9000, 20_000)))])
    assert LanguageBloomFilters(("crowded",), cells, np.array([0.0])).predict(noise)[
        1
    ] == pytest.approx(0.49, abs=0.02)
    assert (
        LanguageBloomFilters(("crowded",), cells, np.array([0.49])).predict(noise)[1]
        < 0.03
    )


def test_filters_fitted_on_empty_input_predict_undetermined(spark):
    empty_filters = LanguageBloomFilters.fit(documents(spark, [], LABELLED_SCHEMA))
    assert bag(
        empty_filters.identify(documents(spark, [(1, "word")])).select(
            "lang_pred", "score"
        )
    ) == bag([("und", 0)])
    assert empty_filters.identify(documents(spark, [])).collect() == []
