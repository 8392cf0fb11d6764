"""Tests for the weakly supervised toxicity model on held-out texts. All texts, including abusive ones, are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from snapledger.llm.label_model import LabelModel
from snapledger.llm.toxicity import ToxicityModel
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import bag

KNOWN_INSULTS = ["idiot", "Moron!", "scum", "pathetic"]
INVENTED_INSULTS = [f"grümp{suffix}" for suffix in ("el", "o", "ish", "ard")]


def labels(spark, rows):
    return documents(spark, rows, "doc_id BIGINT, toxic INT")


def generate_posts(seed: int, count: int, insults: list[str]) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows in which every eighth post contains a few insults."""
    rng = random.Random(seed)

    def make_post(is_toxic: bool) -> str:
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(20, 120))]
        words += rng.choices(insults, k=rng.randint(3, 5) * is_toxic)
        return " ".join(rng.sample(words, len(words)))

    return [(doc_id, make_post(doc_id % 8 == 0)) for doc_id in range(count)]


def count_misclassified(model: ToxicityModel, held_out_df) -> int:
    return (
        model.score(held_out_df).filter("(toxicity >= 0.3) <> (doc_id % 8 = 0)").count()
    )


def test_learns_out_of_lexicon_insults_from_labels(spark):
    valid_labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(200)]
    edge_case_labels = [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (9001, 0),
        (9005, 0),
        (77_777, 1),
    ]
    corpus_df = documents(
        spark, [*generate_posts(1, 600, INVENTED_INSULTS), *EDGE_CASE_DOCUMENTS]
    )
    model = ToxicityModel.fit(corpus_df, labels(spark, valid_labels + edge_case_labels))
    assert (
        count_misclassified(
            model,
            documents(spark, generate_posts(2, 200, [*INVENTED_INSULTS, "grümpling"])),
        )
        == 0
    )

    scored_rows = model.score(documents(spark, EDGE_CASE_DOCUMENTS)).collect()
    assert bag((row.doc_id, row.text) for row in scored_rows) == bag(
        EDGE_CASE_DOCUMENTS
    )
    assert all(0 < row.toxicity < 0.3 and row.score == "own" for row in scored_rows)


def test_learns_from_labelling_functions_alone_and_does_not_truncate_long_text(spark):
    model = ToxicityModel.fit(
        documents(spark, generate_posts(1, 600, KNOWN_INSULTS)),
        labels(spark, []),
        training_rows=400,
    )
    long_text = "w1 w2 w3 w4 " * 100_000 + "pathetic idiot scum " * 4000
    assert (
        count_misclassified(
            model,
            documents(
                spark, [*generate_posts(2, 200, KNOWN_INSULTS), (800, long_text)]
            ),
        )
        == 0
    )


def test_label_model_recovers_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(40_000) < 0.2
    vote_probs = np.where(
        y_true[:, None],
        [0.8, 0.7, 0.6, 0.9, 0.7, 0.5],
        [0.02, 0.05, 0.01, 0.1, 0.03, 0.2],
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 5]])
    patterns, pattern_counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns,
        pattern_counts,
        np.full(len(pattern_counts), np.nan),
        patterns.mean(axis=1),
    )

    assert model.positive_share == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        [y_true[vote_mask].mean() for vote_mask in votes.T], abs=0.06
    )
    assert model.parents[6] == 5 or model.parents[5] == 6
    assert model.posteriors(np.array([[False] * 5 + [True] * 2])) < 0.05
    assert ((model.posteriors(votes) > 0.5) == y_true).mean() > (
        (votes.mean(axis=1) > 0.5) == y_true
    ).mean()


def test_model_fitted_on_empty_input_predicts_low_toxicity(spark):
    model = ToxicityModel.fit(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, [(1, "word")])).first().toxicity < 0.3
