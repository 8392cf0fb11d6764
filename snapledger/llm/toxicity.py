"""Toxicity scoring using weak supervision.

Noisy labelling functions (voters) are applied to every document. A generative label model
estimates their reliability from their agreement and any available labels. A linear classifier is
then trained on the model's posterior labels, using both votes and words as features, so it also
learns from unlabelled documents and from words that no voter covers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from snapledger.llm import documents as docs
from snapledger.llm.arrays import to_list_array, lengths_to_offsets, segment_sum
from snapledger.llm.label_model import LabelModel, sigmoid
from snapledger.llm.staging import persist_table
from snapledger.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    slice_texts,
    apply_text_udf,
)
from snapledger.llm.voters import (
    LEXICONS,
    PATTERNS,
    Voters,
    learn_terms,
    split_lowercase_words,
)
from snapledger.sources.small import collect_metadata

_NUM_WORD_FEATURES = 2**18
_WORD_SCALE = 10.0
_SHORT_TEXT_WORDS = 20
_ROWS_PER_TRAINER = 2048
_STEPS = 150
_STEP_SIZE = 0.5
_MOMENTUM = 0.95
_WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model, consisting of the voters, the label model and the classifier weights."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        lexicons: Mapping[str, Sequence[str]] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
        max_labels: int = 20_000,
        max_terms: int = 50_000,
        training_rows: int = 16_384,
    ) -> ToxicityModel:
        """Fit on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``), which may be empty.

        Up to ``max_labels`` labels are sampled and broadcast; they add at most ``max_terms`` words and
        stems to the voters. The label model is fitted on the votes of all documents. The classifier is
        trained on about ``training_rows`` distinct texts, with weights averaged across partitions. Both
        samples are hash-based and deterministic.

        Labels other than 0 and 1, or with no matching document, are ignored. Conflicting labels resolve to toxic.
        """
        spark = documents.sparkSession
        valid_labels = (
            labels.selectExpr("doc_id", "try_cast(toxic AS INT) AS label")
            .filter("doc_id IS NOT NULL AND label IN (0, 1)")
            .groupBy("doc_id")
            .agg(expr("max(label) AS label"))
        )
        sampled_labels = persist_table(
            docs.bounded_sample(valid_labels, "doc_id", max_labels), "labels"
        )
        texts = documents.selectExpr("doc_id", "make_valid_utf8(text) AS text")
        texts_with_labels = texts.join(
            broadcast(sampled_labels), "doc_id", "left"
        ).select("text", "label")
        voters = Voters.of(
            lexicons,
            patterns,
            learn_terms(texts_with_labels.filter("label IS NOT NULL"), max_terms),
        )
        broadcast_voters = spark.sparkContext.broadcast(voters)
        label_model = _fit_label_model(texts_with_labels, broadcast_voters)
        return cls(
            voters,
            label_model,
            _fit_classifier(texts, broadcast_voters, label_model, training_rows),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``toxicity``, the probability that the full ``text`` is toxic.

        Scores depend only on the text, so identical texts score the same. Null and empty texts get the low
        baseline score with no votes. An existing ``toxicity`` column is overwritten; all others pass through.
        """
        model = documents.sparkSession.sparkContext.broadcast(self)

        def predict(texts: pa.Array) -> Columns:
            return [
                _Features.of(texts, model.value.voters).probabilities(
                    model.value.weights
                )
            ]

        return docs.with_struct_fields(
            documents,
            apply_text_udf(documents.sparkSession, predict, "toxicity DOUBLE"),
        )


def _fit_label_model(df: DataFrame, voters: Broadcast) -> LabelModel:
    """Fit the label model, collecting only distinct vote patterns. Raises ``ValueError`` if the voters produce too many."""
    num_voters = len(voters.value.names)

    def compute_votes(batch: pa.RecordBatch) -> Columns:
        votes = voters.value.vote(batch["text"], split_lowercase_words(batch["text"]))
        return (
            to_list_array(votes.ravel(), np.arange(len(votes) + 1) * num_voters),
            batch["label"],
        )

    pattern_counts = (
        map_texts(df, compute_votes, "votes ARRAY<BOOLEAN>, label INT")
        .groupBy("votes", "label")
        .count()
    )
    patterns = collect_metadata(pattern_counts, "patterns of votes")
    votes = np.array([row["votes"] for row in patterns], bool).reshape(
        len(patterns), num_voters
    )
    counts, labels = (
        np.array([row[name] for row in patterns], float) for name in ("count", "label")
    )
    return LabelModel.fit(votes, counts, labels, votes[:, 0])


def _fit_classifier(
    texts: DataFrame, voters: Broadcast, label_model: LabelModel, sample_size: int
) -> np.ndarray:
    """Train on partitions of the sample in parallel and average the weights (Mann et al., 2009)."""
    num_partitions = max(min(texts.count(), sample_size) // _ROWS_PER_TRAINER, 1)
    sample = docs.sample_by_hash(texts.select("text"), "text", sample_size).distinct()
    partitioned = sample.repartitionById(
        num_partitions, expr(f"pmod(hash(text), {num_partitions})")
    ).sortWithinPartitions("text")
    models = map_partitions(
        partitioned,
        partial(_train, voters, label_model),
        "rows INT, weights ARRAY<DOUBLE>",
    ).toArrow()
    if not len(models):
        return _initial_weights(voters.value, label_model)
    weights = pc.list_flatten(models["weights"]).to_numpy().reshape(len(models), -1)
    return np.average(weights, axis=0, weights=models["rows"].to_numpy())


def _initial_weights(voters: Voters, label_model: LabelModel) -> np.ndarray:
    """Return zero weights for the hashed words and voters, followed by a bias set to the prior log-odds."""
    prior = label_model.positive_share
    return np.append(
        np.zeros(_NUM_WORD_FEATURES + len(voters.names)), np.log(prior / (1 - prior))
    )


def _train(
    voters: Broadcast, label_model: LabelModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Fit a logistic regression to the posterior labels using gradient descent with momentum."""
    slices = (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    )
    feature_batches = [_Features.of(texts, voters.value) for texts in slices]
    if not feature_batches:
        return
    features = _Features(*map(np.concatenate, zip(*feature_batches)))
    targets = label_model.posteriors(features.votes)
    weights = _initial_weights(voters.value, label_model)
    velocity = np.zeros_like(weights)
    for _ in range(_STEPS):
        errors = features.probabilities(weights + _MOMENTUM * velocity) - targets
        velocity = _MOMENTUM * velocity - _STEP_SIZE * (
            features.mean_gradient(errors) + _WEIGHT_DECAY * weights
        )
        weights += velocity
    yield [len(targets)], to_list_array(weights, np.array([0, len(weights)]))


class _Features(NamedTuple):
    """Classifier features for a batch of texts: ``votes`` and the relative frequencies of hashed ``words``."""

    votes: np.ndarray
    words: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, voters: Voters) -> _Features:
        words = split_lowercase_words(texts)
        return cls(
            voters.vote(texts, words),
            words.hashes.view(np.int64) & _NUM_WORD_FEATURES - 1,
            words.counts,
        )

    @property
    def _word_values(self) -> np.ndarray:
        return _WORD_SCALE / (self.n_words + _SHORT_TEXT_WORDS)

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        word_logits = (
            segment_sum(weights[self.words], lengths_to_offsets(self.n_words))
            * self._word_values
        )
        return sigmoid(
            word_logits
            + (self.votes * weights[_NUM_WORD_FEATURES:-1]).sum(axis=1)
            + weights[-1]
        )

    def mean_gradient(self, errors: np.ndarray) -> np.ndarray:
        word_gradient = np.bincount(
            self.words,
            np.repeat(errors * self._word_values, self.n_words),
            _NUM_WORD_FEATURES,
        )
        return np.concatenate(
            [word_gradient, errors @ self.votes, [errors.sum()]]
        ) / len(errors)
