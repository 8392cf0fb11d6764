"""Predict the probability that a key will be missing from the next snapshot."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from snapledger.functions.sql import any_of, exprs_to_columns, quoted
from snapledger.operators.series import SnapshotSeries
from snapledger.sources.small import collect_metadata

FEATURES = (
    "expired",
    "just_joined",
    "just_returned",
    "just_changed",
    "padded_key",
    "incomplete",
)

_RIDGE_PENALTY = 0.25
_MIN_Z_SCORE = 3.0
_NEWTON_STEPS = 50


def examples(series: SnapshotSeries, valid_to_col: str, scored: int) -> DataFrame:
    """Build the binary ``FEATURES`` and the ``deleted`` label for snapshots up to position ``scored``.

    That snapshot has one row per key, flagged ``to_score``. Earlier snapshots are training data,
    aggregated to a ``key_count`` per combination of features and label. Features use the row, the
    key's history and the next snapshot's date, but never the next snapshot's rows.
    """
    layout = series.layout
    next_snapshot_date = f"CAST({series.calendar.date_at('position + 1')} AS STRING)"
    keys = layout.quoted_keys
    has_nulls = any_of(f"{quoted(name)} IS NULL" for name in layout.attributes)
    feature_exprs = (
        f"coalesce(CAST(image.{quoted(valid_to_col)} AS STRING) < {next_snapshot_date}, false)",
        "last_position IS NULL AND position > 0",
        "last_position IS NOT NULL AND arrives",
        "NOT arrives AND NOT (image <=> last_image)",
        any_of(f"CAST({key} AS STRING) <> trim({key})" for key in keys),
        "image._incomplete",
    )
    return (
        series.digested(valid_to_col, _incomplete=has_nulls)
        .appearances()
        .filter(f"position <= {scored}")
        .groupBy(
            *exprs_to_columns(
                f"position = {scored} AS to_score",
                *(f"IF(position = {scored}, {key}, NULL) AS {key}" for key in keys),
                *(f"{expr} AS {name}" for name, expr in zip(FEATURES, feature_exprs)),
                "leaves AS deleted",
            )
        )
        .agg(*exprs_to_columns("count(*) AS key_count"))
    )


@dataclass(frozen=True)
class DeletionModel:
    """A logistic regression on binary features."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, training_df: DataFrame) -> DeletionModel:
        """Fit the model from a single Spark pass that counts outcomes per feature combination.

        These counts are sufficient statistics for the likelihood. Insignificant features are
        removed by backward elimination, since they would only add noise to the ranking.
        """
        counts_df = training_df.groupBy(*FEATURES).agg(
            *exprs_to_columns("sum(key_count)", "sum(IF(deleted, key_count, 0))")
        )
        rows = collect_metadata(counts_df, "feature combinations", 2 ** len(FEATURES))
        grouped_data = np.array(sorted(rows), dtype=float).reshape(
            -1, len(FEATURES) + 2
        )
        selected_indices = list(range(len(FEATURES)))
        while True:
            design_matrix = np.column_stack(
                [np.ones(len(grouped_data)), grouped_data[:, selected_indices]]
            )
            weights, z_scores = _fit_logistic_regression(
                design_matrix, grouped_data[:, -2], grouped_data[:, -1]
            )
            # Never drop the intercept or the "expired" feature.
            if len(selected_indices) == 1 or z_scores[2:].min() >= _MIN_Z_SCORE:
                names = (FEATURES[index] for index in selected_indices)
                return cls(float(weights[0]), dict(zip(names, map(float, weights[1:]))))
            del selected_indices[1 + int(z_scores[2:].argmin())]

    @property
    def score(self) -> str:
        """The predicted probability, as a SQL expression over the output of :func:`examples`."""
        terms = (
            f" + IF({name}, {weight!r}D, 0D)" for name, weight in self.weights.items()
        )
        return f"1 / (1 + exp(-({self.intercept!r}D{''.join(terms)})))"


def _fit_logistic_regression(
    design_matrix: np.ndarray, trials: np.ndarray, events: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ridge-penalised weights to grouped outcomes and return them with their absolute z-scores."""
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (events - trials * probabilities)
            - _RIDGE_PENALTY * weights
        )
        hessian = (
            design_matrix.T * (trials * probabilities * (1 - probabilities))
        ) @ design_matrix
        covariance = np.linalg.inv(hessian + _RIDGE_PENALTY * np.eye(len(weights)))
        step = covariance @ gradient
        weights += step / max(1.0, np.abs(step).max())
    return weights, np.abs(weights) / np.sqrt(np.diag(covariance))
