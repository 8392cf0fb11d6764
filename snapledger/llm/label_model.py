"""Generative label model that combines votes from noisy labeling functions (LFs) into label probabilities.

Following Ratner et al., "Data Programming: Creating Large Training Sets, Quickly" (2016), the true
label is latent and each LF has its own class-conditional probability of firing. To avoid double
counting correlated LFs, each may also depend on one other LF. These dependencies form the maximum
spanning tree over conditional mutual information (Chow and Liu, 1968).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 30
_PRIOR_ROWS = 2.0
"""Pseudocount for the prior that an LF fires more often on positive rows than on negative ones."""
_PRIOR_VOTE_RATES = np.array([0.01, 0.25])


@dataclass(frozen=True)
class LabelModel:
    """Label model where ``firing[v, y, p]`` is P(LF ``v`` fires | label ``y``, parent vote ``p``).

    ``accuracies`` holds each LF's precision (the fraction of rows it fires on that are positive), and
    ``correlations`` holds the pairwise mutual information between LFs, conditioned on the label.
    """

    positive_share: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        row_counts: np.ndarray,
        labels: np.ndarray,
        label_probs: np.ndarray,
    ) -> LabelModel:
        """Fit by expectation maximisation on boolean ``votes`` patterns weighted by ``row_counts``.

        ``labels`` are 0, 1, or NaN if unknown; unknown labels are initialised from ``label_probs``.
        Unlabeled rows are downweighted so their total weight does not exceed that of any labeled rows.
        This keeps the latent class from drifting to some other feature that the LFs share.
        """
        is_labeled = ~np.isnan(labels)
        unlabeled_weight = (
            min(
                1.0,
                row_counts[is_labeled].sum() / max(row_counts[~is_labeled].sum(), 1),
            )
            if is_labeled.any()
            else 1.0
        )
        weights = row_counts * np.where(is_labeled, 1.0, unlabeled_weight)
        for _ in range(_ITERATIONS):
            posteriors = np.where(is_labeled, labels, label_probs)
            model = cls._most_likely(
                votes, np.stack([1 - posteriors, posteriors]) * weights
            )
            label_probs = model.posteriors(votes)
        return model

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        lf_indices = np.arange(votes.shape[1])
        parent_votes = np.where(self.parents == lf_indices, 0, votes[:, self.parents])
        neg_rates, pos_rates = (
            self.firing[lf_indices, label, parent_votes] for label in (0, 1)
        )
        log_likelihood_ratio = np.log(
            np.where(votes, pos_rates / neg_rates, (1 - pos_rates) / (1 - neg_rates))
        ).sum(axis=1)
        return sigmoid(
            log_likelihood_ratio
            + np.log(self.positive_share / (1 - self.positive_share))
        )

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        """Run the M-step, where ``weights[y, n]`` is the weighted row count of pattern ``n`` with label ``y``."""
        lf_indices = np.arange(votes.shape[1])
        one_hot_votes = np.stack([~votes, votes], axis=2).astype(float)
        # joint_counts[v, w, y, a, b]: weighted count of rows with label y where LF v votes a and LF w votes b.
        joint_counts = np.einsum(
            "yn,nva,nwb->vwyab", weights, one_hot_votes, one_hot_votes, optimize=True
        )
        mutual_info = _conditional_mutual_information(joint_counts)
        parents = _build_max_spanning_tree(mutual_info)
        edge_counts = joint_counts[lf_indices, parents]
        edge_counts[parents == lf_indices] = edge_counts[parents == lf_indices].sum(
            axis=-1, keepdims=True
        )

        vote_counts = weights @ votes
        class_counts = weights.sum(axis=1)
        marginal_rates = (vote_counts.T + _PRIOR_ROWS * _PRIOR_VOTE_RATES) / (
            class_counts + _PRIOR_ROWS
        )
        firing_rates = (
            edge_counts[:, :, 1] + _PRIOR_ROWS * marginal_rates[:, :, None]
        ) / (edge_counts.sum(axis=2) + _PRIOR_ROWS)
        positive_prior = (class_counts[1] + 0.1) / (class_counts.sum() + 1)
        return cls(
            positive_prior,
            parents,
            firing_rates,
            (vote_counts[1] + 1) / (vote_counts.sum(axis=0) + 2),
            mutual_info,
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _conditional_mutual_information(joint_counts: np.ndarray) -> np.ndarray:
    joint_probs = joint_counts + 1e-9
    joint_probs /= joint_probs.sum(axis=(2, 3, 4), keepdims=True)
    independent_probs = joint_probs.sum(axis=3, keepdims=True) * joint_probs.sum(
        axis=4, keepdims=True
    )
    independent_probs /= joint_probs.sum(axis=(3, 4), keepdims=True)
    return (joint_probs * np.log(joint_probs / independent_probs)).sum(axis=(2, 3, 4))


def _build_max_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree (Prim's algorithm). Root 0 is its own parent."""
    parents = np.zeros(len(edge_weights), np.int64)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        frontier_weights = np.where(visited[:, None] & ~visited, edge_weights, -np.inf)
        parent, node = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[node], visited[node] = parent, True
    return parents
