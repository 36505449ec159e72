"""A generative label model that combines noisy labelling function (LF) votes into a latent label probability.

Given the label, each LF fires with its own probability, which may depend on one other LF. The dependencies form
a Chow-Liu tree (Chow and Liu, 1968), so redundant LFs are not double-counted. The structure and parameters are
fitted to the vote pattern frequencies by expectation maximisation (EM).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EM_ITERATIONS = 150
_SMOOTHING = 0.1
# Strength of the prior that votes are correct, as a pseudo-count of labelled documents. Used only without labels.
_VOTER_PRIOR_STRENGTH = 200
# Document count at which an LF's fire rate, conditional on its parent's vote, is shrunk halfway to its overall rate.
_DEPENDENCY_THRESHOLD = 5.0


class LabelModel(NamedTuple):
    """Fitted parameters. ``fire_rates[label, lf, vote]`` is P(LF fires | label, parent's vote).

    ``accuracies`` is the fraction of each LF's positive votes that are correct, and ``correlations`` holds the
    pairwise correlations between LFs after controlling for the label.
    """

    prior: np.ndarray
    parents: np.ndarray
    fire_rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_odds = np.full(len(votes), np.log(self.prior[1] / self.prior[0]))
        for lf, parent in enumerate(self.parents):
            rates = self.fire_rates[:, lf, votes[:, parent] * (parent != lf)]
            likelihoods = np.where(votes[:, lf], rates, 1 - rates)
            log_odds += np.log(likelihoods[1] / likelihoods[0])
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, label_counts: np.ndarray
) -> LabelModel:
    """Fit the model to distinct rows of 0/1 ``votes``, their corpus ``counts``, and their counts by known label.

    ``label_counts`` has one row per label and may be all zero. The labelled data gets the same total weight as the
    corpus, which keeps the latent label aligned with the known labels regardless of corpus size.
    """
    # Initialise EM: each vote multiplies P(label 0) by 0.25, and correlated LFs are downweighted to share one vote.
    redundancy = (
        _maximization_step(
            votes, np.stack([counts, 0 * counts]).astype(float)
        ).correlations
        ** 2
    ).sum(axis=1)
    posterior = 1 - 0.25 ** (votes @ (1 / redundancy.clip(1)))
    if label_counts.any():
        counts = counts * (label_counts.sum() / counts.sum())
    else:
        is_flagged = votes.any(axis=1)
        label_counts = (
            counts
            * min(_VOTER_PRIOR_STRENGTH / max(counts.sum(), 1), 1)
            * np.stack([~is_flagged, is_flagged])
        )
    for _ in range(_EM_ITERATIONS):
        model = _maximization_step(
            votes, label_counts + counts * np.stack([1 - posterior, posterior])
        )
        # LFs only vote for label 1, so a text with no votes counts entirely towards label 0.
        posterior = model.posterior(votes) * votes.any(axis=1)
    return model


def _maximization_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    lf_indices = np.arange(votes.shape[1])
    class_totals = weights.sum(axis=1)[:, None, None]
    fire_counts = weights @ votes
    both_fired = np.stack(
        [(votes.T * label_weights) @ votes for label_weights in weights]
    )
    only_row = fire_counts[:, :, None] - both_fired
    only_column = fire_counts[:, None, :] - both_fired
    # Contingency tables: tables[a, b, label, i, j] is the weighted count of LF i voting a while LF j votes b.
    tables = (
        np.array(
            [
                [class_totals - both_fired - only_row - only_column, only_column],
                [only_row, both_fired],
            ]
        ).clip(0)
        + _SMOOTHING
    )
    row_sums = tables.sum(axis=1)
    column_sums = tables.sum(axis=0)
    totals = tables.sum(axis=(0, 1))

    parents = _maximum_spanning_tree(
        (
            tables * np.log(tables * totals / (row_sums[:, None] * column_sums[None]))
        ).sum(axis=(0, 1, 2))
    )
    marginal_rates = (
        (fire_counts + _SMOOTHING) / (class_totals[:, 0] + 2 * _SMOOTHING)
    )[:, :, None]
    joint_counts, parent_counts = (
        np.moveaxis(table[:, :, lf_indices, parents], 0, -1)
        for table in (tables[1], column_sums)
    )
    conditional_rates = (joint_counts + _DEPENDENCY_THRESHOLD * marginal_rates) / (
        parent_counts + _DEPENDENCY_THRESHOLD
    )
    covariances = (tables[1, 1] - row_sums[1] * column_sums[1] / totals).sum(axis=0)
    std_devs = np.sqrt((row_sums[0] * row_sums[1] / totals).sum(axis=0))
    return LabelModel(
        prior=totals[:, 0, 0] / totals[:, 0, 0].sum(),
        parents=parents,
        fire_rates=np.where(
            (parents == lf_indices)[:, None], marginal_rates, conditional_rates
        ),
        accuracies=(fire_counts[1] + _SMOOTHING)
        / (fire_counts.sum(axis=0) + 2 * _SMOOTHING),
        correlations=covariances / (std_devs * std_devs.T),
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree, using Prim's algorithm. The root is its own parent."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        candidate_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, node = np.unravel_index(
            candidate_weights.argmax(), candidate_weights.shape
        )
        parents[node], in_tree[node] = parent, True
    return parents
