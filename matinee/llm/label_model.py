"""A generative model that turns noisy labelling function votes into probabilistic labels (Ratner et al., 2016).

The class is latent. Given the class, each labelling function (LF) fires with a probability that depends
on one other LF. These dependencies form the tree that maximises mutual information (Chow and Liu, 1968),
so correlated LFs are not double-counted. Expectation maximisation learns the tree along with the
probabilities. It needs only the count of each vote pattern, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np

from matinee.llm.learning import sigmoid

_SMOOTHING = 1.0
_TOLERANCE = 1e-9
_MIN_UNLABELLED_WEIGHT = 1000


@dataclass(frozen=True)
class LabelModel:
    """``firing[c, p, v]`` is the probability that LF ``v`` fires given class ``c`` and parent vote ``p``.

    ``rates[c, v]`` is that probability marginalised over the parent: the false positive rate for class 0,
    and the recall for class 1. ``correlations[c]`` is the LF correlation matrix within class ``c``.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    rates: np.ndarray
    correlations: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that it is correct when it fires."""
        true_positive_probs = self.prior * self.rates[1]
        return true_positive_probs / (
            true_positive_probs + (1 - self.prior) * self.rates[0]
        )

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each class and each row of votes."""
        probs = self.firing[:, votes[:, self.parents], np.arange(votes.shape[1])]
        return np.log(np.where(votes, probs, 1 - probs)).sum(axis=2) + np.log(
            [[1 - self.prior], [self.prior]]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of 0/1 votes."""
        log_neg, log_pos = self.log_joint(votes)
        return sigmoid(log_pos - log_neg)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns occurring ``counts`` times. ``labels`` holds their class, or NaN if unknown.

    Labels are optional. If any are given, unlabelled rows are downweighted to roughly the number of labelled
    rows, so that a large unlabelled corpus cannot dominate the fit and distort the classes (Nigam et al., 2000).
    """
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    if is_labelled.any():
        weight_cap = max(weights[is_labelled].sum(), _MIN_UNLABELLED_WEIGHT)
        weights[~is_labelled] *= weight_cap / max(
            weights[~is_labelled].sum(), weight_cap
        )

    posteriors = np.where(is_labelled, labels, 1 - 0.5 ** votes.sum(axis=1))
    best_log_likelihood = -np.inf
    while True:
        model = _estimate_model_parameters(
            votes, np.stack([1 - posteriors, posteriors]) * weights
        )
        log_neg, log_pos = model.log_joint(votes)
        log_probs = np.where(
            is_labelled,
            np.where(labels == 1, log_pos, log_neg),
            np.logaddexp(log_neg, log_pos),
        )
        log_likelihood = weights @ log_probs / max(weights.sum(), 1)
        if log_likelihood < best_log_likelihood + _TOLERANCE:
            return model
        posteriors = np.where(is_labelled, labels, sigmoid(log_pos - log_neg))
        best_log_likelihood = log_likelihood


def _estimate_model_parameters(
    votes: np.ndarray, class_weights: np.ndarray
) -> LabelModel:
    lf_indices = np.arange(votes.shape[1])
    outcomes = np.stack([1 - votes, votes]).astype(float)
    # pair_counts[c, a, b, i, j] is the weighted count of class c rows where LF i votes a and LF j votes b.
    pair_counts = np.einsum(
        "cn,ani,bnj->cabij", class_weights, outcomes, outcomes, optimize=True
    )
    totals = class_weights.sum(axis=1)
    # Smooth towards a prior in which an LF fires rarely in class 0 and often in class 1.
    rates = (class_weights @ votes + _SMOOTHING * np.array([[0.01], [0.5]])) / (
        totals[:, None] + _SMOOTHING
    )
    marginals = np.stack([1 - rates, rates], axis=1)
    independent = np.einsum("cai,cbj->cabij", marginals, marginals)
    pair_counts += _SMOOTHING * independent
    joint = pair_counts / pair_counts.sum(axis=(1, 2), keepdims=True)

    parents = _maximum_spanning_tree(
        (pair_counts * np.log(joint / independent)).sum(axis=(0, 1, 2))
    )
    parent_joint = joint[:, :, :, parents, lf_indices]
    firing = parent_joint[:, :, 1] / parent_joint.sum(axis=2)
    firing[:, :, 0] = rates[:, :1]
    std_devs = np.sqrt(rates * (1 - rates))
    correlations = (joint - independent)[:, 1, 1] / (
        std_devs[:, :, None] * std_devs[:, None, :]
    )
    correlations[:, lf_indices, lf_indices] = 1
    return LabelModel(
        float((totals[1] + 0.1) / (totals.sum() + 1)),
        parents,
        firing,
        rates,
        correlations,
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree. Node 0 is the root and is its own parent."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        frontier_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(
            np.argmax(frontier_weights), frontier_weights.shape
        )
        parents[child], visited[child] = parent, True
    return parents
