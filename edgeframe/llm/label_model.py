"""A generative model of noisy voters that estimates the probability of label 1 for each combination of votes.

Within each class, a voter depends on at most one other: the voters form the tree that explains most of their
correlation (Chow and Liu, 1968). This avoids double-counting correlated voters. The tree and all rates are
estimated by expectation maximisation (EM) from the frequency of each combination of votes.
"""

from dataclasses import dataclass

import numpy as np

from edgeframe.llm.calibration import sigmoid

# A voter's prior firing rates on its target class and on the other class, and the prior's weight as a pseudo-count.
_PRIOR_RATES = (0.3, 0.01)
_PRIOR_ROWS = 2.0
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """``rates[label, voter, vote]`` is the probability that a voter fires, given the label and its parent's vote.

    The root of the tree is its own parent and has the same rate for both votes. ``base_rate`` is the prior probability
    of label 1, and ``accuracies`` holds each voter's precision.
    """

    base_rate: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row of boolean ``votes``."""
        firing_rates = self.rates[
            :, np.arange(len(self.parents)), votes[:, self.parents].astype(int)
        ]
        log_likelihoods = np.log(np.where(votes, firing_rates, 1 - firing_rates)).sum(
            axis=2
        )
        return (
            np.log(self.base_rate / (1 - self.base_rate))
            + log_likelihoods[1]
            - log_likelihoods[0]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of boolean ``votes``."""
        return sigmoid(self.log_odds(votes))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, polarity: np.ndarray
) -> LabelModel:
    """Fit the model to rows of boolean ``votes``, weighted by their ``counts``.

    ``labels`` are 0, 1 or NaN for unlabelled; all may be NaN. Any labelled rows together get at least as much weight as
    the unlabelled ones, so that the classes keep their meaning however large the corpus. ``polarity`` is True for each
    voter that is expected to fire on label 1.
    """
    known = ~np.isnan(labels)
    weights = counts * np.where(
        known, 1.0, min(1.0, counts[known].sum() / max(counts[~known].sum(), 1)) or 1.0
    )
    posteriors = np.where(known, labels, votes[:, polarity].any(axis=1))
    for _ in range(_MAX_ITERATIONS):
        model = _estimate_parameters(
            votes, np.stack([1 - posteriors, posteriors]) * weights, polarity
        )
        prev_posteriors = posteriors
        posteriors = np.where(known, labels, model.posterior(votes))
        if np.allclose(prev_posteriors, posteriors, atol=1e-4):
            break
    return model


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, polarity: np.ndarray
) -> LabelModel:
    """Run the M-step: estimate the model from the soft class assignments in ``weights[label, row]``."""
    voters = np.arange(len(polarity))
    one_hot = np.stack([~votes, votes], axis=2).astype(float)
    prior_rates = np.where(np.stack([~polarity, polarity]), *_PRIOR_RATES)
    prior = np.stack([1 - prior_rates, prior_rates], axis=2)
    # Axes: label, voter i, voter j, vote of i, vote of j.
    joint = np.einsum("yr,ria,rjb->yijab", weights, one_hot, one_hot, optimize=True)
    joint += _PRIOR_ROWS * np.einsum("yia,yjb->yijab", prior, prior)

    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=3, keepdims=True)
    totals = marginal_i.sum(axis=3, keepdims=True)
    mutual_information = (
        joint * np.log(joint * totals / (marginal_i * marginal_j))
    ).sum(axis=(0, 3, 4))
    parents = _maximum_spanning_tree(mutual_information)

    fired = marginal_i[:, :, 0, 1, 0]
    sizes = totals[:, 0, 0, 0, 0]
    rates = (joint / marginal_j)[:, voters, parents][:, :, 1]
    rates[:, 0] = (fired[:, 0] / sizes)[:, None]
    return LabelModel(
        sizes[1] / sizes.sum(),
        parents,
        rates,
        fired[polarity.astype(int), voters] / fired.sum(axis=0),
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
