"""A generative label model for weak supervision that turns noisy votes into probabilities of a latent binary label.

Each labelling function (LF) fires or abstains at a rate conditioned on the label and on the vote of
one parent LF. The parents form the tree that explains most of the correlation between LFs (Chow
and Liu, 1968), so redundant LFs are not double-counted. The rates and the tree are fitted by
expectation maximisation (EM). Ground-truth labels are optional and are used where available.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_PARENT = -1
MAX_EM_ITERATIONS = 100
# Priors for the class balance and firing rates, and their strength as a pseudo-count of documents.
PRIOR_POSITIVE_SHARE = 0.1
PRIOR_RATE_IF_RIGHT = 0.3
PRIOR_RATE_IF_WRONG = 0.01
PRIOR_DOCUMENTS = 2.0


@dataclass(frozen=True)
class LabelModel:
    """A fitted model in which LF ``j`` votes for label ``sides[j]`` at rate ``rates[j, label, vote of parents[j]]``.

    ``accuracies[j]`` is the probability that LF ``j`` is correct when it fires, and
    ``correlations`` holds the pairwise LF correlations conditional on the label.
    """

    sides: np.ndarray
    positive_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        parent_votes = (votes[:, self.parents] & (self.parents != NO_PARENT)).astype(
            np.int64
        )
        return _posterior(
            votes,
            self.rates[np.arange(len(self.sides)), :, parent_votes],
            self.positive_share,
        )


def _posterior(
    votes: np.ndarray, rates: np.ndarray, positive_prior: float
) -> np.ndarray:
    """Compute the probability of label 1 by Bayes' rule, given firing rates indexed by row, LF and label."""
    log_likelihood = np.log(np.where(votes[:, :, None], rates, 1 - rates)).sum(axis=1)
    log_joint = log_likelihood + np.log([1 - positive_prior, positive_prior])
    return np.exp(log_joint[:, 1] - np.logaddexp(log_joint[:, 0], log_joint[:, 1]))


def _joint_counts(votes: np.ndarray, label_weights: np.ndarray) -> np.ndarray:
    """Return expected document counts indexed by ``[LF i, LF j, label, vote of j, vote of i]``."""
    one_hot_votes = np.stack([~votes, votes], axis=2).astype(np.float64)
    return np.einsum(
        "ny,njb,nia->ijyba", label_weights, one_hot_votes, one_hot_votes, optimize=True
    )


def _build_dependency_tree(counts: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of LF dependencies.

    Only positively correlated pairs whose likelihood gain exceeds the complexity penalty are linked.
    """
    label_totals = counts.sum(axis=(3, 4), keepdims=True)
    expected = (
        counts.sum(axis=3, keepdims=True)
        * counts.sum(axis=4, keepdims=True)
        / label_totals.clip(min=1e-12)
    )
    likelihood_gain = (
        counts * np.log(counts.clip(min=1e-12) / expected.clip(min=1e-12))
    ).sum(axis=(2, 3, 4))
    gain = likelihood_gain * (_correlations(counts) > 0) - np.log(
        1 + label_totals[0, 0].sum()
    )
    parents = np.full(len(gain), NO_PARENT)
    best_gain = np.zeros(len(gain))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gain, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gain[node] > best_gain)
        parents[improved], best_gain[improved] = node, gain[node, improved]
    return parents


def _correlations(counts: np.ndarray) -> np.ndarray:
    label_totals = counts.sum(axis=(3, 4)).clip(min=1e-12)
    expected = counts[..., 1].sum(axis=3) * counts[..., 1, :].sum(axis=3) / label_totals
    covariance = (counts[..., 1, 1] - expected).sum(axis=2)
    stddev = np.sqrt(covariance.diagonal().clip(min=1e-12))
    return covariance / np.outer(stddev, stddev)


def _prior_rates(polarities: np.ndarray) -> np.ndarray:
    return np.where(
        polarities[:, None] == np.arange(2), PRIOR_RATE_IF_RIGHT, PRIOR_RATE_IF_WRONG
    )


def _estimate_constrained_rates(
    vote_counts: np.ndarray, totals: np.ndarray, polarities: np.ndarray
) -> np.ndarray:
    """Estimate firing rates by LF, label and parent vote, pooling labels where rates contradict the LF's polarity."""
    rates = vote_counts / totals
    violations = (rates[:, 1] - rates[:, 0]) * (2 * polarities - 1)[:, None] < 0
    return np.where(
        violations[:, None],
        vote_counts.sum(axis=1, keepdims=True) / totals.sum(axis=1, keepdims=True),
        rates,
    )


def _m_step(
    votes: np.ndarray, label_weights: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    lf_indices = np.arange(len(polarities))
    counts = _joint_counts(votes, label_weights)
    prior = _prior_rates(polarities)
    parents = _build_dependency_tree(counts)
    vote_counts = votes.T @ label_weights + PRIOR_DOCUMENTS * prior
    marginal_rates = (vote_counts / (label_weights.sum(axis=0) + PRIOR_DOCUMENTS))[
        :, :, None
    ]
    parent_counts = counts[lf_indices, parents]
    conditional_rates = _estimate_constrained_rates(
        parent_counts[..., 1] + PRIOR_DOCUMENTS * marginal_rates,
        parent_counts.sum(axis=3) + PRIOR_DOCUMENTS,
        polarities,
    )
    return LabelModel(
        sides=polarities,
        positive_share=(
            label_weights[:, 1].sum() + PRIOR_DOCUMENTS * PRIOR_POSITIVE_SHARE
        )
        / (label_weights.sum() + PRIOR_DOCUMENTS),
        parents=parents,
        rates=np.where(
            (parents == NO_PARENT)[:, None, None], marginal_rates, conditional_rates
        ).clip(1e-12, 1 - 1e-12),
        accuracies=vote_counts[lf_indices, polarities] / vote_counts.sum(axis=1),
        correlations=_correlations(counts),
    )


def fit_label_model(
    votes: np.ndarray,
    doc_counts: np.ndarray,
    labels: np.ndarray,
    polarities: np.ndarray,
) -> LabelModel:
    """Fit the model to rows of boolean ``votes``, each with a document count and a label (NaN if unknown).

    Any labelled documents get at least as much total weight as the unlabelled ones, which keeps the
    latent label from drifting to some other property that the LFs agree on.
    """
    is_labelled = ~np.isnan(labels)
    num_labelled = doc_counts[is_labelled].sum()
    num_unlabelled = doc_counts[~is_labelled].sum()
    weights = doc_counts * np.where(
        is_labelled,
        1.0,
        num_labelled / num_unlabelled if 0 < num_labelled < num_unlabelled else 1.0,
    )
    vote_margin = votes @ (2 * polarities - 1)
    probs = np.where(vote_margin > 0, 1 - 0.5**vote_margin, 0.0)
    for _ in range(MAX_EM_ITERATIONS):
        probs = np.where(is_labelled, labels, probs)
        model = _m_step(
            votes, weights[:, None] * np.stack([1 - probs, probs], axis=1), polarities
        )
        prev_probs, probs = probs, model.posterior(votes)
        if np.abs(probs - prev_probs)[~is_labelled].max(initial=0) < 1e-4:
            break
    return model
