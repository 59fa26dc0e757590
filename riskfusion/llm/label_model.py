"""Weak supervision: train a classifier from the votes of noisy labelers, without manual labels.

Expectation-maximisation (Dawid and Skene, 1979) estimates each labeler's vote distribution on positive and negative
candidates. The resulting soft labels train a logistic classifier that also uses features other than the votes. Both
steps work on counts of distinct patterns, whose number does not depend on the corpus size.
"""

from typing import NamedTuple

import numpy as np

from riskfusion.llm.regression import fit_logistic, sigmoid

VOTES = np.array([-1, 0, 1])

# Pseudo-counts of (negative, abstain, positive) votes for the negative and positive class. They break label symmetry.
PRIOR_VOTES = np.array([[0.8, 3.1, 0.1], [0.1, 2.1, 1.8]])
MAX_ITERATIONS = 500
TOLERANCE = 1e-9
L2_PENALTY = 1.0
# Prior log-odds for a candidate on which all labelers abstain.
NO_VOTE_LOG_ODDS = -4.0


class SpanClassifier(NamedTuple):
    """Logistic model whose log-odds are ``bias``, plus a weight for each labeler's vote, plus the weighted features.

    ``reliability`` holds each labeler's probabilities of the three ``VOTES`` for negative and positive candidates.
    ``unvoted_bias`` and ``unvoted_weights`` apply when all labelers abstain. They are fitted on the features alone, so
    they accept a candidate whose features mostly occur in candidates that the labelers vote positive.
    """

    bias: float
    vote_weights: list[list[float]]
    trait_weights: list[float]
    reliability: list[list[list[float]]]
    unvoted_bias: float
    unvoted_weights: list[float]


def fit_span_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    known_positive: np.ndarray,
    counts: np.ndarray,
) -> SpanClassifier:
    """Fit on one pattern per row. ``known_positive`` rows are labelled 1, and other rows with no positive vote 0."""
    one_hot_votes = (votes[:, :, None] == VOTES).astype(float)
    is_latent = ~known_positive & (votes > 0).any(axis=1)
    soft_labels = np.where(is_latent, sigmoid(votes.sum(axis=1)), known_positive)
    for _ in range(MAX_ITERATIONS):
        class_counts = counts * np.stack([1 - soft_labels, soft_labels])
        vote_counts = (
            np.einsum("cp,plv->clv", class_counts, one_hot_votes) + PRIOR_VOTES[:, None]
        )
        reliability = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        log_ratios = np.log(reliability[1] / reliability[0])
        prior_log_odds = np.log(
            (class_counts[1].sum() + 1) / (class_counts[0].sum() + 1)
        )
        prev_labels = soft_labels
        soft_labels = np.where(
            is_latent,
            sigmoid(prior_log_odds + np.einsum("plv,lv->p", one_hot_votes, log_ratios)),
            known_positive,
        )
        if np.allclose(prev_labels, soft_labels, rtol=0, atol=TOLERANCE):
            break

    # Regularise towards the label model's weights so that the classifier generalises to unseen patterns.
    design_matrix = np.column_stack(
        [
            np.ones(len(votes)),
            one_hot_votes.reshape(len(votes), log_ratios.size),
            features,
        ]
    )
    prior_mean = np.concatenate(
        [[prior_log_odds], log_ratios.ravel(), np.zeros(features.shape[1])]
    )
    bias, vote_weights, feature_weights = np.split(
        fit_logistic(design_matrix, soft_labels, counts, L2_PENALTY, prior_mean),
        [1, 1 + log_ratios.size],
    )
    unvoted_prior_mean = np.concatenate(
        [[NO_VOTE_LOG_ODDS], np.zeros(features.shape[1])]
    )
    unvoted_coefs = fit_logistic(
        np.column_stack([np.ones(len(votes)), features]),
        soft_labels,
        counts,
        L2_PENALTY,
        unvoted_prior_mean,
    ).tolist()
    return SpanClassifier(
        bias.item(),
        vote_weights.reshape(-1, 3).tolist(),
        feature_weights.tolist(),
        reliability.tolist(),
        unvoted_coefs[0],
        unvoted_coefs[1:],
    )
