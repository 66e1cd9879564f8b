"""Weak supervision: fit a label model to labelers' votes by expectation-maximisation.

Each row's true label is latent. A logistic classifier over the row's features gives the prior odds,
and each vote multiplies them by its likelihood ratio between positive and negative rows. Each
iteration estimates the labels, then uses them to update both the labeler reliabilities and the
classifier (Raykar et al., 2010). Abstentions contribute no evidence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

N_ROUNDS = 50
# Prior probability that a row is positive.
BASE_RATE = 0.3
# Strength of each labeler's accuracy prior, as a pseudo-count of votes.
PRIOR_VOTES = 10
# A vote keeps at least this fraction of its prior weight. If two labelers always disagree, no
# amount of data can identify which is right, so the one with the higher prior accuracy still wins.
MIN_PRIOR_ACCURACY_RATIO = 1 / 3
# Cap vote weights so that no labeler is treated as perfectly accurate.
MAX_WEIGHT = 6.0
# The L2 penalty scales with the row count so that its effect is consistent across dataset sizes.
RIDGE_PER_ROW = 0.1
RIDGE = 5.0


@dataclass(frozen=True)
class VoteModel:
    """Classifier coefficients, plus each labeler's log odds for positive and negative votes."""

    intercept: float
    feature_weights: list[float]
    weights_for: list[float]
    weights_against: list[float]

    def log_odds(self, features: Column, votes: Column) -> Column:
        """Return a row's log odds from its arrays of boolean features and votes (1, 0 or -1)."""
        flags = F.concat(
            features,
            F.transform(votes, lambda x: x > 0),
            F.transform(votes, lambda x: x < 0),
        )
        weights = F.lit(self.feature_weights + self.weights_for + self.weights_against)
        terms = F.zip_with(
            flags, weights, lambda flag, weight: flag.cast("int") * weight
        )
        return F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)


def fit_vote_model(
    features: np.ndarray,
    votes: np.ndarray,
    counts: np.ndarray,
    prior_accuracies: Sequence[float],
) -> VoteModel:
    """Fit on distinct rows of features and votes, weighted by ``counts``. The input may be empty.

    ``prior_accuracies`` is the expected fraction of correct votes for each labeler.
    """
    design = np.column_stack([np.ones(len(counts)), features])
    prior = np.append(_logit(BASE_RATE), np.zeros(features.shape[1]))
    ridge = RIDGE + RIDGE_PER_ROW * counts.sum()
    vote_flags = np.hstack([votes > 0, votes < 0])
    signs = np.repeat([1, -1], len(prior_accuracies))
    prior_rates = np.append(prior_accuracies, 1 - np.array(prior_accuracies))

    coefficients = prior
    weights = _logit(prior_rates) - _logit(BASE_RATE)
    min_strength = MIN_PRIOR_ACCURACY_RATIO * np.maximum(signs * weights, 0)
    for _ in range(N_ROUNDS):
        n_positive = counts * _sigmoid(design @ coefficients + vote_flags @ weights)

        # A vote's weight is the log odds ratio of the positive rate given that vote versus overall.
        overall_rate = (n_positive.sum() + PRIOR_VOTES * BASE_RATE) / (
            counts.sum() + PRIOR_VOTES
        )
        conditional_rates = (n_positive @ vote_flags + PRIOR_VOTES * prior_rates) / (
            counts @ vote_flags + PRIOR_VOTES
        )
        strength = signs * (_logit(conditional_rates) - _logit(overall_rate))
        weights = signs * np.clip(strength, min_strength, MAX_WEIGHT)

        probs = _sigmoid(design @ coefficients)
        gradient = design.T @ (counts * probs - n_positive) + ridge * (
            coefficients - prior
        )
        hessian = design.T * (counts * probs * (1 - probs)) @ design
        coefficients = coefficients - np.linalg.solve(
            hessian + ridge * np.eye(len(prior)), gradient
        )
    intercept, *feature_weights = coefficients.tolist()
    return VoteModel(intercept, feature_weights, *weights.reshape(2, -1).tolist())


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
