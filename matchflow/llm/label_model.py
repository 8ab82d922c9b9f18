"""Weak supervision from labeler votes instead of ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

The input is a frequency table with one row per combination of votes and features. Its size
depends on the number of labelers, not on the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from matchflow.llm.logistic import INTERCEPT, fit_logistic

# Prior probabilities that a labeler votes -1, 0 or +1 on a false span (row 0) and on a true span (row 1).
EXPECTED_RELIABILITY = np.array([[0.25, 0.72, 0.03], [0.01, 0.39, 0.60]])
EXPECTED_PREVALENCE = 0.3
# The prior's strength is this many spans plus a fraction of the corpus. This prevents label switching,
# and keeps a span type that is always false or always true from being split into two classes.
PRIOR_SPANS = 200.0
PRIOR_SHARE = 0.5
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """The prevalence of true spans and the conditional vote probabilities ``reliability[labeler, truth, vote + 1]``."""

    prevalence: float
    reliability: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a span is true for each row of votes."""
        likelihood = self.reliability[np.arange(votes.shape[1]), :, votes + 1].prod(
            axis=1
        )
        joint = likelihood * [1 - self.prevalence, self.prevalence]
        return joint[:, 1] / joint.sum(axis=1)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, prior_share: float = PRIOR_SHARE
) -> LabelModel:
    """Fit by expectation-maximisation, assuming independent labeler errors. ``votes`` has one column per labeler."""
    prior_strength = PRIOR_SPANS + prior_share * counts.sum()
    class_priors = np.array([1 - EXPECTED_PREVALENCE, EXPECTED_PREVALENCE])
    pseudo_counts = prior_strength * class_priors[:, None] * EXPECTED_RELIABILITY
    model = LabelModel(
        EXPECTED_PREVALENCE, np.tile(EXPECTED_RELIABILITY, (votes.shape[1], 1, 1))
    )
    for _ in range(MAX_ITERATIONS):
        posterior = model.posterior(votes)
        class_counts = counts[:, None] * np.column_stack([1 - posterior, posterior])
        vote_counts = (
            np.einsum("rt,rlv->ltv", class_counts, np.eye(3)[votes + 1]) + pseudo_counts
        )
        prevalence = (
            class_counts[:, 1].sum() + prior_strength * EXPECTED_PREVALENCE
        ) / (counts.sum() + prior_strength)
        prev_model = model
        model = LabelModel(
            prevalence, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        if np.abs(model.reliability - prev_model.reliability).max() < 1e-7:
            break
    return model


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model with a weight for each value of each categorical feature."""

    intercept: float
    weights: list[list[float]]


def fit_span_classifier(
    features: np.ndarray, levels: list[int], targets: np.ndarray, counts: np.ndarray
) -> SpanClassifier:
    """Fit to the label model's soft labels. Column ``i`` of ``features`` holds category indices below ``levels[i]``."""
    one_hot = (np.eye(size)[column] for size, column in zip(levels, features.T))
    design = np.column_stack([np.full(len(features), INTERCEPT), *one_hot])
    intercept, *weights = np.split(
        fit_logistic(design, targets, counts, penalty=0.01),
        np.cumsum([1, *levels[:-1]]),
    )
    return SpanClassifier(
        float(intercept[0] * INTERCEPT),
        [feature_weights.tolist() for feature_weights in weights],
    )
