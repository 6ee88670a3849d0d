"""Train a classifier from the votes of noisy labelers, without ground-truth labels.

Expectation-maximization estimates each labeler's accuracy (Dawid and Skene, 1979), which gives
every example a probability of being positive. A logistic classifier is trained on those soft
labels, with the votes and additional features as input (Ratner et al., 2016).

All evidence is discrete, so both steps need only the count of each combination. Spark aggregates
these over all examples, and the number of combinations is bounded regardless of dataset size.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.operators.checks import collect_bounded

ABSTAIN, FOR, AGAINST = 0, 1, 2

# Votes and features take the values 0 to 3.
LEVELS = 4
MAX_COMBINATIONS = 250_000

# Below 0.5, so that an example with no votes defaults to negative.
POSITIVE_PRIOR = 0.35

# Pseudo-counts for the prior on labeler accuracy: 16 correct votes out of 20.
PRIOR_RIGHT, PRIOR_VOTES = 16, 20

_L2_PENALTY = 0.01
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-8


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logit(prob: np.ndarray | float) -> np.ndarray:
    return np.log(prob / (1 - prob))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the positive-class posterior for each row of votes."""
    signs = (votes == FOR).astype(float) - (votes == AGAINST)
    accuracy = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(_MAX_ITERATIONS):
        posterior = _sigmoid(_logit(POSITIVE_PRIOR) + signs @ _logit(accuracy))
        n_correct = (counts * posterior) @ (signs > 0) + (counts * (1 - posterior)) @ (
            signs < 0
        )
        previous = accuracy
        accuracy = (n_correct + PRIOR_RIGHT) / (counts @ abs(signs) + PRIOR_VOTES)
        if abs(accuracy - previous).max() < _TOLERANCE:
            break
    return accuracy, posterior


def _fit_logistic(
    evidence: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on one-hot encoded evidence and soft labels by Newton's method."""
    one_hot = np.eye(LEVELS)[evidence].reshape(len(evidence), -1)
    weights = np.zeros(one_hot.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(one_hot @ weights)
        gradient = one_hot.T @ (counts * (probs - targets)) + _L2_PENALTY * weights
        hessian = (one_hot.T * (counts * probs * (1 - probs))) @ one_hot
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        # Damp the step so that no logit changes by more than 1, to avoid overshooting.
        max_change = abs(one_hot @ step).max()
        weights -= step / max(max_change, 1)
        if max_change < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class WeakClassifier:
    """Labeler accuracies (`reliabilities`) and classifier `weights` for each kind of example."""

    reliabilities: dict[str, list[float]]
    weights: dict[str, list[float]]

    def probability(self, kind: Column, evidence: Column) -> Column:
        """Return the positive-class probability, or null for a kind not seen in training."""
        by_kind = (
            F.when(kind == name, F.lit(weights))
            for name, weights in self.weights.items()
        )
        weights = F.coalesce(*by_kind, F.lit(None).cast("array<double>"))
        terms = F.transform(evidence, lambda value, i: weights[i * LEVELS + value])
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
        )


def fit_weak_classifier(examples: DataFrame, n_labelers: int) -> WeakClassifier:
    """Fit one model per `kind`. Each row's `evidence` array must start with the labelers' votes."""
    combinations = examples.groupBy("kind", "evidence").count()
    by_kind = defaultdict(list)
    for row in sorted(
        collect_bounded(combinations, MAX_COMBINATIONS, "combinations of evidence")
    ):
        by_kind[row["kind"]].append([*row["evidence"], row["count"]])

    reliabilities, weights = {}, {}
    for kind, rows in by_kind.items():
        table = np.array(rows)
        evidence, counts = table[:, :-1], table[:, -1]
        # Rows with a single vote carry no agreement signal, so exclude them from accuracy estimates.
        votes = evidence[:, :n_labelers]
        has_overlap = (votes != ABSTAIN).sum(axis=1) > 1
        accuracy, soft_labels = estimate_reliabilities(votes, counts * has_overlap)
        reliabilities[kind] = accuracy.tolist()
        weights[kind] = _fit_logistic(evidence, soft_labels, counts).tolist()
    return WeakClassifier(reliabilities, weights)
