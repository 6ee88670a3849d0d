"""Logistic regression, by default on features scaled to unit variance.

The objective is `C` times the weighted log loss, plus `l1_ratio` times the L1 norm, plus
(1 - `l1_ratio`) / 2 times the squared L2 norm; the intercept is not regularized. A single model is
fitted with MLlib if scaled or Newton's method if unscaled. Multiple models share data passes.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from hamsieve.functions.sparse import to_sparse_vector
from hamsieve.models.linear import LinearModel, held_out_margins
from hamsieve.models.newton import solve_by_newton, suits_newton
from hamsieve.models.settings import LogisticSettings
from hamsieve.models.shared_passes import Problem, solve_together
from hamsieve.models.sparse_tiles import sparse_tiles
from hamsieve.models.tiles import Tiling
from hamsieve.models.training_set import CrossValidation, Folds, TrainingSet
from hamsieve.operators.matrix import Scaler

# The first two tolerances bring the objective within 1% of its minimum, enough for stable scores.
# Accurate individual coefficients require the third.
MLLIB_TOLERANCE = 1e-4
SCORE_TOLERANCE = 1e-3
COEFFICIENT_TOLERANCE = 1e-7

# The mean of p * (1 - p) for a model that separates the classes well.
_CURVATURE_PER_ROW = 0.05


def fit_logistic(
    training: TrainingSet, settings: LogisticSettings = LogisticSettings()
) -> LinearModel:
    """Fit one model on all rows."""
    summary = training.summary()
    scaler = Scaler.unit_variance(summary)
    scaled_df = scaler.transform(training.weighted_rows(settings.balanced))
    estimator = LogisticRegression(
        weightCol="weight",
        # MLlib averages the loss over the weights, which sum to the number of rows.
        regParam=1 / (settings.C * summary.count),
        elasticNetParam=settings.l1_ratio,
        standardization=False,
        maxIter=settings.max_iter,
        tol=MLLIB_TOLERANCE,
    )
    model = estimator.fit(
        scaled_df.withColumn(
            "features", to_sparse_vector(F.col("features"), training.width)
        )
    )
    return LinearModel(model.coefficients.toArray(), model.intercept, scaler)


def _log_loss(
    margins: np.ndarray, _widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # Clip the exponent to avoid subnormal floats, which make arithmetic very slow.
    exp_term = np.exp(-np.minimum(np.abs(margins), 40))
    denom = 1 + exp_term
    return (
        np.log(denom) - np.minimum(margins, 0),
        np.maximum(margins < 0, exp_term) / denom,
    )


def _build_problem(
    training: TrainingSet,
    settings: LogisticSettings,
    train_folds: Folds,
    scaler: Scaler,
    tolerance: float = SCORE_TOLERANCE,
) -> Problem:
    """Build a problem with scaling in the penalty, so fits with different scalers can share rows."""
    summary = training.summary(train_folds, settings.balanced)
    return Problem(
        row_weights=settings.C * training.class_weights(settings.balanced, train_folds),
        l1=settings.l1_ratio * scaler.divisors,
        l2=(1 - settings.l1_ratio) * scaler.divisors**2,
        mean=summary.mean,
        variance=summary.variance,
        curvature=_CURVATURE_PER_ROW * settings.C * summary.count,
        max_steps=settings.max_iter,
        tolerance=tolerance,
    )


def fit_unscaled_logistic(
    training: TrainingSet, settings: LogisticSettings = LogisticSettings()
) -> LinearModel:
    """Fit one model on unscaled features, precisely enough to compare its coefficients.

    MLlib always standardizes features internally. An unscaled penalty on rare terms makes that
    problem so ill-conditioned that it needs about ten times as many passes.
    """
    scaler = Scaler.identity(training.width)
    problem = _build_problem(training, settings, None, scaler, COEFFICIENT_TOLERANCE)
    if suits_newton(problem):
        weights = solve_by_newton(training, problem)
    else:
        (weights,) = solve_together(training, _log_loss, [problem]).weights
    return LinearModel.from_unscaled(weights, scaler)


def fit_logistic_per_fold(
    training: TrainingSet,
    settings: LogisticSettings,
    views: Sequence[tuple[TrainingSet, Tiling]],
) -> list[LinearModel]:
    """Fit one model per held-out fold, each on its own view of the same cached rows.

    Each view pairs a training set holding that fit's features with the tiling that derives them.
    """
    problems, scalers = [], []
    for fold, (view, tiling) in enumerate(views):
        train_folds = training.without(fold)
        scalers.append(Scaler.unit_variance(view.summary(train_folds)))
        problems.append(
            replace(
                _build_problem(view, settings, train_folds, scalers[-1]), tiling=tiling
            )
        )
    solution = solve_together(training, _log_loss, problems)
    return list(map(LinearModel.from_unscaled, solution.weights, scalers))


def cross_validate_logistic(
    training: TrainingSet, candidates: Sequence[LogisticSettings]
) -> CrossValidation:
    """Cross-validate every candidate and refit it on all rows in the same data passes."""
    splits = training.validation_fits()
    scalers = [
        Scaler.unit_variance(training.summary(train_folds)) for train_folds in splits
    ]
    problems = [
        _build_problem(training, settings, *fit_args)
        for settings in candidates
        for fit_args in zip(splits, scalers)
    ]
    solution = solve_together(training, _log_loss, problems)
    weights = np.reshape(solution.weights, (len(candidates), len(splits), -1))
    return CrossValidation(
        held_out=held_out_margins(
            training, sparse_tiles, weights, range(len(candidates))
        ),
        refit=lambda candidate_idx: LinearModel.from_unscaled(
            weights[candidate_idx, -1], scalers[-1]
        ),
        fit_seconds=solution.seconds.reshape(len(candidates), -1)[:, :-1],
    )
