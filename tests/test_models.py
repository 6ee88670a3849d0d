"""Tests for the classifiers against exact single-node solvers and on held-out data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from hamsieve.errors import DataError
from hamsieve.models.logistic import cross_validate_logistic, fit_unscaled_logistic
from hamsieve.models.settings import LogisticSettings
from hamsieve.models.training_set import prepare_training_set
from hamsieve.operators.matrix import Matrix
from hamsieve.queries.inputs import read_feature_matrix
from hamsieve.sources.tables import create_local_table
from tests import brute_force
from tests.support import (
    load_dense_matrix,
)


def to_weight_vector(coefficients_df) -> np.ndarray:
    """Convert a coefficient table to a vector of coefficients followed by the intercept."""
    rows = sorted(coefficients_df.collect())
    assert [row.idx for row in rows] == list(range(-1, 1012))
    return np.roll([row.coefficient for row in rows], -1)


def unit_variance(features):
    return np.where(features.std(axis=0) > 0, features.std(axis=0), 1)


def max_abs(features):
    return np.where(features.any(axis=0), np.abs(features).max(axis=0), 1)


@pytest.fixture(scope="module")
def training(spark, tables):
    with prepare_training_set(
        read_feature_matrix(spark, tables, "train"), folds=3
    ) as training_set:
        yield training_set


def test_cross_validation_refits_and_held_out_scores_match_exact_solver(
    tables, training
):
    features, labels = load_dense_matrix(tables, "train")
    candidates = [
        LogisticSettings(C=c, l1_ratio=r) for c, r in [(0.001, 0), (0.1, 0.5), (1, 1)]
    ]
    cv_result = cross_validate_logistic(training, candidates)
    for index, settings in enumerate(candidates):
        sample_weights = settings.C * brute_force.balanced_weights(labels)
        problem = features / unit_variance(features), labels, sample_weights
        penalty = settings.l1_ratio, 1 - settings.l1_ratio
        exact_coefs = brute_force.fit_elastic_net(*problem, *penalty)
        model = cv_result.refit(index)
        fitted_coefs = np.append(model.coefficients, model.intercept)
        min_loss = brute_force.logistic_objective(*problem, exact_coefs, *penalty)
        assert (
            brute_force.logistic_objective(*problem, fitted_coefs, *penalty)
            <= 1.01 * min_loss
        )

    train_mask = np.array(
        [row.fold != 1 for row in training.rows.orderBy("row_id").collect()]
    )
    scaled = features / unit_variance(features[train_mask])
    sample_weights = 0.001 * brute_force.balanced_weights(labels[train_mask])
    exact_coefs = brute_force.fit_logistic(
        scaled[train_mask], labels[train_mask], sample_weights
    )
    margins = cv_result.held_out.where("candidate = 0 AND fold = 1").toPandas().score
    expected = brute_force.add_intercept_column(scaled[~train_mask]) @ exact_coefs
    assert sorted(margins) == pytest.approx(sorted(expected), rel=0.02, abs=0.01)


def test_fit_is_reproducible_after_cache_and_shuffle_file_loss(spark, tables):
    settings = LogisticSettings(max_iter=3)
    with prepare_training_set(
        read_feature_matrix(spark, tables, "train")
    ) as training_set:
        baseline = fit_unscaled_logistic(training_set, settings)
        training_set.rows.unpersist(blocking=True)
        for shuffle_id in range(spark._jsc.sc().newShuffleId()):
            spark._jsc.sc().env().shuffleManager().unregisterShuffle(shuffle_id)
        assert (
            fit_unscaled_logistic(training_set, settings).coefficients
            == baseline.coefficients
        ).all()


def make_matrix(spark, rows) -> Matrix:
    schema = "row_id bigint, label int, features array<struct<idx int, val double>>"
    return Matrix(
        create_local_table(
            spark, [(row_id, *row) for row_id, row in enumerate(rows)], schema
        ),
        1000,
    )


def test_training_requires_both_classes(spark, tables):
    with pytest.raises(DataError, match="both classes"):
        prepare_training_set(
            read_feature_matrix(spark, tables, "train").where(F.col("label") == 0)
        )
