"""Synthetic feature matrices for the model tests."""

import numpy as np

from hamsieve.operators.matrix import Matrix
from hamsieve.sources.tables import create_local_table

SCHEMA = "row_id bigint, label int, features array<struct<idx int, val double>>"


def make_sparse_features(n_rows: int, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate signed sparse features (two dense columns, some all-zero rows) and noisy labels."""
    rng = np.random.default_rng(0)
    density = np.append(np.full(n_features - 2, 4 / n_features), [0.9, 0.9])
    features = rng.normal(size=(n_rows, n_features)) * (
        rng.random((n_rows, n_features)) < density
    )
    features[::40] = 0
    margins = features @ rng.normal(size=n_features) + rng.logistic(size=n_rows)
    return features, (margins > 1).astype(int)


def to_sparse_rows(features: np.ndarray) -> list[list[tuple[int, float]]]:
    return [[(int(idx), row[idx]) for idx in np.flatnonzero(row)] for row in features]


def make_matrix(spark, features: np.ndarray, labels: np.ndarray) -> Matrix:
    rows = zip(range(len(labels)), labels.tolist(), to_sparse_rows(features))
    return Matrix(create_local_table(spark, rows, SCHEMA), features.shape[1])
