"""Tests for sparse matrix products whose cost scales with the number of non-zero entries."""

import numpy as np
import pyarrow as pa
import pytest
from hamsieve.plans.cross_validation import _FoldWeights
from tests.made_up import to_sparse_rows, make_sparse_features

SPARSE_ENTRIES_TYPE = pa.list_(pa.struct([("idx", pa.int32()), ("val", pa.float64())]))


def test_fold_weights_scale_counts_without_densifying():
    counts = np.ceil(np.abs(make_sparse_features(300, 200)[0]))
    rng = np.random.default_rng(3)
    factors = np.append(rng.choice([0, 1.5, 4], 198), [1, 1])
    expected = counts * factors
    expected[:, :198] /= np.maximum(
        np.linalg.norm(expected[:, :198], axis=1, keepdims=True), 1
    )
    weights = rng.normal(size=(200, 1))
    residuals = rng.normal(size=(300, 1))
    sparse_rows = pa.array(to_sparse_rows(counts), SPARSE_ENTRIES_TYPE)
    ((rows, columns, values),) = _FoldWeights(factors, 198).tiles(
        sparse_rows, np.float64
    )
    assert values @ weights[columns] == pytest.approx(expected[rows] @ weights)
    assert residuals[rows].T @ values == pytest.approx(
        residuals.T @ expected[:, columns]
    )
    assert values.counts.dense.shape == (300, 2)
