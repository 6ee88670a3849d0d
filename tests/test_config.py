"""Tests for parameter files and their grid search candidates."""

import json
from pathlib import Path

import pytest
from hamsieve.models.settings import grid_candidates


def test_deduplicates_equivalent_grid_candidates():
    fixed_params = {"C": 1, "penalty": "l2", "solver": "sag", "n_jobs": -1}
    param_grid = {
        "penalty": ["l2", "l1", "elasticnet"],
        "solver": ["a", "b"],
        "l1_ratio": [0, 0.5, 1],
    }
    assert [
        candidate.l1_ratio
        for candidate in grid_candidates("logistic", fixed_params, param_grid)
    ] == [0, 1, 0.5]
    depth_grid = {"max_depth": [None, "None", 30]}
    assert (
        len(
            grid_candidates(
                "random_forest", {"n_estimators": 5, "max_depth": 3}, depth_grid
            )
        )
        == 1
    )


SVM = {"C": 1, "kernel": "linear"}
