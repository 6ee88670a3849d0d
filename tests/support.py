"""Test helpers for reading tables without Spark and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hamsieve.sources.schemas import FEATURE_ROWS_WIDTH, TABLES
from tests import brute_force


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def load_stop_words(data_dir: str, list_name: str) -> frozenset[str]:
    return frozenset(
        r["word"]
        for r in read_records(data_dir, "stop_words")
        if r["list_name"] == list_name
    )


def load_dense_matrix(data_dir: str, split_name: str) -> tuple[np.ndarray, np.ndarray]:
    """Return dense features and labels for one split of `feature_rows`, ordered by row ID."""
    rows = [
        row
        for row in read_records(data_dir, "feature_rows")
        if row["split_name"] == split_name
    ]
    rows.sort(key=lambda row: row["row_id"])
    features = np.zeros((len(rows), FEATURE_ROWS_WIDTH))
    for i, row in enumerate(rows):
        for entry in row["features"]:
            features[i, entry["idx"]] = entry["val"]
    return features, np.array([row["label"] for row in rows])


def _to_tuples(table) -> list[tuple]:
    return [tuple(record.values()) for record in table.to_pylist()]


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats to within `tolerance`."""
    actual_rows = (
        _to_tuples(actual.toArrow())
        if isinstance(actual, DataFrame)
        else map(tuple, actual)
    )
    actual_rows = sorted(actual_rows, key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and isinstance(right, float):
                assert math.isclose(
                    left, right, rel_tol=tolerance, abs_tol=tolerance
                ), (actual_row, expected_row)
            else:
                assert left == right, (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_same_rows(actual, _to_tuples(expected))


def assert_equal_inputs_score_equally(inputs, scores):
    scores_by_input = defaultdict(set)
    for key, score in zip(inputs, scores, strict=True):
        scores_by_input[key].add(score)
    assert len(scores_by_input) < len(scores) and all(
        len(unique_scores) == 1 for unique_scores in scores_by_input.values()
    )


def assert_separates_classes(predictions, score_column="score", min_f1=0.7):
    assert brute_force.roc_auc(predictions.label, predictions[score_column]) >= 0.85
    assert brute_force.f1(predictions.label, predictions.prediction) >= min_f1
