"""Training data, partitioned and cached once for reuse across model fits."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any, Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.errors import DataError
from hamsieve.functions.numeric import double_array
from hamsieve.operators.matrix import FeatureSummary, Matrix, summarize_groups
from hamsieve.operators.splits import DEFAULT_SEED, with_folds
from hamsieve.sources.scratch import checkpoint

_MAX_ROWS_PER_PARTITION = 250_000
_MIN_ROWS_PER_TASK = 4_000

# Indices of the training folds for one fit; None means all folds.
Folds = Sequence[int] | None


class Classifier(Protocol):
    """A fitted model, including its feature scaling."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the spam probability `score` and the 0 or 1 `prediction` for unscaled `features`."""

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Write any tables under `folder` and return the remaining state as a JSON-safe dict."""


@dataclass(frozen=True)
class CrossValidation:
    """Out-of-fold predictions for a list of candidates.

    `held_out` has one row per training row and candidate: `candidate`, `fold`, `label`, `score`
    (higher means more likely spam) and `prediction`. `refit` returns one candidate's model,
    fitted on all rows. `fit_seconds[candidate, fold]` is a fit's share of the elapsed time when
    several fits run together.
    """

    held_out: DataFrame
    refit: Callable[[int], Classifier]
    fit_seconds: np.ndarray


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (`row_id`, `label`, `fold`, `features`) and their feature statistics."""

    rows: DataFrame
    width: int
    folds: int
    partitions: int
    summaries: dict[tuple[int, int], FeatureSummary]

    def without(self, held_out: int) -> Folds:
        """Return all folds except `held_out`."""
        return [fold for fold in range(self.folds) if fold != held_out]

    def validation_fits(self) -> list[Folds]:
        """Return the training folds of each cross-validation split, then None for the refit."""
        return [*map(self.without, range(self.folds)), None]

    def class_weights(self, balanced: bool, train_folds: Folds = None) -> np.ndarray:
        """Return row weights by `[fold, label]`, which sum to the row count over the rows used."""
        counts = np.zeros((self.folds, 2))
        for group, summary in self.summaries.items():
            counts[group] = summary.count
        mask = np.array(
            [train_folds is None or fold in train_folds for fold in range(self.folds)]
        )
        class_counts = counts[mask].sum(axis=0)
        if not class_counts.all():
            raise DataError(
                f"training needs both classes in the rows of folds {train_folds}"
            )
        return np.outer(
            mask, class_counts.sum() / (2 * class_counts) if balanced else [1.0, 1.0]
        )

    def summary(
        self, train_folds: Folds = None, balanced: bool = False
    ) -> FeatureSummary:
        """Return feature statistics for the given folds, optionally with balanced class weights."""
        weights = self.class_weights(balanced, train_folds)
        summaries = [
            summary.weighted(weights[group])
            for group, summary in self.summaries.items()
        ]
        return FeatureSummary.pooled(
            [summary for summary in summaries if summary.count]
        )

    def weighted_rows(self, balanced: bool, train_folds: Folds = None) -> DataFrame:
        """Return the rows of the given folds with a class `weight` column."""
        label_weights = double_array(
            self.class_weights(balanced, train_folds).max(axis=0)
        )
        df = (
            self.rows
            if train_folds is None
            else self.rows.where(F.col("fold").isin(*train_folds))
        )
        return df.withColumn("weight", label_weights[F.col("label")])


def _require_two_classes(counts: Mapping[int | None, int]) -> None:
    n_ham, n_spam = counts.get(0, 0), counts.get(1, 0)
    if not n_ham or not n_spam:
        raise DataError(
            f"training needs both classes, but has {n_ham} ham and {n_spam} spam rows"
        )
    if n_ham + n_spam != sum(counts.values()):
        raise DataError("every training label must be 0 or 1")


def _known_label() -> Column:
    return F.when(F.col("label").isin(0, 1), F.col("label"))


def _count_rows(df: DataFrame) -> int:
    counts = dict(df.groupBy(_known_label()).count().collect())
    _require_two_classes(counts)
    return sum(counts.values())


def choose_num_partitions(n_rows: float) -> int:
    """Choose a partition count, kept low for small inputs because fitting runs many short jobs."""
    target = max(
        1, math.sqrt(n_rows / _MIN_ROWS_PER_TASK), n_rows / _MAX_ROWS_PER_PARTITION
    )
    # Round up to a power of two so tasks divide evenly across typical core counts.
    return 2 ** math.ceil(math.log2(target))


@contextmanager
def _cache_training_set(
    df: DataFrame, n_rows: int, width: int, folds: int
) -> Iterator[TrainingSet]:
    """Cache the training set with a partitioning determined only by row IDs and row count.

    This makes random sampling and floating-point sums reproducible regardless of input order or
    cluster size. If an executor is lost, its cached partitions are recovered from a
    checkpoint.
    """
    n_partitions = choose_num_partitions(n_rows)
    df = df.select("row_id", "label", "fold", "features").repartition(
        n_partitions, "row_id"
    )
    df = checkpoint(df.sortWithinPartitions("row_id", "fold")).persist()
    try:
        summaries = summarize_groups(Matrix(df, width), ["fold", "label"])
        yield TrainingSet(df, width, folds, n_partitions, summaries)
    finally:
        df.unpersist()


def prepare_training_set(
    matrix: Matrix, folds: int | None = None, seed: int = DEFAULT_SEED
) -> AbstractContextManager[TrainingSet]:
    """Cache a matrix for training, with optional stratified folds; unpersist on context exit."""
    df, n_rows = matrix.rows, _count_rows(matrix.rows)
    df = (
        with_folds(df, "label", folds, seed)
        if folds
        else df.withColumn("fold", F.lit(0))
    )
    return _cache_training_set(df, n_rows, matrix.width, folds or 1)


def prepare_training_set_with_folds(
    matrix: Matrix, folds: int
) -> AbstractContextManager[TrainingSet]:
    """Like `prepare_training_set`, for a matrix that already has a `fold` column."""
    return _cache_training_set(
        matrix.rows, _count_rows(matrix.rows), matrix.width, folds
    )


def prepare_uncached_training_set(matrix: Matrix) -> TrainingSet:
    """Build a training set from a stored matrix in one scan, without repartitioning or caching.

    This is sufficient for convex MLlib fits, which are order-independent and cache internally.
    """
    df = matrix.rows.withColumns({"fold": F.lit(0), "label": _known_label()})
    summaries = summarize_groups(Matrix(df, matrix.width), ["fold", "label"])
    _require_two_classes(
        {label: summary.count for (_, label), summary in summaries.items()}
    )
    return TrainingSet(df, matrix.width, 1, 1, summaries)
