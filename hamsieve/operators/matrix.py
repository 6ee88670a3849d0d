"""Sparse feature matrices, per-feature statistics, and max-abs and unit-variance scaling."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.errors import DataError
from hamsieve.functions.numeric import double_array
from hamsieve.functions.sparse import sparse_entry, divide
from hamsieve.operators.checks import collect_bounded
from hamsieve.sources.tables import create_local_table

_MAX_SUMMARY_ROWS = 5_000_000

# Index of a sentinel entry appended to every row, so row counts come from the same aggregation.
_ROW_MARKER = -1


@dataclass(frozen=True)
class Matrix:
    """Rows with `row_id`, `label` and `features`, a sparse vector of size `width`."""

    rows: DataFrame
    width: int

    def where(self, condition: Column) -> "Matrix":
        """Return the matrix filtered by `condition`."""
        return Matrix(self.rows.where(condition), self.width)


@dataclass(frozen=True, eq=False)
class FeatureSummary:
    """Per-feature statistics over `count` rows, treating missing sparse entries as 0."""

    count: float
    mean: np.ndarray
    variance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_nothing(cls, width: int) -> "FeatureSummary":
        """Return the summary of an empty dataset."""
        return cls(0, *np.zeros((4, width)))

    @classmethod
    def pooled(cls, summaries: Sequence["FeatureSummary"]) -> "FeatureSummary":
        """Merge per-group summaries into a single summary."""
        counts = [summary.count for summary in summaries]
        mean = np.average(
            [summary.mean for summary in summaries], axis=0, weights=counts
        )
        second_moments = [
            summary.variance + (summary.mean - mean) ** 2 for summary in summaries
        ]
        return cls(
            count=sum(counts),
            mean=mean,
            variance=np.average(second_moments, axis=0, weights=counts),
            low=np.min([summary.low for summary in summaries], axis=0),
            high=np.max([summary.high for summary in summaries], axis=0),
        )

    def weighted(self, weight: float) -> "FeatureSummary":
        """Return a copy with `count` multiplied by `weight`, for weighted pooling."""
        return replace(self, count=self.count * weight)


def _build_feature_summary(
    sparse_stats: dict[int, tuple], width: int
) -> FeatureSummary:
    """Build a summary from the statistics of stored entries, accounting for implicit zeros."""
    n_rows = sparse_stats.pop(_ROW_MARKER)[0]
    stats = np.zeros((width, 5))
    for idx, values in sparse_stats.items():
        if not 0 <= idx < width:
            raise DataError(f"position {idx} lies outside a matrix of width {width}")
        stats[idx] = values
    count, mean, variance, low, high = stats.T
    density, has_zero = count / n_rows, count < n_rows
    return FeatureSummary(
        count=n_rows,
        mean=density * mean,
        variance=density * (variance + (1 - density) * mean**2),
        low=np.where(has_zero, np.minimum(low, 0), low),
        high=np.where(has_zero, np.maximum(high, 0), high),
    )


def summarize_groups(
    matrix: Matrix, keys: Sequence[str]
) -> dict[tuple, FeatureSummary]:
    """Compute feature statistics in one scan, grouped by low-cardinality keys like label or fold."""
    entries = F.array_append("features", sparse_entry(F.lit(_ROW_MARKER), F.lit(1)))
    stats_df = (
        matrix.rows.select(*keys, F.inline(entries))
        .groupBy(*keys, "idx")
        .agg(F.count("*"), F.avg("val"), F.var_pop("val"), F.min("val"), F.max("val"))
    )
    groups = defaultdict(dict)
    for row in collect_bounded(
        stats_df, _MAX_SUMMARY_ROWS, "pairs of group and feature"
    ):
        groups[row[: len(keys)]][row.idx] = row[len(keys) + 1 :]
    return {
        group: _build_feature_summary(stats, matrix.width)
        for group, stats in sorted(groups.items())
    }


def summarize(matrix: Matrix) -> FeatureSummary:
    """Compute feature statistics over all rows."""
    return summarize_groups(matrix, ()).get((), FeatureSummary.of_nothing(matrix.width))


@dataclass(frozen=True, eq=False)
class Scaler:
    """Scales each feature by a divisor. Features are not centred, which preserves sparsity."""

    divisors: np.ndarray

    @classmethod
    def identity(cls, width: int) -> "Scaler":
        """Create a scaler that leaves all features unchanged."""
        return cls(np.ones(width))

    @classmethod
    def max_abs(cls, summary: FeatureSummary) -> "Scaler":
        """Create a scaler from the maximum absolute values; all-zero features are not scaled."""
        abs_max = np.maximum(summary.high, -summary.low)
        return cls(np.where(abs_max > 0, abs_max, 1.0))

    @classmethod
    def unit_variance(cls, summary: FeatureSummary) -> "Scaler":
        """Create a scaler from the population stddev; constant features are not scaled."""
        has_variance = (summary.low < summary.high) & (summary.variance > 0)
        return cls(np.where(has_variance, np.sqrt(summary.variance), 1.0))

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaler":
        """Load a scaler from the output of `to_table`."""
        rows = collect_bounded(df.orderBy("idx"), _MAX_SUMMARY_ROWS, "divisors")
        return cls(np.array([row.divisor for row in rows]))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per feature: `idx`, `divisor`."""
        return create_local_table(
            spark, enumerate(self.divisors.tolist()), "idx int, divisor double"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the `features` column."""
        return df.withColumn("features", divide(F.col("features"), self.divisors))

    def scaled_cells(self, df: DataFrame) -> DataFrame:
        """Return the scaled `features` in long format: `row_id`, `idx`, `scaled`."""
        scaled = F.col("val") / double_array(self.divisors)[F.col("idx")]
        entries = df.select("row_id", F.inline("features"))
        return entries.select("row_id", "idx", scaled.alias("scaled"))
