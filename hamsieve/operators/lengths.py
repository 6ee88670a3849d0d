"""The distribution of message length per class.

All statistics derive from `length_counts`, which aggregates messages by class and length in one
scan. Its row count per class is bounded by the maximum message length, so the exact quartiles,
histogram and density are computed without sorting the messages.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsieve.sources.scratch import checkpoint

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
HISTOGRAM_BINS = 50
DENSITY_POINTS = 200
MIN_DENSITY = 1e-12


def message_lengths(messages: DataFrame) -> DataFrame:
    """Return `label` and `length` in code points, dropping rows with a null label or message."""
    return messages.select("label", F.length("message").alias("length")).where(
        F.col("label").isNotNull() & F.col("message").isNotNull()
    )


def length_counts(lengths: DataFrame) -> DataFrame:
    """Count messages (`n`) per `label` and `length`, and checkpoint the result for reuse."""
    return checkpoint(lengths.groupBy("label", "length").agg(F.count("*").alias("n")))


def _length_at(position: Column) -> Column:
    """Return the length at a zero-based position in the label's lengths, sorted ascending."""
    return F.min(F.when(F.col("n_so_far") > position, F.col("length")))


def _quantile(probability: float) -> Column:
    position = probability * (F.col("n_total") - 1)
    lower = _length_at(F.floor(position))
    upper = _length_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def describe_lengths(counts: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quartiles per label."""
    n, length = F.col("n"), F.col("length")
    label_window = Window.partitionBy("label")
    cumulative_df = counts.withColumns(
        {
            "n_so_far": F.sum(n).over(label_window.orderBy("length")),
            "n_total": F.sum(n).over(label_window),
            "mean": F.sum(n * length).over(label_window) / F.sum(n).over(label_window),
        }
    )
    variance = F.try_divide(F.sum(n * (length - F.col("mean")) ** 2), F.sum(n) - 1)
    return cumulative_df.groupBy("label").agg(
        F.sum(n).alias("n"),
        F.max("mean").alias("mean_length"),
        F.sqrt(variance).alias("std_length"),
        F.min(length).alias("min_length"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max(length).alias("max_length"),
    )


def _get_length_range(counts: DataFrame) -> tuple[int, int]:
    low, high = counts.agg(F.min("length"), F.max("length")).first()
    return low or 0, high or 0


def length_histogram(counts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count messages per label in equal-width bins shared by all labels, including empty bins."""
    low, high = _get_length_range(counts)
    if low == high:
        low, high, bin_index = low - 0.5, high + 0.5, F.lit(bins // 2)
    else:
        raw_index = F.expr(f"({bins} * bigint(length - {low})) div {high - low}")
        bin_index = F.least(raw_index, F.lit(bins - 1)).cast("int")
    binned_df = counts.select("label", bin_index.alias("bin"), "n")
    all_bins = F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    zero_counts = (
        counts.select("label").distinct().select("label", all_bins, F.lit(0).alias("n"))
    )

    def get_bin_edge(index: Column) -> Column:
        return low + index * float(high - low) / bins

    return (
        binned_df.unionByName(zero_counts)
        .groupBy("label", "bin")
        .agg(
            get_bin_edge(F.col("bin")).alias("bin_start"),
            get_bin_edge(F.col("bin") + 1).alias("bin_end"),
            F.sum("n").alias("n"),
        )
    )


def length_density(counts: DataFrame, n_points: int = DENSITY_POINTS) -> DataFrame:
    """Estimate a Gaussian kernel density per label on a shared grid, using Scott's bandwidth.

    Labels whose messages all have the same length have no valid bandwidth and are excluded.
    """
    low, high = _get_length_range(counts)
    bandwidths = (
        describe_lengths(counts)
        .where(F.col("min_length") < F.col("max_length"))
        .select("label", (F.col("std_length") * F.col("n") ** -0.2).alias("bandwidth"))
    )
    grid = (
        counts.join(bandwidths, "label")
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .withColumn("x", low + F.col("point") * float(high - low) / (n_points - 1))
    )
    distance = (F.col("x") - F.col("length")) / F.col("bandwidth")
    kernel = F.exp(-distance * distance / 2) / (
        F.col("bandwidth") * math.sqrt(math.tau)
    )
    density = F.sum(F.col("n") * kernel) / F.sum("n")
    return grid.groupBy("label", "point", "x").agg(
        F.when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density")
    )
