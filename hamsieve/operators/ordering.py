"""Running totals, ranks and top-N queries that avoid shuffling a whole group into one task."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsieve.operators.joins import salted_join, get_shuffle_partitions
from hamsieve.sources.scratch import checkpoint

RANGES_PER_SHUFFLE_PARTITION = 4


def _with_range_bucket(df: DataFrame, column: str) -> DataFrame:
    """Add `_range`, the index of the approximate quantile bucket for each value of `column`."""
    n_bins = RANGES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(df)
    quantiles = df.approxQuantile(
        column, [i / n_bins for i in range(1, n_bins)], 0.25 / n_bins
    )
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol="_range"
    ).transform(df)
    return bucketed_df.withColumn("_range", F.col("_range").cast("int"))


def with_running_totals_desc(
    df: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add running totals of `sum_cols` within each group, in descending order of `order_col`.

    `df` must have one row per group and finite `order_col` value, and non-null keys. For each of
    `sum_cols`, adds `<col>_so_far`, which includes the current row, and `<col>_total`.

    A window per group would sort the largest group in one task. Instead, values are bucketed by
    quantile, the window runs within each bucket, and the sums of the higher buckets are joined
    back as offsets.
    """
    bucketed_df = _with_range_bucket(checkpoint(df), order_col)
    bucket_keys = [*keys, "_range"]

    group_window = Window.partitionBy(*keys).orderBy(F.desc("_range"))
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*(F.sum(col).alias(col) for col in sum_cols))
        .select(
            *bucket_keys,
            *(
                F.zeroifnull(F.sum(col).over(preceding)).alias(f"{col}_so_far")
                for col in sum_cols
            ),
            *(F.sum(col).over(unbounded).alias(f"{col}_total") for col in sum_cols),
        )
    )

    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{col}_so_far": F.col(f"{col}_so_far") + F.sum(col).over(bucket_window)
        for col in sum_cols
    }
    return (
        bucketed_df.join(offsets, bucket_keys)
        .withColumns(running_totals)
        .drop("_range")
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], score: Column, name: str
) -> DataFrame:
    """Add each row's 1-based rank in its group by descending score, with ties as in SQL `RANK`.

    Scores must be finite or null. Null scores tie for the last rank.
    """
    min_float = math.nextafter(-math.inf, 0)
    scored_df = checkpoint(df.withColumn("_score", F.coalesce(score, F.lit(min_float))))
    score_counts = scored_df.groupBy(*keys, "_score").agg(F.count("*").alias("tied"))
    ranks = with_running_totals_desc(score_counts, keys, "_score", ["tied"]).select(
        *keys, "_score", (F.col("tied_so_far") - F.col("tied") + 1).alias(name)
    )
    return salted_join(scored_df, ranks, [*keys, "_score"], df.columns).select(
        *df.columns, name
    )


def with_row_index(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a consecutive zero-based row index ordered by `keys`, which must identify rows uniquely.

    Rows are range partitioned and counted per partition; only those counts go to a single task.
    """
    range_df = checkpoint(
        df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id())
    )
    preceding = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        range_df.groupBy("_part")
        .count()
        .select("_part", F.zeroifnull(F.sum("count").over(preceding)).alias("_start"))
    )
    row_number = F.row_number().over(Window.partitionBy("_part").orderBy(*keys))
    indexed_df = range_df.join(offsets, "_part").withColumn(
        name, F.col("_start") + row_number - 1
    )
    return indexed_df.select(*df.columns, name)


def limit_ordered(df: DataFrame, order_col: Column | str, limit: int) -> DataFrame:
    """Return the first `limit` rows by `order_col`, using a bounded heap per task.

    The result is checkpointed because Spark would otherwise push later operations below the limit
    and fall back to a full sort.
    """
    return checkpoint(df.orderBy(order_col).limit(limit))


def top_rows(
    df: DataFrame, order_cols: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows with a 1-based `place`. Each task keeps a heap of that size."""
    top_df = df.orderBy(*order_cols).limit(limit)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_cols)))


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with a 1-based `place`.

    For limits up to 1,000, Spark also applies the window group limit before the shuffle, so a
    group's task receives at most `limit` rows from each partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("place", row_number).where(F.col("place") <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_cols`, with nulls sorting lowest.

    Rows are pre-aggregated before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)
