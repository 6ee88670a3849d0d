"""Approximate aggregations with known error bounds, for when exact ones would shuffle too much.

Every row is scanned, but each task shuffles only a fixed-size sketch.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hamsieve.operators.lengths import QUARTILES
from hamsieve.operators.ordering import top_rows
from hamsieve.operators.terms import explode_terms
from hamsieve.sources.scratch import checkpoint

# 2^14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14

# Number and accuracy of the quantiles that summarise each class. The AUC computed from two such
# summaries has an error of at most 1/250 + 2/5000 = 0.0044.
AUC_QUANTILES = 250
QUANTILE_ACCURACY = 5000

# Bytes a task buffers before merging them into its counters.
_BYTES_PER_TRIM = 32 * 1024 * 1024


def approx_length_quartiles(lengths: DataFrame) -> DataFrame:
    """Return `n` and length quartiles per label, with a rank error of at most `n` / 5000."""
    quartiles = F.percentile_approx(
        "length", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    columns = (quartiles[i].alias(name) for i, name in enumerate(QUARTILES))
    return lengths.groupBy("label").agg(F.count("*").alias("n"), *columns)


def _merge_and_trim_counters(tables: list[pa.Table], capacity: int) -> pa.Table:
    """Merge counters, keep the top `capacity` and decrement each by the largest evicted credit."""
    merged = pa.concat_tables(tables).group_by("item", use_threads=False)
    counters = merged.aggregate([("credit", "sum"), ("seen", "sum")])
    counters = counters.rename_columns({"credit_sum": "credit", "seen_sum": "seen"})
    if len(counters) <= capacity:
        return counters
    sorted_indices = np.argsort(-counters["credit"].to_numpy(), kind="stable")
    retained = counters.take(sorted_indices[:capacity])
    credit = pc.subtract(
        retained["credit"], counters["credit"][sorted_indices[capacity]]
    )
    return pa.table(
        {"item": retained["item"], "credit": credit, "seen": retained["seen"]}
    )


def estimate_counts(df: DataFrame, item: Column, error: float) -> DataFrame:
    """Estimate counts of a string column's frequent non-null values, as `item` and `estimate`.

    Estimates never overcount, and undercount by at most `error` times the total number of values.
    Missing items have an estimate of 0. An extra row with a null item holds the total.
    Each task builds a Misra-Gries summary, and the summaries are summed by item.
    """
    capacity = math.ceil(1 / error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables, total, buffered_bytes = [], 0, 0
        for batch in batches:
            ones = np.ones(len(batch), np.int64)
            items = batch["item"].cast(pa.large_string())
            tables.append(pa.table({"item": items, "credit": ones, "seen": ones}))
            total = total + len(batch)
            buffered_bytes = buffered_bytes + tables[-1].nbytes
            if buffered_bytes >= _BYTES_PER_TRIM:
                tables = [_merge_and_trim_counters(tables, capacity)]
                buffered_bytes = 0
        if total:
            schema = batch.schema.append(pa.field("seen", pa.int64()))
            schema = schema.set(0, schema.field(0).with_nullable(True))
            yield from _merge_and_trim_counters(tables, capacity).select(
                schema.names
            ).cast(schema).to_batches()
            yield pa.record_batch([[None], [total]], schema)

    items = df.select(item.alias("item")).where(F.col("item").isNotNull())
    summaries = items.mapInArrow(summarize_partition, "item string, seen bigint")
    return summaries.groupBy("item").agg(F.sum("seen").alias("estimate"))


def frequent_messages(messages: DataFrame, support: float = 0.002) -> DataFrame:
    """Return every `message` with a relative frequency above `support`, and none below half of it.

    `n_estimate` undercounts by at most `support` / 10 times the row count.
    """
    error = support / 10
    counts = checkpoint(estimate_counts(messages, F.col("message"), error))
    total = counts.where(F.col("item").isNull()).select("estimate").scalar()
    frequent = counts.where(
        F.col("item").isNotNull() & (F.col("estimate") > (support - error) * total)
    )
    return frequent.toDF("message", "n_estimate")


def approx_vocabulary(
    df: DataFrame,
    words: Column,
    size: int,
    ngram_range: tuple[int, int],
    error: float = 1e-5,
) -> DataFrame:
    """Return the top `size` terms by estimated count, indexed in code point order.

    The error bound of `estimate_counts` applies.
    """
    top_terms = (
        estimate_counts(explode_terms(df, words, ngram_range), F.col("term"), error)
        .toDF("term", "count_estimate")
        .where(F.col("term").isNotNull())
        .orderBy(F.desc("count_estimate"), "term")
        .limit(size)
    )
    indexed = top_rows(top_terms, ["term"], size)
    return indexed.select("term", (F.col("place") - 1).alias("idx"), "count_estimate")


def approx_distinct_terms(
    df: DataFrame, words: Column, ngram_range: tuple[int, int], keys: Sequence[str]
) -> DataFrame:
    """Return exact `n_occurrences` and estimated `n_distinct` per group and n-gram length `n`."""
    sketch = F.hll_sketch_agg("term", HLL_PRECISION)
    return (
        explode_terms(df, words, ngram_range, *keys)
        .groupBy(*keys, "n")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.hll_sketch_estimate(sketch).alias("n_distinct"),
        )
    )


@F.arrow_udf(DoubleType())
def _concordant_pair_fraction(spam: pa.Array, ham: pa.Array) -> pa.Array:
    """Return the fraction of (spam, ham) pairs where spam scores higher, counting ties as half.

    Both score lists are expected in ascending order.
    """

    def compute_fraction(positives: np.ndarray, negatives: np.ndarray) -> float:
        doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
            negatives, positives, "right"
        )
        return doubled_ranks.mean() / (2 * len(negatives))

    fractions = [
        (
            compute_fraction(
                spam_scores.values.to_numpy(), ham_scores.values.to_numpy()
            )
            if spam_scores.is_valid and ham_scores.is_valid
            else None
        )
        for spam_scores, ham_scores in zip(spam, ham)
    ]
    return pa.array(fractions, pa.float64())


def approx_roc_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_spam`, `n_ham` and `auc_estimate` (within 0.005) per model, without a sort."""
    midpoints = [(i + 0.5) / AUC_QUANTILES for i in range(AUC_QUANTILES)]

    def estimate_quantiles(label: int) -> Column:
        class_score = F.when(F.col("label") == label, F.col("score"))
        return F.percentile_approx(class_score, midpoints, QUANTILE_ACCURACY)

    return scores.groupBy(*keys).agg(
        F.count_if(F.col("label") == 1).alias("n_spam"),
        F.count_if(F.col("label") == 0).alias("n_ham"),
        _concordant_pair_fraction(estimate_quantiles(1), estimate_quantiles(0)).alias(
            "auc_estimate"
        ),
    )
