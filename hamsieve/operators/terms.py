"""Term counting, vocabulary selection and TF-IDF weighting.

Computed arrays are exploded with the `_outer` functions throughout. For the non-outer variants,
Spark adds an empty-array filter and pushes it down, which evaluates every array twice.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.functions.numeric import double_array
from hamsieve.functions.sparse import from_sparse_vector, map_values
from hamsieve.functions.tokens import extract_terms
from hamsieve.sources.tables import create_local_table
from hamsieve.validation import require, require_count

DEFAULT_VOCABULARY_SIZE = 1000
DEFAULT_NGRAM_RANGE = (1, 2)

# The vocabulary is broadcast to every executor, so its size is capped.
MAX_VOCABULARY_SIZE = 262_144

# Sentinel term (real terms are never empty). It is counted once per message, so the message count
# is computed in the same pass, stored in the same table and aggregated like any term count.
ALL_MESSAGES_TERM = ""


def explode_terms(
    df: DataFrame, words: Column, ngram_range: tuple[int, int], *keep_cols: str
) -> DataFrame:
    """Return one row per term occurrence, with `keep_cols`, `term` and its n-gram length `n`.

    N-grams are built while exploding the words, which keeps the work in whole-stage codegen.
    """
    min_n, max_n = ngram_range
    exploded = df.select(*keep_cols, words.alias("_words")).select(
        "*", F.posexplode_outer("_words").alias("_start", "_word")
    )
    terms = [F.col("_word")]
    for offset in range(1, max_n):
        terms.append(
            F.concat(terms[-1], F.lit(" "), F.get("_words", F.col("_start") + offset))
        )
    return (
        exploded.select(
            *keep_cols, F.posexplode(F.array(*terms[min_n - 1 :])).alias("n", "term")
        )
        .where(F.col("term").isNotNull())
        .select(*keep_cols, "term", (F.col("n") + min_n).alias("n"))
    )


def term_frequencies(
    df: DataFrame, words: Column, ngram_range: tuple[int, int], *keep_cols: str
) -> DataFrame:
    """Return one row per input row and distinct term, with `keep_cols`, `term` and `tf`.

    Each message's terms are sorted and counted by run length, which avoids a shuffle.
    """
    terms, ends = F.col("_terms"), F.col("_ends")
    run_ends = F.transform(
        terms, lambda term, i: F.when(term == F.get(terms, i + 1), 0).otherwise(i + 1)
    )
    runs = (
        df.select(*keep_cols, words.alias("_words"))
        .select(
            *keep_cols,
            F.sort_array(extract_terms(F.col("_words"), ngram_range)).alias("_terms"),
        )
        .withColumn("_ends", F.array_remove(run_ends, 0))
        .select("*", F.posexplode_outer(ends).alias("_run", "_end"))
        .where(F.col("_end").isNotNull())
    )
    return runs.select(
        *keep_cols,
        F.element_at(terms, F.col("_end")).alias("term"),
        (F.col("_end") - F.zeroifnull(F.get(ends, F.col("_run") - 1))).alias("tf"),
    )


def term_statistics(
    df: DataFrame, words: Column, ngram_range: tuple[int, int], *keys: str
) -> DataFrame:
    """Count occurrences (`total_count`) and documents (`doc_freq`) per `term` and any `keys`.

    The result includes `ALL_MESSAGES_TERM`. Only a term's first occurrence in a message's sorted
    terms counts towards `doc_freq`, so one pre-aggregated shuffle yields both counts.
    """
    terms = F.sort_array(
        F.array_append(extract_terms(F.col("_words"), ngram_range), ALL_MESSAGES_TERM)
    )
    is_first = ~F.col("term").eqNullSafe(F.get("_terms", F.col("_at") - 1))
    return (
        df.select(*keys, words.alias("_words"))
        .select(*keys, terms.alias("_terms"))
        .select("*", F.posexplode_outer("_terms").alias("_at", "term"))
        .groupBy(*keys, "term")
        .agg(F.count("*").alias("total_count"), F.count_if(is_first).alias("doc_freq"))
    )


def with_idf(statistics: DataFrame) -> DataFrame:
    """Add `idf` to the output of `term_statistics` and drop the sentinel term.

    The IDF is smoothed as if one extra message contained every term.
    """
    sentinel_row = statistics.where(F.col("term") == ALL_MESSAGES_TERM).first()
    n_messages = sentinel_row.doc_freq if sentinel_row else 0
    terms = statistics.where(F.col("term") != ALL_MESSAGES_TERM)
    return terms.withColumn(
        "idf", F.log((1 + n_messages) / (1 + F.col("doc_freq"))) + 1
    )


def with_term_counts(
    df: DataFrame,
    words: Column,
    terms: Sequence[str],
    ngram_range: tuple[int, int],
    output_col: str,
) -> DataFrame:
    """Add each row's counts of `terms` as sparse (idx, val) entries, without a shuffle."""
    if not terms:
        return df.withColumn(
            output_col, F.array().cast("array<struct<idx int, val double>>")
        )
    vectorizer = CountVectorizerModel.from_vocabulary(terms, "_terms", "_vector")
    terms_df = df.withColumn("_words", words).withColumn(
        "_terms", extract_terms(F.col("_words"), ngram_range)
    )
    counts = from_sparse_vector(F.col("_vector")).alias(output_col)
    return vectorizer.transform(terms_df).select(*df.columns, counts)


class Term(NamedTuple):
    """A vocabulary entry."""

    term: str
    total_count: int
    doc_freq: int
    idf: float


@dataclass(frozen=True)
class Vocabulary:
    """The terms that map to feature indices, in code point order."""

    entries: tuple[Term, ...]
    ngram_range: tuple[int, int]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        words: Column,
        size: int = DEFAULT_VOCABULARY_SIZE,
        ngram_range: tuple[int, int] = DEFAULT_NGRAM_RANGE,
    ) -> "Vocabulary":
        """Select the `size` most frequent terms, breaking ties by code point order."""
        require(
            1 <= ngram_range[0] <= ngram_range[1],
            "ngram_range",
            "rising from 1",
            ngram_range,
        )
        return cls.from_statistics(
            term_statistics(df, words, ngram_range), size, ngram_range
        )

    @classmethod
    def from_statistics(
        cls,
        statistics: DataFrame,
        size: int = DEFAULT_VOCABULARY_SIZE,
        ngram_range: tuple[int, int] = DEFAULT_NGRAM_RANGE,
    ) -> "Vocabulary":
        """Build a vocabulary from precomputed `term_statistics`, without reading any text."""
        require_count("the size of a vocabulary", size, most=MAX_VOCABULARY_SIZE)
        sort_keys = (F.col("term") != ALL_MESSAGES_TERM, F.desc("total_count"), "term")
        top_terms = (
            statistics.orderBy(*sort_keys)
            .select("term", "total_count", "doc_freq")
            .take(size + 1)
        )
        entries = (
            Term(
                *row, idf=math.log((1 + top_terms[0].doc_freq) / (1 + row.doc_freq)) + 1
            )
            for row in top_terms[1:]
        )
        return cls(tuple(sorted(entries)), tuple(ngram_range))

    @property
    def terms(self) -> list[str]:
        """The terms in feature index order."""
        return [entry.term for entry in self.entries]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its index, counts and inverse document frequency."""
        return create_local_table(
            spark,
            [(entry.term, idx, *entry[1:]) for idx, entry in enumerate(self.entries)],
            "term string, idx int, total_count bigint, doc_freq bigint, idf double",
        )

    def with_weights(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add each row's L2-normalized TF-IDF weights as sparse entries, without a shuffle."""
        idf = double_array(entry.idf for entry in self.entries)
        raw, norm = F.col("_raw"), F.col("_norm")
        squared_norm = F.aggregate(
            raw["val"], F.lit(0.0), lambda acc, val: acc + val * val
        )
        # Referencing the norm twice stops the optimizer inlining its sum into the per-entry lambda.
        normalized = F.when(
            norm > 0, map_values(raw, lambda _, val: val / norm)
        ).otherwise(raw)
        return (
            with_term_counts(df, words, self.terms, self.ngram_range, "_counts")
            .withColumn(
                "_raw",
                map_values(F.col("_counts"), lambda idx, count: count * idf[idx]),
            )
            .withColumn("_norm", F.sqrt(squared_norm))
            .select(*df.columns, normalized.alias(output_col))
        )

    def weights_by_term(self, df: DataFrame, words: Column) -> DataFrame:
        """Return the TF-IDF weights in long format: `row_id`, `term`, `weight`."""
        weighted = self.with_weights(df, words, "cells")
        exploded = weighted.select("row_id", F.inline_outer("cells"))
        term_lookup = F.broadcast(self.to_table(df.sparkSession))
        return exploded.join(term_lookup, "idx").select(
            "row_id", "term", F.col("val").alias("weight")
        )

    def to_document(self) -> dict[str, Any]:
        """Return the vocabulary as a JSON-serializable dict."""
        return {"ngram_range": self.ngram_range, "entries": self.entries}

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "Vocabulary":
        """Deserialize a vocabulary from the output of `to_document`."""
        entries = tuple(Term(*entry) for entry in document["entries"])
        return cls(entries, tuple(document["ngram_range"]))


def compare_vocabularies(
    spark: SparkSession, train: Vocabulary, test: Vocabulary
) -> DataFrame:
    """Return the train index, test index and match `status` of every term in either vocabulary."""
    left = train.to_table(spark).select("term", F.col("idx").alias("train_idx"))
    right = test.to_table(spark).select("term", F.col("idx").alias("test_idx"))
    status = (
        F.when(F.col("test_idx").isNull(), "train_only")
        .when(F.col("train_idx").isNull(), "test_only")
        .when(F.col("train_idx") == F.col("test_idx"), "same")
        .otherwise("moved")
    )
    return left.join(right, "term", "full").withColumn("status", status)
