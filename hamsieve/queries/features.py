"""Queries for engineered features, n-grams, TF-IDF weights and feature scaling."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.concurrency import map_concurrently
from hamsieve.functions.tokens import extract_keywords, split_words
from hamsieve.operators import handmade
from hamsieve.operators.featurizer import Featurizer
from hamsieve.operators.matrix import FeatureSummary, Scaler, summarize
from hamsieve.operators.terms import Vocabulary, compare_vocabularies, term_frequencies
from hamsieve.plans.features import preview_features
from hamsieve.queries.inputs import (
    read_feature_matrix,
    filter_by_split,
    stop_words,
    read_text_table,
)
from hamsieve.queries.text import sms_clean
from hamsieve.sources.schemas import TEST, TRAIN
from hamsieve.sources.scratch import checkpoint, scratch_folder
from hamsieve.sources.stop_words import WIDE
from hamsieve.sources.tables import read_table, write_table


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12 length, placeholder and lexical features for each prepared message."""
    prepared_df = read_text_table(spark, data_dir, "sms_prepared")
    features_df = handmade.with_engineered_features(
        prepared_df, stop_words(spark, data_dir)
    )
    return features_df.select("row_id", *handmade.ENGINEERED_FEATURES)


def raw_text_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exclamation mark and uppercase features on raw text, since cleaning removes both."""
    signals = handmade.emphasis_signals("v2")
    return (
        read_text_table(spark, data_dir, "sms_raw")
        .withColumns(signals)
        .select("row_id", *signals)
    )


def exploratory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12 exploratory features for each message returned by `sms_clean`."""
    wide_stop_words = stop_words(spark, data_dir, WIDE)
    features_df = handmade.with_exploratory_features(
        sms_clean(spark, data_dir), wide_stop_words
    )
    return features_df.select("row_id", *handmade.EXPLORATORY_FEATURES)


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams, bigrams and trigrams in each processed message."""
    prepared_df = read_text_table(spark, data_dir, "sms_prepared")
    counts_df = term_frequencies(
        prepared_df, split_words("processed_text"), (1, 3), "row_id"
    )
    n_words = F.octet_length("term") - F.octet_length(F.replace("term", F.lit(" "))) + 1
    return counts_df.select("row_id", "term", n_words.alias("n"), "tf")


def _fit_vocabulary(spark: SparkSession, data_dir: str, split_name: str) -> Vocabulary:
    messages_df = filter_by_split(
        read_text_table(spark, data_dir, "sms_prepared"), split_name
    )
    return Vocabulary.learn(messages_df, split_words("processed_text"))


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's 1,000 most frequent unigrams and bigrams with IDF weights."""
    return _fit_vocabulary(spark, data_dir, TRAIN).to_table(spark)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for all prepared messages using the training vocabulary."""
    prepared_df = read_text_table(spark, data_dir, "sms_prepared")
    vocabulary = _fit_vocabulary(spark, data_dir, TRAIN)
    return vocabulary.weights_by_term(prepared_df, split_words("processed_text"))


def exploratory_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary on the keywords of all `sms_clean` messages and return TF-IDF weights."""
    keywords = extract_keywords(
        F.col("cleaned_message"), stop_words(spark, data_dir, WIDE)
    )
    words_df = checkpoint(
        sms_clean(spark, data_dir).select("row_id", keywords.alias("words"))
    )
    return Vocabulary.learn(words_df, F.col("words")).weights_by_term(
        words_df, F.col("words")
    )


def vocabulary_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare term indices between vocabularies fitted separately on the train and test sets."""
    vocabs = map_concurrently(
        spark, lambda split: _fit_vocabulary(spark, data_dir, split), (TRAIN, TEST)
    )
    return compare_vocabularies(spark, *vocabs)


def _fit_featurizer(spark: SparkSession, data_dir: str) -> Featurizer:
    return Featurizer(
        stop_words(spark, data_dir), learned=_fit_vocabulary(spark, data_dir, TRAIN)
    )


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature name for each column index of the feature matrix."""
    return _fit_featurizer(spark, data_dir).names_table(spark)


def dense_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the feature matrix in dense form, with feature names."""
    prepared_df = read_table(spark, data_dir, "sms_prepared")
    return preview_features(prepared_df, _fit_featurizer(spark, data_dir))


def _scale_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    fit: Callable[[FeatureSummary], Scaler],
) -> DataFrame:
    scaler = fit(summarize(read_feature_matrix(spark, data_dir, TRAIN)))
    write_table(
        scaler.to_table(spark), f"{output or scratch_folder(spark, 'scaling')}/divisors"
    )
    return scaler.scaled_cells(read_table(spark, data_dir, "feature_rows"))


def max_abs_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale each feature by its maximum absolute training value and write the divisors."""
    return _scale_features(spark, data_dir, output, Scaler.max_abs)


def std_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale each feature by its training set standard deviation and write the divisors."""
    return _scale_features(spark, data_dir, output, Scaler.unit_variance)
