"""Approximate queries with known error bounds, for tables too large to aggregate exactly."""

from pyspark.sql import DataFrame, SparkSession

from hamsieve.functions.tokens import split_words
from hamsieve.operators import sketches
from hamsieve.operators.terms import DEFAULT_VOCABULARY_SIZE
from hamsieve.queries.inputs import (
    read_export_lengths,
    filter_by_split,
    read_lowercased_export,
    read_text_table,
)
from hamsieve.sources.schemas import TRAIN
from hamsieve.sources.tables import read_table
from hamsieve.tracking.predictions import MODEL_KEYS, logged_scores

UNIGRAMS_TO_TRIGRAMS = (1, 3)


def approx_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of message length per class."""
    return sketches.approx_length_quartiles(read_export_lengths(spark, data_dir))


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that account for more than 0.2 percent of rows, and estimate their counts."""
    return sketches.frequent_messages(read_lowercased_export(spark, data_dir))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct unigrams, bigrams and trigrams in each split."""
    prepared = read_text_table(spark, data_dir, "sms_prepared")
    words = split_words("processed_text")
    return sketches.approx_distinct_terms(
        prepared, words, UNIGRAMS_TO_TRIGRAMS, ["split_name"]
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 1,000 frequent terms (unigrams to trigrams) without shuffling rare terms."""
    train = filter_by_split(read_text_table(spark, data_dir, "sms_prepared"), TRAIN)
    words = split_words("processed_text")
    return sketches.approx_vocabulary(
        train, words, DEFAULT_VOCABULARY_SIZE, UNIGRAMS_TO_TRIGRAMS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the area under the ROC curve of every logged model to within 0.005."""
    prediction_log = read_table(spark, data_dir, "prediction_log")
    return sketches.approx_roc_auc(logged_scores(prediction_log), MODEL_KEYS)
