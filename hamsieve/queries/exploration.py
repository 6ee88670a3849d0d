"""Exploratory queries comparing ham and spam by length, word frequency and punctuation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.functions import patterns
from hamsieve.operators import frequencies, lengths
from hamsieve.plans.exploration import explore, write_pattern_rates
from hamsieve.queries.inputs import (
    read_export_lengths,
    read_lowercased_export,
    stop_words,
)
from hamsieve.sources.scratch import scratch_folder
from hamsieve.sources.tables import read_table


def explore_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all exploration reports and return a summary with one row per class."""
    output_dir = output or scratch_folder(spark, "exploration")
    return explore(
        read_table(spark, data_dir, "sms_raw"), stop_words(spark, data_dir), output_dir
    )


def length_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise message length per class, with exact quartiles."""
    return lengths.describe_lengths(
        lengths.length_counts(read_export_lengths(spark, data_dir))
    )


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of message length per class, with shared bin edges."""
    return lengths.length_histogram(
        lengths.length_counts(read_export_lengths(spark, data_dir))
    )


def length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of message length per class on a shared grid."""
    return lengths.length_density(
        lengths.length_counts(read_export_lengths(spark, data_dir))
    )


def top_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent messages, overall and for spam only."""
    return frequencies.top_messages(
        frequencies.message_counts(read_lowercased_export(spark, data_dir))
    )


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words per class, excluding stop words, with word cloud weights."""
    return frequencies.top_words(
        read_lowercased_export(spark, data_dir), stop_words(spark, data_dir)
    )


def pattern_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of 11 common spam and chat patterns each message matches."""
    flags = patterns.pattern_flags(F.col("message"))
    flag_cols = (flag.alias(f"pat_{name}") for name, flag in flags.items())
    return read_lowercased_export(spark, data_dir).select("row_id", *flag_cols)


def pattern_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each pattern's match rate in spam and ham, and also write the long-format table."""
    output_dir = output or scratch_folder(spark, "patterns")
    return write_pattern_rates(read_lowercased_export(spark, data_dir), output_dir)[
        "pattern_rates"
    ]


def pattern_rates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the pattern rates to one row per pattern and class for a grouped bar chart."""
    rates_df = frequencies.pattern_rates(read_lowercased_export(spark, data_dir))
    return frequencies.pattern_rates_by_class(rates_df)


def punctuation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each punctuation mark in spam and ham."""
    return frequencies.punctuation_counts(read_lowercased_export(spark, data_dir))
