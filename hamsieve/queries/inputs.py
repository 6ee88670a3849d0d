"""Helpers for loading the standard input tables used by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.operators.frequencies import lowercase_messages
from hamsieve.operators.lengths import message_lengths
from hamsieve.operators.matrix import Matrix
from hamsieve.sources.schemas import FEATURE_ROWS_WIDTH
from hamsieve.sources.stop_words import BASIC, load_stop_words
from hamsieve.sources.tables import read_table, repartition_if_needed, table_path


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning if needed so that text processing uses all cores."""
    df = read_table(spark, data_dir, table_name)
    return repartition_if_needed(df, key=df.columns[0])


def read_lowercased_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `row_id`, `label` and the lowercased `message` from `sms_raw`."""
    return lowercase_messages(read_text_table(spark, data_dir, "sms_raw"))


def read_export_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `label` and `length` of the lowercased messages in `sms_raw`."""
    return message_lengths(lowercase_messages(read_table(spark, data_dir, "sms_raw")))


def filter_by_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.where(F.col("split_name") == split_name)


def stop_words(
    spark: SparkSession, data_dir: str, list_name: str = BASIC
) -> frozenset[str]:
    """Load the named list from the `stop_words` table."""
    return load_stop_words(spark, table_path(data_dir, "stop_words"), list_name)


def read_feature_matrix(spark: SparkSession, data_dir: str, split_name: str) -> Matrix:
    """Read one split of the `feature_rows` table as a feature matrix."""
    features_df = read_table(spark, data_dir, "feature_rows")
    return Matrix(filter_by_split(features_df, split_name), FEATURE_ROWS_WIDTH)
