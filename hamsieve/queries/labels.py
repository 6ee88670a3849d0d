"""Queries for label encoding, train/test splits, cross-validation folds and class weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.operators.labels import (
    apply_label_map,
    learn_label_map,
    with_balanced_weight,
)
from hamsieve.operators.splits import with_folds, with_split
from hamsieve.queries.inputs import filter_by_split
from hamsieve.sources.schemas import TRAIN
from hamsieve.sources.scratch import checkpoint, scratch_folder
from hamsieve.sources.tables import read_table, write_table


def encode_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label-encode the `sms_raw` classes in code point order and write the mapping for reuse."""
    df = read_table(spark, data_dir, "sms_raw").select(
        "row_id", F.col("v1").alias("class_name")
    )
    output_dir = output or scratch_folder(spark, "labels")
    label_map_df = write_table(
        learn_label_map(df, "class_name"), f"{output_dir}/label_map"
    )
    return apply_label_map(df, label_map_df, "class_name", "label")


def label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from class name to encoded label for `sms_raw`."""
    return learn_label_map(read_table(spark, data_dir, "sms_raw"), "v1")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the mostly unlabeled `sms_feed` messages into train and test sets."""
    row_ids_df = read_table(spark, data_dir, "sms_feed").select("row_id").distinct()
    return with_split(checkpoint(row_ids_df))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the prepared training messages to five folds, stratified by class."""
    train_df = filter_by_split(read_table(spark, data_dir, "sms_prepared"), TRAIN)
    return with_folds(train_df.select("row_id", "target"), stratify_by="target")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balanced class weight for each training row."""
    train_df = filter_by_split(read_table(spark, data_dir, "feature_rows"), TRAIN)
    return with_balanced_weight(train_df.select("row_id", "label"))
