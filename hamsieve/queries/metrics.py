"""Evaluation metrics on held-out messages for each logged run and model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.operators import curves, metrics
from hamsieve.operators.calibration import fit_sigmoids
from hamsieve.sources.tables import read_table
from hamsieve.tracking.predictions import (
    MODEL_KEYS,
    logged_margins,
    logged_predictions,
    logged_scores,
)


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = read_table(spark, data_dir, "prediction_log")
    return metrics.confusion_counts(logged_predictions(log_df), MODEL_KEYS)


def _threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = read_table(spark, data_dir, "prediction_log")
    return curves.threshold_counts(logged_scores(log_df), MODEL_KEYS)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1, with spam as the positive class."""
    metrics_df = metrics.with_binary_metrics(_confusion_counts(spark, data_dir))
    return metrics_df.select(*MODEL_KEYS, "n", *metrics.BINARY_METRICS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2x2 confusion matrix of actual versus predicted class."""
    return metrics.confusion_matrix(_confusion_counts(spark, data_dir), MODEL_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    return metrics.classification_report(_confusion_counts(spark, data_dir), MODEL_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return curves.curve_areas(_threshold_counts(spark, data_dir), MODEL_KEYS).drop(
        "pr_auc"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact step-wise area under the precision-recall curve."""
    auc_df = curves.curve_areas(_threshold_counts(spark, data_dir), MODEL_KEYS)
    n = F.col("n_spam") + F.col("n_ham")
    return auc_df.select(*MODEL_KEYS, n.alias("n"), "n_spam", "pr_auc")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on the precision-recall curve."""
    return curves.pr_curve(_threshold_counts(spark, data_dir), MODEL_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on the ROC curve."""
    return curves.roc_curve(_threshold_counts(spark, data_dir), MODEL_KEYS)


def choose_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision threshold with the highest F1, plus the F1 at the default threshold."""
    return curves.best_thresholds(_threshold_counts(spark, data_dir), MODEL_KEYS)


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Platt scaling sigmoid per model to map held-out margins to spam probabilities."""
    return fit_sigmoids(
        logged_margins(read_table(spark, data_dir, "prediction_log")), MODEL_KEYS
    )


def misclassified_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common words in each model type's false positives and false negatives."""
    predictions_df = logged_predictions(read_table(spark, data_dir, "prediction_log"))
    return metrics.misclassified_words(
        predictions_df, read_table(spark, data_dir, "sms_prepared")
    )
