"""Extract valid rows from a prediction log that may contain duplicates, nulls or NaNs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.functions.numeric import is_finite
from hamsieve.operators.repeats import deduplicate

MODEL_KEYS = ("run_id", "model")


def _get_distinct_valid_rows(
    log_df: DataFrame, value_column: str, is_valid: Column
) -> DataFrame:
    """Drop invalid rows and deduplicate. The key includes `row_id`, so large runs cause no skew."""
    valid_df = log_df.where(F.col("label").isin(0, 1) & is_valid)
    keys = (*MODEL_KEYS, "row_id")
    return deduplicate(valid_df.select(*keys, "label", value_column), keys)


def logged_predictions(log_df: DataFrame) -> DataFrame:
    """Return deduplicated batch or streaming rows whose `label` and `prediction` are 0 or 1."""
    return _get_distinct_valid_rows(
        log_df, "prediction", F.col("prediction").isin(0, 1)
    )


def logged_scores(log_df: DataFrame) -> DataFrame:
    """Return deduplicated rows with a 0 or 1 `label` and a finite `score`."""
    return _get_distinct_valid_rows(log_df, "score", is_finite(F.col("score")))


def logged_margins(log_df: DataFrame) -> DataFrame:
    """Return deduplicated rows with a 0 or 1 `label` and a finite `margin`."""
    return _get_distinct_valid_rows(log_df, "margin", is_finite(F.col("margin")))
