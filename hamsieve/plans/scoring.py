"""Jobs that train a spam filter on an export and batch-score a feed with a saved filter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsieve.models.spam_filter import SpamFilter
from hamsieve.operators.labels import is_known_class, spam_code
from hamsieve.operators.repeats import deduplicate
from hamsieve.sources.tables import write_table


def train_filter(export: DataFrame, stop_words: frozenset[str], model_dir: str) -> None:
    """Fit a logistic regression filter on all ham and spam rows of an export, and save it."""
    messages = export.where(is_known_class("v1")).select(
        "row_id", spam_code(F.col("v1")).alias("label"), F.col("v2").alias("message")
    )
    SpamFilter.learn(messages, stop_words).save(export.sparkSession, model_dir)


def score_deliveries(feed: DataFrame, model_dir: str) -> DataFrame:
    """Deduplicate a batch or streaming feed on `delivery_id` and score it with the saved filter."""
    spam_filter = SpamFilter.load(feed.sparkSession, model_dir)
    deliveries = deduplicate(
        feed.select("delivery_id", "row_id", "v2"), ["delivery_id"]
    )
    return spam_filter.transform(deliveries, "v2").drop("v2")


def score_feed(feed: DataFrame, model_dir: str, path: str) -> DataFrame:
    """Score a feed table, overwrite `path` with the scores and return the written table."""
    return write_table(score_deliveries(feed, model_dir), path)
