"""Streaming aggregations: daily pattern match rates, term counts and model metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hamsieve.functions.patterns import SPAM_PATTERNS, pattern_flags
from hamsieve.functions.tokens import split_words
from hamsieve.operators.metrics import confusion_counts, with_binary_metrics
from hamsieve.operators.repeats import deduplicate
from hamsieve.operators.terms import (
    DEFAULT_NGRAM_RANGE,
    DEFAULT_VOCABULARY_SIZE,
    Vocabulary,
    term_statistics,
    with_idf,
)
from hamsieve.sources import storage
from hamsieve.sources.merged_table import MergedTable, add_up, keep_latest
from hamsieve.sources.schemas import TRAIN
from hamsieve.streaming.connectors import start_merging
from hamsieve.tracking.predictions import MODEL_KEYS, logged_predictions

_SECONDS_PER_DAY = 86_400


def _get_daily_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the daily rates table. `n_messages` only increases, so it acts as the row version."""
    keys = ["sent_day", "pattern"]
    return MergedTable(spark, f"{folder}/table", keys, keep_latest("n_messages"))


def start_pattern_rates(
    feed_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate pattern match rates over deduplicated deliveries by UTC send date.

    Late data updates earlier days. Messages are reduced to flags first to avoid shuffling text.
    """
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds("sent_at") / _SECONDS_PER_DAY).cast("int")
    )
    flags_df = (
        feed_df.dropna(subset=["v2", "sent_at"])
        .select("delivery_id", day.alias("sent_day"), F.lower("v2").alias("message"))
        .withColumns(pattern_flags(F.col("message")))
        .drop("message")
    )
    counts_df = (
        deduplicate(flags_df, ["delivery_id"])
        .groupBy("sent_day")
        .agg(
            F.count("*").alias("n_messages"),
            *(F.count_if(p).alias(p) for p in SPAM_PATTERNS),
        )
    )
    rates_df = counts_df.unpivot(
        ["sent_day", "n_messages"], list(SPAM_PATTERNS), "pattern", "n_matching"
    )
    match_pct = (100 * F.col("n_matching") / F.col("n_messages")).alias("match_pct")
    output_df = rates_df.select(
        "sent_day", "pattern", "n_messages", "n_matching", match_pct
    )
    table = _get_daily_table(feed_df.sparkSession, folder)
    return start_merging(output_df, table, folder, interval, output_mode="update")


def read_pattern_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current `n_messages`, `n_matching` and `match_pct` per `sent_day` and `pattern`."""
    return _get_daily_table(spark, folder).read()


def _get_term_table(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(spark, f"{folder}/table", ["term"], add_up)


def start_term_statistics(
    processed_df: DataFrame,
    folder: str,
    interval: str | None = None,
    ngram_range: tuple[int, int] = DEFAULT_NGRAM_RANGE,
) -> StreamingQuery:
    """Accumulate term counts from incoming training messages in the output table.

    There are too many terms for the state store, so each batch writes only its own counts.
    """

    def count_terms(batch_df: DataFrame) -> DataFrame:
        return term_statistics(batch_df, split_words("processed_text"), ngram_range)

    train_df = processed_df.where(F.col("split_name") == TRAIN).select("processed_text")
    table = _get_term_table(processed_df.sparkSession, folder)
    return start_merging(train_df, table, folder, interval, to_changes=count_terms)


def read_term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current `total_count`, `doc_freq` and `idf` per `term`."""
    return with_idf(_get_term_table(spark, folder).read())


def refresh_vocabulary(
    spark: SparkSession,
    folder: str,
    size: int = DEFAULT_VOCABULARY_SIZE,
    ngram_range: tuple[int, int] = DEFAULT_NGRAM_RANGE,
) -> Vocabulary:
    """Rebuild the vocabulary from stored term statistics without rescanning training messages.

    The new version is published atomically to the job's directory. Statistics are kept for every
    term, so a term excluded by an earlier refresh can still be selected with its full counts.
    """
    vocabulary = Vocabulary.from_statistics(
        _get_term_table(spark, folder).read(), size, ngram_range
    )
    storage.publish_version(
        spark, f"{folder}/vocabulary/vocabulary", vocabulary.to_document()
    )
    return vocabulary


def read_vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """Read the latest vocabulary published by `refresh_vocabulary`."""
    return Vocabulary.from_document(
        storage.read_latest_version(spark, f"{folder}/vocabulary/vocabulary")
    )


def _get_metrics_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the model metrics table. `n` only increases, so it acts as the row version."""
    return MergedTable(spark, f"{folder}/table", MODEL_KEYS, keep_latest("n"))


def start_binary_metrics(
    log: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each model's confusion matrix and metrics from deduplicated predictions."""
    metrics_df = with_binary_metrics(
        confusion_counts(logged_predictions(log), MODEL_KEYS)
    )
    table = _get_metrics_table(log.sparkSession, folder)
    return start_merging(metrics_df, table, folder, interval, output_mode="update")


def read_binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current confusion matrix, accuracy, precision, recall and F1 per run and model."""
    return _get_metrics_table(spark, folder).read().drop("n")
