"""Streaming jobs for a message feed with at-least-once, out-of-order delivery.

Duplicates can arrive arbitrarily late, so no watermark is safe: all seen IDs are kept in the
state store, partitioned by ID. Deduplication runs before any text processing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hamsieve.operators.csv_exports import EXPORT_COLUMNS
from hamsieve.operators.labels import spam_code
from hamsieve.operators.preparation import TextPreparer
from hamsieve.operators.repeats import deduplicate
from hamsieve.plans.scoring import score_deliveries
from hamsieve.sources.merged_table import MergedTable, keep_latest
from hamsieve.streaming.connectors import start_appending, start_merging


def start_preprocessing(
    feed_df: DataFrame, preparer: TextPreparer, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate, clean, tokenise and stem deliveries, then append them to the output table."""
    deduped_df = deduplicate(
        feed_df.select("delivery_id", "row_id", "v1", "v2"), ["delivery_id"]
    )
    processed_df = preparer.transform(deduped_df, "v2")
    target = spam_code(F.col("v1")).alias("target")
    output_df = processed_df.select(
        "delivery_id", "row_id", target, "cleaned_text", "processed_text"
    )
    return start_appending(output_df, folder, interval)


def start_scoring(
    feed_df: DataFrame, filter_folder: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Score deduplicated deliveries with a saved spam filter and append to the output table."""
    return start_appending(score_deliveries(feed_df, filter_folder), folder, interval)


def get_message_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table of latest message versions maintained by `start_upserting`."""
    return MergedTable(
        spark, f"{folder}/table", ["row_id"], keep_latest("sent_at", "delivery_id")
    )


def start_upserting(
    feed_df: DataFrame, export: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert deliveries into a message table initialised from `export`.

    Deliveries always take precedence over exported rows. The merge ignores duplicate and stale
    deliveries, so the query is stateless.
    """

    def to_message_schema(df: DataFrame) -> DataFrame:
        renamed_df = df.withColumnsRenamed(EXPORT_COLUMNS)
        return renamed_df.select(
            "row_id", "target", "message", "delivery_id", "sent_at"
        )

    null_delivery_columns = {
        "delivery_id": F.lit(None).cast("bigint"),
        "sent_at": F.lit(None).cast("timestamp"),
    }
    table = get_message_table(feed_df.sparkSession, folder)
    table.create(to_message_schema(export.withColumns(null_delivery_columns)))
    return start_merging(to_message_schema(feed_df), table, folder, interval)
