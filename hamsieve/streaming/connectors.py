"""Streaming sources and sinks. Both sinks write each batch exactly once across restarts.

A job's directory contains its output (`table`) and checkpoint (`progress`). Without an `interval`,
a job processes all available data and stops. On restart, it resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hamsieve.sources.merged_table import MergedTable
from hamsieve.sources.schemas import TABLES

# Deduplication state grows with every new delivery, so use RocksDB to keep it off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in `folder` as a stream, using the schema of `table_name`."""
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query, applying state store defaults for any settings the user has not set.

    A query copies the session config on start, so the defaults can be unset afterwards.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_appending(
    stream_df: DataFrame, folder: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to the job's output table."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{folder}/table")
    return _start_query(stream_df.sparkSession, writer, folder, interval)


def read_appended(spark: SparkSession, folder: str) -> DataFrame:
    """Read the batches committed by `start_appending`."""
    return spark.read.parquet(f"{folder}/table")


def start_merging(
    stream_df: DataFrame,
    table: MergedTable,
    folder: str,
    interval: str | None,
    *,
    output_mode: str = "append",
    to_changes: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Apply `to_changes` to each micro-batch and merge the result into `table`."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.merge(to_changes(batch_df), batch_id):
            # The batch is already merged, but must still be executed to update the state store.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(merge_batch)
    return _start_query(stream_df.sparkSession, writer, folder, interval)
