"""Tests that streaming results match batch despite out-of-order data, duplicates and a crash."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hamsieve.functions.patterns import SPAM_PATTERNS, pattern_flags
from hamsieve.operators.repeats import deduplicate
from hamsieve.queries import features_sql, metrics_sql
from hamsieve.sources.tables import read_table
from hamsieve.streaming import messages, statistics
from hamsieve.streaming.connectors import (
    read_appended,
    read_parquet_stream,
    start_appending,
)
from tests.support import assert_matches_sql, assert_same_rows, read_records


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with a large UTC offset to catch jobs that rely on the session time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch's output is written but before its checkpoint commit."""
    last_commit = max((output_dir / "progress" / "commits").glob("[0-9]*"))
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


@pytest.fixture
def replay(session, tables, tmp_path):
    """Replay a table as three shuffled micro-batches, with a crash and restart after the second."""

    def run(table_name, start_query, with_duplicates=True):
        table = pq.read_table(f"{tables}/{table_name}.parquet")
        table = table.take(random.Random(3).sample(range(len(table)), len(table)))
        batch_size = len(table) // 3
        last_batch = pa.concat_tables(
            [table[2 * batch_size :], table[: batch_size if with_duplicates else 0]]
        )
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()
        stream_df = read_parquet_stream(
            session, str(input_dir), table_name, files_per_batch=1
        )

        pq.write_table(table[:batch_size], input_dir / "0.parquet")
        pq.write_table(table[batch_size : 2 * batch_size], input_dir / "1.parquet")
        start_query(stream_df, str(tmp_path)).awaitTermination()
        delete_last_commit(tmp_path)
        start_query(stream_df, str(tmp_path)).awaitTermination()
        pq.write_table(last_batch, input_dir / "2.parquet")
        start_query(stream_df, str(tmp_path)).awaitTermination()
        return str(tmp_path)

    return run


def test_upsert_keeps_latest_version_of_each_message(session, tables, replay):
    raw_df = read_table(session, tables, "sms_raw")
    output_dir = replay(
        "sms_feed",
        lambda feed_df, path: messages.start_upserting(feed_df, raw_df, path),
    )
    deliveries = sorted(
        read_records(tables, "sms_feed"),
        key=lambda row: (
            row["sent_at"].timestamp() if row["sent_at"] else 0,
            row["delivery_id"],
        ),
    )
    columns = ("row_id", "v1", "v2", "delivery_id", "sent_at")
    versions = read_records(tables, "sms_raw") + deliveries
    latest_by_id = {row["row_id"]: tuple(map(row.get, columns)) for row in versions}
    assert_same_rows(
        messages.get_message_table(session, output_dir).read(), latest_by_id.values()
    )


def test_late_data_updates_pattern_rates_for_its_event_date(session, tables, replay):
    output_dir = replay("sms_feed", statistics.start_pattern_rates)
    feed_df = (
        read_table(session, tables, "sms_feed")
        .dropna(subset=["v2", "sent_at"])
        .distinct()
    )
    rows = feed_df.withColumns(pattern_flags(F.lower("v2"))).toArrow().to_pylist()
    daily_counts = Counter(row["sent_at"].date() for row in rows)
    match_counts = Counter(
        (row["sent_at"].date(), p) for row in rows for p in SPAM_PATTERNS if row[p]
    )
    expected = [
        (
            day,
            pattern,
            count,
            match_counts[day, pattern],
            100 * match_counts[day, pattern] / count,
        )
        for day, count in daily_counts.items()
        for pattern in SPAM_PATTERNS
    ]
    assert_same_rows(statistics.read_pattern_rates(session, output_dir), expected)


def test_term_statistics_accumulate_across_batches(session, duck, replay):
    output_dir = replay(
        "sms_prepared", statistics.start_term_statistics, with_duplicates=False
    )
    actual_df = statistics.read_term_statistics(session, output_dir)
    assert_matches_sql(actual_df, duck, features_sql.TERM_STATISTICS)
    assert len(statistics.refresh_vocabulary(session, output_dir, size=3).terms) == 3
    assert statistics.refresh_vocabulary(
        session, output_dir
    ) == statistics.read_vocabulary(session, output_dir)
    vocabulary_df = statistics.read_vocabulary(session, output_dir).to_table(session)
    assert_matches_sql(vocabulary_df, duck, features_sql.TFIDF_VOCABULARY)


def test_duplicate_predictions_are_counted_once(session, duck, replay):
    output_dir = replay("prediction_log", statistics.start_binary_metrics)
    actual_df = statistics.read_binary_metrics(session, output_dir)
    assert_matches_sql(actual_df, duck, metrics_sql.COUNTS_AND_METRICS)


def test_hot_key_is_partially_deduplicated_before_shuffle(session, tmp_path):
    session.range(50_000).selectExpr("least(id, 9) AS key").write.parquet(
        f"{tmp_path}/arrivals"
    )
    stream_df = session.readStream.schema("key bigint").parquet(f"{tmp_path}/arrivals")
    query = start_appending(
        deduplicate(stream_df, ["key"]), str(tmp_path), interval=None
    )
    query.awaitTermination()
    assert_same_rows(read_appended(session, str(tmp_path)), zip(range(10)))
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 100
    )
    # With no state store provider set, the query uses RocksDB and the session keeps its default.
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert "HDFS" in session.conf.get("spark.sql.streaming.stateStore.providerClass")
