"""Tests for CSV uploads, folders and datasets. The malformed files are synthetic."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from hamsieve.queries import quality
from hamsieve.sources.schemas import TABLES
from hamsieve.sources.tables import create_local_table
from tests import brute_force
from tests.support import assert_same_rows, read_records

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "a",
    "NA",
    "é",
    "#",
    "\0",
    "\ufeff",
]


def generate_random_csv_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def expected_records(texts: dict) -> list[tuple]:
    return [
        (file_id, record_index, *record)
        for file_id, text in texts.items()
        for record_index, record in enumerate(brute_force.read_csv(text)[1])
    ]


@pytest.fixture(scope="module")
def uploads(tables) -> dict:
    return {
        row["file_id"]: row["csv_text"] for row in read_records(tables, "sms_csv_files")
    }


def test_validation_reports_status_for_each_upload(spark, tables, uploads):
    expected = []
    for file_id, text in uploads.items():
        status, records = brute_force.read_csv(text)
        null_counts = [column.count(None) for column in zip(*records)]
        stats = (
            (len(records), *null_counts, 1000 * max(null_counts) <= 9 * len(records))
            if records
            else [None] * 4
        )
        expected.append((file_id, status, *stats))
    assert len({row[1] for row in expected}) == 5
    assert_same_rows(quality.validate_csv_files(spark, tables), expected)


def test_ingestion_is_idempotent_and_quarantines_invalid_files(
    spark, tables, uploads, tmp_path
):
    quality.ingest_csv_files(spark, tables, str(tmp_path))
    ingested_df = quality.ingest_csv_files(spark, tables, str(tmp_path))
    assert_same_rows(ingested_df, expected_records(uploads))
    file_statuses = [
        (file_id, brute_force.read_csv(text)[0], text)
        for file_id, text in uploads.items()
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select(
            "file_id", "reason", "csv_text"
        ),
        [row for row in file_statuses if row[1] not in ("ok", "no_records")],
    )


def split_into_random_blocks(spark, files: list[bytes]):
    """Split files into blocks at random offsets. Repeated offsets produce empty blocks."""
    rng, rows = random.Random(8), []
    for file_id, data in enumerate(files):
        offsets = sorted(rng.choices(range(len(data) + 1), k=len(data) // 2))
        for block_index, (start, end) in enumerate(pairwise([0, *offsets, len(data)])):
            rows.append((len(rows), file_id, 5 * (block_index // 2), data[start:end]))
    return create_local_table(
        spark, rng.sample(rows, len(rows)), TABLES["sms_export_blocks"]
    )


def test_folder_ingestion_reassembles_records_from_blocks(spark, tables):
    files = defaultdict(bytes)
    for block in sorted(
        read_records(tables, "sms_export_blocks"), key=lambda row: row["block_no"]
    ):
        files[block["file_id"]] += block["content"]
    texts = {file_id: data.decode(errors="ignore") for file_id, data in files.items()}
    valid_texts = {
        file_id: text
        for file_id, text in texts.items()
        if text.encode() == files[file_id]
    }
    assert_same_rows(
        quality.ingest_csv_folder(spark, tables), expected_records(valid_texts)
    )
