"""Tests for the artifacts and logs that jobs write in addition to their result table."""

import json

import pytest

from hamsieve.operators import lengths
from hamsieve.operators.matrix import Scaler
from hamsieve.queries import exploration, exploration_sql, features, quality
from hamsieve.sources.tables import read_table, create_local_table
from tests.support import assert_matches_sql, assert_same_rows

EXPLORATION_REPORTS = {
    "length_summary": exploration_sql.LENGTH_DESCRIBE,
    "length_histogram": exploration_sql.LENGTH_HISTOGRAM,
    "length_density": exploration_sql.LENGTH_DENSITY,
    "top_messages": exploration_sql.TOP_MESSAGES,
    "top_words": exploration_sql.TOP_WORDS,
    "pattern_rates": exploration_sql.PATTERN_RATES,
    "pattern_rates_by_class": exploration_sql.PATTERN_RATES_LONG,
    "punctuation": exploration_sql.PUNCTUATION_COUNTS,
}


def test_exploration_writes_all_reports(spark, tables, duck, tmp_path):
    exploration.explore_messages(spark, tables, str(tmp_path))
    for name, query in EXPLORATION_REPORTS.items():
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), duck, query)
    assert (
        spark.read.parquet(f"{tmp_path}/noise_sample").select("has_digit").count() == 10
    )
    profile = json.loads((tmp_path / "null_profile.json").read_text())
    assert [column["dropped"] for column in profile] == [False] * 3 + [True] * 3


def test_equal_length_messages_fall_in_middle_bin_and_have_no_density(spark):
    counts_df = lengths.length_counts(
        create_local_table(spark, [("ham", 7)] * 3, "label string, length int")
    )
    nonempty_bins_df = lengths.length_histogram(counts_df).where("n > 0")
    assert_same_rows(nonempty_bins_df, [("ham", 25, 7.0, 7.02, 3)])
    assert lengths.length_density(counts_df).isEmpty()


def test_null_texts_log_warning(spark, tables, caplog):
    quality.text_quality_report(spark, tables)
    assert "texts are null" in caplog.text


@pytest.mark.parametrize("job", [features.max_abs_scale, features.std_scale])
def test_saved_scaler_reproduces_job_output(spark, tables, tmp_path, job):
    expected = job(spark, tables, str(tmp_path)).collect()
    scaler = Scaler.from_table(spark.read.parquet(f"{tmp_path}/divisors"))
    scaled_df = scaler.transform(read_table(spark, tables, "feature_rows"))
    assert_same_rows(scaled_df.selectExpr("row_id", "inline(features)"), expected)
