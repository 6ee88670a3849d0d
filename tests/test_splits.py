"""Tests for train/test splits, folds, sampling and label encoding."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hamsieve.errors import DataError
from hamsieve.operators.splits import (
    random_sort_key,
    sample_rows,
    with_folds,
    with_split,
)
from hamsieve.queries import labels, quality, text_sql
from tests.support import assert_same_rows, read_records


def make_labeled_df(spark, sizes: dict):
    """Build a DataFrame with consecutive row IDs and the per-label row counts in `sizes`."""
    label = F.lit(None).cast("string")
    end = sum(sizes.values())
    for name, size in reversed(sizes.items()):
        label = F.when(F.col("id") < end, name).otherwise(label)
        end = end - size
    return spark.range(sum(sizes.values())).select("id", label).toDF("row_id", "label")


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {"a": 3, "b": 2}, {"a": 30, "b": 5}, {"a": 60_001, "b": 9_002, None: 7}],
)
def test_stratified_split_assigns_lowest_sort_keys_per_class_to_test_set(spark, sizes):
    split_df = with_split(make_labeled_df(spark, sizes), "label")
    rows = split_df.select(
        "label", "split_name", random_sort_key("row_id", 42, "split")
    ).collect()
    total = sum(sizes.values())
    n_test = math.ceil(total / 5)
    assert sum(row.split_name == "test" for row in rows) == n_test
    for name, size in sizes.items():
        split_names = [
            row[1] for row in sorted(rows, key=lambda row: row[2]) if row.label == name
        ]
        assert split_names == sorted(split_names)
        # With two classes, both quotas can round to the nearest integer; with more, they may not.
        assert abs(split_names.count("test") - n_test * size / total) <= 1 - 1 / len(
            sizes
        )


def test_split_depends_on_seed_not_partitioning(spark):
    labeled_df = make_labeled_df(spark, {"a": 900, "b": 100})

    def collect_test_rows(df, seed):
        return set(with_split(df, seed=seed).where("split_name = 'test'").collect())

    baseline = collect_test_rows(labeled_df, 42)
    assert baseline == collect_test_rows(
        labeled_df.repartition(5).sortWithinPartitions(F.desc("row_id")), 42
    )
    assert 15 < len(baseline & collect_test_rows(labeled_df, 43)) < 70


def test_split_rejects_duplicate_ids(spark):
    with pytest.raises(DataError, match="unique"):
        with_split(spark.range(10).select(F.lit(1).cast("bigint").alias("row_id")))


@pytest.mark.parametrize("sizes", [{}, {"a": 2, "b": 1}, {"a": 13, "b": 4, "c": 9_999}])
def test_folds_are_balanced_per_class_and_overall(spark, sizes):
    rows = with_folds(make_labeled_df(spark, sizes), "label").collect()
    assert len(rows) == sum(sizes.values())
    for group in [
        rows,
        *([row for row in rows if row.label == name] for name in sizes),
    ]:
        counts = [sum(row.fold == fold for row in group) for fold in range(5)]
        assert sum(counts) == len(group) and max(counts) - min(counts) <= 1


def test_folds_are_assigned_only_to_training_messages(spark, tables):
    train_rows = [
        row
        for row in read_records(tables, "sms_prepared")
        if row["split_name"] == "train"
    ]
    expected = [(row["row_id"], row["target"]) for row in train_rows]
    assert_same_rows(labels.stratified_folds(spark, tables).drop("fold"), expected)


def test_random_split_deduplicates_feed_by_message_id(spark, tables):
    ids = {row["row_id"] for row in read_records(tables, "sms_feed")}
    rows = labels.random_split(spark, tables).collect()
    assert sorted(row.row_id for row in rows) == sorted(ids)
    assert Counter(row.split_name for row in rows)["test"] == math.ceil(len(ids) / 5)


def test_sampling_is_deterministic_for_fixed_seed(spark):
    df = make_labeled_df(spark, {"a": 5000})
    sample = set(sample_rows(df, 10).collect())
    assert len(sample) == 10 and sample == set(
        sample_rows(df.repartition(3), 10).collect()
    )
    assert not sample & set(sample_rows(df, 10, seed=1).collect())


def test_sampled_messages_include_raw_and_cleaned_text(spark, tables, duck):
    all_messages_sql = (
        f"FROM (SELECT row_id, v1, v2 FROM sms_raw) NATURAL JOIN ({text_sql.SMS_CLEAN})"
    )
    sample = set(map(tuple, quality.sample_messages(spark, tables).collect()))
    assert len(sample) == 10 and sample <= set(duck.sql(all_messages_sql).fetchall())
