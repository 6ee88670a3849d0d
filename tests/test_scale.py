"""Tests for physical plan properties that determine whether jobs scale to large tables."""

import re

import pytest

from hamsieve.errors import ConfigError
from hamsieve.operators import frequencies, metrics
from hamsieve.operators.splits import with_folds, with_split
from hamsieve.sources import scratch
from hamsieve.sources.stop_words import ENGLISH
from hamsieve.sources.tables import read_table, repartition_if_needed
from hamsieve.tracking.predictions import MODEL_KEYS, logged_predictions


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_splits_and_folds_do_not_shuffle(spark, tables):
    raw_df = read_table(spark, tables, "sms_raw")
    plan = get_physical_plan(with_folds(with_split(raw_df, "v1"), "v1"))
    assert not re.search("Exchange|Sort|Window", plan)


@pytest.mark.parametrize(
    ("n_rows", "is_shuffled"), [(10, False), (10**5, True), (10**12, False)]
)
def test_repartitions_only_when_scan_underutilizes_cores(spark, n_rows, is_shuffled):
    assert (
        "Exchange"
        in get_physical_plan(repartition_if_needed(spark.range(n_rows), "id"))
    ) == is_shuffled


def test_prediction_log_scan_uses_predicate_pushdown_and_column_pruning(spark, tables):
    predictions_df = logged_predictions(read_table(spark, tables, "prediction_log"))
    plan = get_physical_plan(metrics.confusion_counts(predictions_df, MODEL_KEYS))
    assert "PushedFilters: [In(label, [0,1]), In(prediction, [0,1])]" in plan
    assert "margin" not in plan


def test_top_words_applies_partial_group_limit_before_shuffle(spark, tables):
    messages_df = frequencies.lowercase_messages(read_table(spark, tables, "sms_raw"))
    plan = get_physical_plan(frequencies.top_words(messages_df, ENGLISH))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_cluster_requires_shared_scratch_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigError, match="all executors share"):
        scratch.scratch_folder(spark, "anything")
