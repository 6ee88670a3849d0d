"""Tests for quality counts and adaptive thresholds. The low-quality texts are synthetic."""

import random
import re

from hamsieve.llm import queries
from hamsieve.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_quality_counts,
)
from tests.llm import brute_force
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    make_documents,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_same_rows, read_records


def make_symbol_heavy_text(seed: int) -> str:
    return generate_text(seed, 100).replace(" ", " && ", 30)


def test_quality_counts_and_filtering_of_edge_case_rows(
    odd_documents, without_broadcasts
):
    expected = [(row[0], *brute_force.quality_counts(row[1])) for row in EDGE_CASE_ROWS]
    assert_same_rows(evaluate_quality(odd_documents).drop("kept", "outliers"), expected)
    valid_rows = [
        row for row, counts in zip(EDGE_CASE_ROWS, expected) if not counts[-1]
    ]
    assert_same_rows(
        drop_low_quality(odd_documents), [(*row, *CLASHING_NAMES) for row in valid_rows]
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(compute_quality_counts(odd_documents)),
    )


def test_quality_counts_with_overlapping_repeats(spark):
    rng = random.Random(5)
    tokens = ["a ", "b ", "a\n", "<b> "]
    weights = [9, 6, 3, 1]
    texts = [
        "".join(rng.choices(tokens, weights, k=rng.randint(6, 60))) for _ in range(400)
    ]
    expected = [(i, *brute_force.quality_counts(text)) for i, text in enumerate(texts)]
    assert_same_rows(
        evaluate_quality(make_documents(spark, texts)).drop("kept", "outliers"),
        expected,
    )


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    baseline = [
        *((generate_text(seed, 100), "en", "news") for seed in range(500)),
        *((make_symbol_heavy_text(seed), "en", "code") for seed in range(120)),
        *((make_symbol_heavy_text(seed), None, None) for seed in range(120)),
    ]
    lang_source_pairs = [
        ("en", "news"),
        ("en", "code"),
        ("en", "new"),
        (None, "new"),
        ("xx", "code"),
    ]
    cases = [(make_symbol_heavy_text(1000), *pair) for pair in lang_source_pairs]
    rows = [(i, *row) for i, row in enumerate(cases + baseline)]
    verdicts = evaluate_quality(make_documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.kept for row in verdicts] == [
        False,
        True,
        False,
        True,
        False,
        *[True] * len(baseline),
    ]
    assert verdicts[0].outliers == ["symbols"]


def test_sparse_signal_uses_per_source_threshold(spark):
    def make_forum_post(seed: int) -> str:
        return generate_text(seed, 100).replace(
            " ", " & ", 5 + seed % 20 if seed % 5 < 2 else 0
        )

    baseline = [(generate_text(seed, 100), "news") for seed in range(150)]
    baseline += [(make_forum_post(seed), "forum") for seed in range(150)]
    moderate_text, extreme_text = (
        generate_text(1000, 100).replace(" ", symbols, 30)
        for symbols in (" & ", " &&&& #### ")
    )
    cases = [(moderate_text, "news"), (moderate_text, "forum"), (extreme_text, "forum")]
    rows = [
        (i, text, "en", source) for i, (text, source) in enumerate(cases + baseline)
    ]
    verdicts = evaluate_quality(make_documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.kept for row in verdicts] == [
        False,
        True,
        False,
        *[True] * len(baseline),
    ]
    assert "symbols" in verdicts[0].outliers and "symbols" in verdicts[2].outliers


def test_low_quality_duplicates_in_a_third_of_rows_do_not_skew_thresholds(spark):
    texts = [
        make_symbol_heavy_text(0) if i % 3 == 0 else generate_text(i, 100)
        for i in range(300)
    ]
    filtered_df = drop_low_quality(make_documents(spark, texts)).select("doc_id")
    assert_same_rows(filtered_df, [(i,) for i in range(300) if i % 3])


def test_verdicts_agree_with_sample_labels(spark, larger_tables):
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(larger_tables, "labels")
    }
    rows = (
        queries.quality_verdicts(spark, larger_tables)
        .where("NOT base_failed")
        .collect()
    )
    for label, min_recall in [(1, 0.99), (0, 0.95)]:
        correct = [row.kept == label for row in rows if labels.get(row.doc_id) == label]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_empty_input(no_documents):
    assert (
        evaluate_quality(no_documents).collect()
        == drop_low_quality(no_documents).collect()
        == []
    )
