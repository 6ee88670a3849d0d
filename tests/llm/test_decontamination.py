"""Tests for benchmark decontamination. The items and their corrupted copies are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from hamsieve.llm import decontamination, queries
from hamsieve.llm.decontamination import (
    SearchSettings,
    find_closest_passage,
    drop_contaminated,
    find_contamination,
)
from hamsieve.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    VOCABULARY,
    make_documents,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_records


def make_benchmark(spark, items):
    return with_clashing_columns(
        create_local_table(spark, items, "item_id long, text string")
    )


def corrupt_text(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        new_word = rng.choice(VOCABULARY)
        words[i : i + 1] = rng.choice([[], [new_word], [new_word, words[i]]])
    return " ".join(words)


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_closest_passage_returns_exact_edit_distance(item, window):
    distance, _ = find_closest_passage(np.array(item), np.array(window))
    assert distance == brute_force.substring_edit_distance(item, window)


@pytest.mark.parametrize(
    ("edit_share", "recall"), [(0, 1), (0.1, 0.99), (0.2, 0.95), (0.4, 0)]
)
def test_fuzzy_matching_meets_target_recall_without_false_positives(
    spark, edit_share, recall
):
    rng = random.Random(2)
    items = [generate_text(i, rng.choice([8, 12, 20, 35, 60, 120])) for i in range(100)]
    texts, expected = [], set()
    for doc_id in range(400):
        item = items[doc_id % 100]
        n_words = len(item.split())
        corrupted = corrupt_text(item, int(edit_share * n_words), rng)
        texts.append(
            f"{generate_text(1000 + doc_id, doc_id % 30)} {corrupted} {generate_text(2000 + doc_id, 9)}"
        )
        distance = brute_force.substring_edit_distance(item.split(), texts[-1].split())
        if distance <= 0.2 * n_words:
            expected.add((doc_id, doc_id % 100, distance))
    matches_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items))
    )
    actual = {row[:3] for row in matches_df.collect()}
    assert actual <= expected and len(actual) >= recall * len(expected)
    assert "Exchange" not in get_executed_plan(matches_df)


def test_handles_edge_case_documents_and_items_across_blocks(
    spark, odd_documents, monkeypatch
):
    trailing_words = generate_text(99, 60_000).split()[-30:]
    items = [
        *[(1, "“" + ",\n".join(trailing_words).upper() + "”")] * 2,
        (None, generate_text(90, 40)),
        (3, generate_text(91, 80)),
        (4, generate_text(93, 20)),
        *((5, text) for text in (None, "", "three short words", "la " * 10)),
    ]
    settings = SearchSettings(block_bytes=300)
    assert_same_rows(
        find_contamination(odd_documents, make_benchmark(spark, items), settings),
        [
            (12, 1, 0, 30, 60_000),
            (None, None, 0, 40, 40),
            (-(2**62), 3, 0, 80, 80),
            *[(2**62, 4, 0, 20, 20)] * 2,
            (10, 5, 0, 10, 10),
            (4, 5, 0, 3, 3),
            (5, 5, 0, 3, 3),
        ],
    )
    clean_rows = [
        row
        for i, row in enumerate(EDGE_CASE_ROWS)
        if i not in (4, 5, 10, 12, 13, 15, 17, 18)
    ]
    for block_settings in (SearchSettings(), settings):
        clean_df = drop_contaminated(
            odd_documents, make_benchmark(spark, items), block_settings
        )
        assert_same_rows(clean_df, [(*row, *CLASHING_NAMES) for row in clean_rows])
    monkeypatch.setattr(decontamination, "_SCAN_BYTES", 1)
    clean_df = drop_contaminated(odd_documents, make_benchmark(spark, items), settings)
    assert_same_rows(clean_df, [(*row, *CLASHING_NAMES) for row in clean_rows])


def test_short_items_require_exact_match_and_are_counted_in_warning(spark):
    item_words = [[f"w{size}x{i}" for i in range(size)] for size in range(9)]
    benchmark_df = make_benchmark(
        spark, [(len(item), " ".join(item) + "?") for item in item_words]
    )
    contaminated_texts = [
        f"{generate_text(len(item), 5)} {', '.join(item).upper()}"
        for item in item_words
    ]
    clean_texts = [
        " ".join(item_words[7][:6]),
        item_words[7][6],
        " ".join(item_words[7]).replace("x3", "y3"),
    ]
    docs_df = make_documents(spark, contaminated_texts + clean_texts).coalesce(1)
    with pytest.warns(UserWarning, match="^7 benchmark items .* 1 without a word"):
        matches_df = find_contamination(docs_df, benchmark_df)
        clean_df = drop_contaminated(docs_df, benchmark_df)
    assert_same_rows(
        matches_df, [(size, size, 0, size, 5 + size) for size in range(1, 9)]
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 9, 10, 11]


def test_blocks_are_indexed_on_executors_and_share_a_scan(spark, monkeypatch):
    build_index = decontamination.WindowIndex

    def build_index_in_task(*args):
        if TaskContext.get() is None:
            raise AssertionError("an index was built outside a task")
        return build_index(*args)

    monkeypatch.setattr(decontamination, "WindowIndex", build_index_in_task)
    docs_df = make_documents(spark, [generate_text(i, 40) for i in range(8)])
    benchmark_df = make_benchmark(spark, [(i, generate_text(i, 30)) for i in range(6)])
    settings = SearchSettings(block_bytes=400)
    expected = [(i, i, 0, 30, 30) for i in range(6)]
    matches_df = find_contamination(docs_df, benchmark_df, settings)
    assert get_executed_plan(matches_df).count("MapInArrow") == 1
    assert_same_rows(matches_df, expected)

    monkeypatch.setattr(decontamination, "_SCAN_BYTES", 1)
    matches_df = find_contamination(docs_df, benchmark_df, settings)
    assert get_executed_plan(matches_df).count("MapInArrow") > 1
    assert_same_rows(matches_df, expected)


def test_drops_many_contaminated_documents_without_shuffle(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("hamsieve.llm.decontamination._BATCH_BYTES", 2000)
    texts = [
        f"{generate_text(1000 + i, 50)} {'' if i % 3 else generate_text(1, 40)}"
        for i in range(90)
    ]
    clean_df = drop_contaminated(
        make_documents(spark, texts), make_benchmark(spark, [(0, generate_text(1, 40))])
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        i for i in range(90) if i % 3
    ]
    assert "Exchange" not in get_executed_plan(clean_df)


def test_matches_do_not_cross_document_boundaries(spark):
    words = generate_text(1, 40).split()
    halves_df = make_documents(
        spark, [" ".join(words[:20]), " ".join(words[20:])]
    ).coalesce(1)
    assert (
        find_contamination(
            halves_df, make_benchmark(spark, [(0, generate_text(1, 40))])
        ).collect()
        == []
    )


def test_empty_tables(spark, odd_documents, no_documents):
    assert (
        drop_contaminated(
            no_documents, make_benchmark(spark, [(0, generate_text(1, 40))])
        ).collect()
        == []
    )
    assert drop_contaminated(odd_documents, make_benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )


def test_finds_all_exact_matches_in_sample_tables(spark, larger_tables):
    def load_normalized_texts(table, id_column):
        rows = read_records(larger_tables, table)
        return {
            row[id_column]: re.sub(r"\W+", " ", row["text"].lower()).strip()
            for row in rows
        }

    texts = load_normalized_texts("documents", "doc_id")
    items = load_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    matches_df = queries.benchmark_matches(spark, larger_tables).where("distance = 0")
    assert expected
    assert_same_rows(matches_df.select("doc_id", "item_id"), expected)
