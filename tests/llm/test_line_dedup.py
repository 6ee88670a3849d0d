"""Tests for removing boilerplate lines that appear across many sites."""

import random

import pytest

from hamsieve.llm.line_dedup import (
    BoilerplateSettings,
    find_boilerplate,
    remove_boilerplate,
)
from tests.llm import brute_force
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    make_documents,
    get_executed_plan,
    with_clashing_columns,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("precision", [4, 10], ids=["coarse sketches", "fine sketches"])
def test_lines_near_site_threshold_are_classified_exactly(spark, precision):
    rng = random.Random(6)
    sites_by_line = {
        f"line {i}": set(rng.sample(range(400), i % 7 + 97)) for i in range(70)
    }
    sites_by_line |= {"everywhere": set(range(400)), "rare": {1, 2}}
    texts = [
        "\n".join(line for line in sites_by_line if site in sites_by_line[line])
        for site in range(400)
    ]
    docs_df = make_documents(
        spark, [(i, text, "en", str(i)) for i, text in enumerate(texts)]
    )
    actual_df = find_boilerplate(
        docs_df, BoilerplateSettings(min_sites=100, precision=precision)
    )
    expected = brute_force.without_boilerplate(list(zip(texts, range(400))), 100)
    assert_same_rows(actual_df.select("doc_id", "text"), enumerate(expected))


@pytest.mark.parametrize("joined", [False, True], ids=["short list", "long list"])
def test_removes_only_boilerplate_from_edge_case_rows(spark, request, joined):
    if joined:
        request.getfixturevalue("without_broadcasts")
    rows = [
        *EDGE_CASE_ROWS,
        *[(50, "own footer\n\n menu\r\nbody", "en", "a", 0)] * 30,
        (50, "menu", "en", "b", 0),
        (None, "\n\nmenu\nmenu\nown footer\n", "en", None, 0),
        (51, "one\n" * 50_000 + "menu", "en", "s1", 0),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    settings = BoilerplateSettings(min_sites=2)
    expected_texts = brute_force.without_boilerplate(
        [(row[1], row[3]) for row in rows], 2
    )
    expected = [
        (row[0], text, *row[2:], *CLASHING_NAMES)
        for row, text in zip(rows, expected_texts)
    ]
    assert expected_texts[-4:-1] == ["own footer\n\nbody", "", "\n\nown footer\n"]
    clean_df = remove_boilerplate(docs_df, settings)
    assert_same_rows(clean_df, expected)
    assert ("Exchange" in get_executed_plan(clean_df)) == joined
    assert_same_rows(
        find_boilerplate(docs_df, settings)
        .where("n_removed > 0")
        .drop("text")
        .distinct(),
        [(50, 1, [2]), (50, 1, [0]), (None, 2, [2, 3]), (51, 1, [50_000])],
    )


def test_corpus_without_boilerplate_is_unchanged(odd_documents):
    assert_same_rows(remove_boilerplate(odd_documents), odd_documents.collect())


def test_empty_input(no_documents):
    assert remove_boilerplate(no_documents).collect() == []
