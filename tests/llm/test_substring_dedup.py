"""Tests for content-defined chunking and chunk-based deduplication of repeated passages."""

import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hamsieve.llm.batches import to_utf8_buffers
from hamsieve.llm.substring_dedup import (
    GEAR_TABLE,
    HASH_WINDOW,
    ChunkSettings,
    find_chunk_boundaries,
    find_repeated_passages,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_records


def split_into_chunks(*texts: str, radius: int = 16) -> list[bytes]:
    data, offsets = to_utf8_buffers(pa.array(texts))
    return [
        bytes(data[start:end])
        for start, end in pairwise(find_chunk_boundaries(data, offsets, radius))
    ]


def remove_duplicate_chunks(texts: list[str | None]) -> list[str | None]:
    """Scan texts in order, removing runs of already seen chunks of at least `min_span` bytes."""
    seen, results = set(), []
    for text in texts:
        flagged_chunks, retained_bytes = [], b""
        for chunk in split_into_chunks(text or ""):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        for is_duplicate, run in groupby(flagged_chunks, key=lambda pair: pair[0]):
            data = b"".join(chunk for _, chunk in run)
            retained_bytes += (
                b"" if is_duplicate and len(data) >= ChunkSettings().min_span else data
            )
        results.append(text and retained_bytes.decode())
    return results


@given(st.binary(max_size=80))
def test_gear_hashes_match_rolling_hash_reference(data):
    expected = [0]
    for byte in data:
        expected.append((2 * expected[-1] + int(GEAR_TABLE[byte])) % 2**16)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]


@settings(deadline=None)
@given(st.lists(st.text("abcdé日😀 ", max_size=150), min_size=1), st.integers(4, 20))
def test_chunks_are_valid_utf8_and_independent_of_adjacent_texts(texts, radius):
    batch_chunks = split_into_chunks(*texts, radius=radius)
    assert batch_chunks == [
        chunk for text in texts for chunk in split_into_chunks(text, radius=radius)
    ]
    assert "".join(chunk.decode() for chunk in batch_chunks) == "".join(texts)
    assert all(len(chunk) <= HASH_WINDOW + 2 * radius for chunk in batch_chunks)


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 2000)
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:5000]}!{text[5000:]}")
    assert len(before) > 300 and len(set(before) - set(after)) <= 3


def test_removes_repeated_passages_over_50_words_and_preserves_other_text(spark):
    rng = random.Random(7)
    texts = [
        f"{generate_text(1000 + i, rng.randint(0, 99))} {generate_text(i // 2, 51)} {generate_text(3000 + i, 40)}"
        for i in range(600)
    ] + [generate_text(5000 + i, 400) for i in range(300)]
    rows = (
        find_repeated_passages(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert sum(row.removed_bytes > 0 for row in rows[1:600:2]) >= 297
    assert not any(row.shared_bytes for row in rows[600:])
    assert [row.text for row in rows] == remove_duplicate_chunks(texts)
    for row, text in zip(rows, texts):
        assert len(row.text) == len(text) - row.removed_bytes
        if row.doc_id % 2 == 0 or row.doc_id >= 600:
            assert row.text == text
        elif row.removed_bytes:
            assert rows[row.doc_id - 1].shared_bytes > 0


def test_periodic_passage_detection_matches_brute_force_ngram_search(spark):
    patterns = [
        "of ",
        "the ",
        "buy now ",
        "é 日本 ",
        "one two three ",
        "a rather longer refrain of six ",
    ]
    runs = [
        pattern * -(-n_words // len(pattern.split()))
        for pattern in patterns
        for n_words in (300, 51, 77, 262)
    ]
    texts = [
        f"{generate_text(i, 30)} {run}{generate_text(100 + i, 30)}"
        for i, run in enumerate(runs + [""] * 9)
    ]
    rows = (
        find_repeated_passages(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.removed_bytes > 0 for row in rows] == brute_force.flag_repeated_ngrams(
        texts, 51
    )
    assert not any(brute_force.flag_repeated_ngrams([row.text for row in rows], 51))
    assert [row.text for row in rows] == remove_duplicate_chunks(texts)
    for i, row in enumerate(rows):
        assert row.text.startswith(generate_text(i, 30)) and row.text.endswith(
            generate_text(100 + i, 30)
        )


def test_sample_document_deduplication_matches_sequential_reference(spark, tables):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_records(tables, "documents")
    )
    doc_ids, texts = zip(*rows)
    actual_df = find_repeated_passages(make_documents(spark, rows).repartition(5))
    assert_same_rows(
        actual_df.select("doc_id", "text"), zip(doc_ids, remove_duplicate_chunks(texts))
    )


def test_handles_edge_case_rows_and_many_duplicates(spark, without_broadcasts):
    cjk_text = "".join(map(chr, random.Random(8).choices(range(0x4E00, 0x9FFF), k=300)))
    duplicates = [(100 + i, cjk_text, "zh", "s", 0) for i in range(200)]
    docs_df = with_clashing_columns(
        make_documents(spark, EDGE_CASE_ROWS + duplicates).repartition(4)
    )
    emptied_rows = [(row[0], "", *row[2:]) for row in duplicates[1:]]
    expected_periodic = {"la " * 300: "la " * 18, "x" * 40_000: "x" * 49}
    expected_edge_cases = [
        (row[0], expected_periodic.get(row[1], row[1]), *row[2:])
        for row in EDGE_CASE_ROWS
    ]
    expected = [
        (*row, *CLASHING_NAMES)
        for row in expected_edge_cases + duplicates[:1] + emptied_rows
    ]
    assert_same_rows(remove_repeated_passages(docs_df), expected)


def test_empty_input(no_documents):
    assert find_repeated_passages(no_documents).collect() == []
