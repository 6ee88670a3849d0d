"""Tests for splitting documents into pieces and bin-packing them into sequences."""

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hamsieve.errors import DataError
from hamsieve.llm import packing, queries
from hamsieve.llm.packing import (
    PackingSettings,
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack,
)
from hamsieve.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def sequence_lengths(rows) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    return list(end_offsets.values())


def run_packing(spark, lengths, **settings):
    pieces_df = with_clashing_columns(
        create_local_table(spark, zip(lengths), "length int")
    )
    return pack(pieces_df, PackingSettings(**settings)).collect()


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_enough_capacity(sizes):
    bin_loads = {}
    for size, bin_id, offset in zip(sizes, *pack_best_fit(sizes, 20)):
        assert offset == max(
            (load for load in bin_loads.values() if load + size <= 20), default=0
        )
        assert offset == bin_loads.get(bin_id, 0)
        bin_loads[bin_id] = offset + size


def test_edge_case_rows_are_split_and_packed_into_fewest_sequences(
    spark, odd_documents
):
    vocabulary = queries.load_packing_vocabulary(spark)
    rows = packing.pack_documents(odd_documents, vocabulary, with_ids=False).collect()
    expected = [
        piece for row in EDGE_CASE_ROWS for piece in brute_force.pieces(*row[:2])
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    lengths = sequence_lengths(rows)
    assert max(lengths) <= 2048 and len(lengths) == -(-sum(lengths) // 2048)


def test_underfull_bins_of_small_groups_are_merged_in_later_rounds(spark):
    rng = random.Random(3)
    sizes = [rng.randint(1, 30) for _ in range(3000)]
    rows = run_packing(spark, sizes, capacity=1000, group_size=10)
    assert_same_rows(
        [row[:-2] for row in rows], [(size, *CLASHING_NAMES) for size in sizes]
    )
    lengths = sequence_lengths(rows)
    # A single packing round would produce 300 sequences.
    assert max(lengths) <= 1000 and len(lengths) <= 1.15 * sum(sizes) / 1000


def test_packing_terminates_when_no_pieces_fit_together(spark):
    assert (
        sequence_lengths(run_packing(spark, [6] * 200, capacity=10, group_size=10))
        == [6] * 200
    )


def test_sequences_contain_document_token_ids(spark):
    texts = [generate_text(seed, 7 * seed) for seed in range(12)]
    pieces_df = split_into_pieces(
        make_documents(spark, texts), queries.load_packing_vocabulary(spark), 512
    )
    sequences = assemble_sequences(pack(pieces_df, PackingSettings(512))).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(12)
    )
    for row in sequences:
        token_ids = [
            brute_force.token_ids(texts[doc_id], "word_bpe_49k.json", 0)
            for doc_id in row.doc_ids
        ]
        assert row.ids == b"".join(map(brute_force.id_bytes, token_ids))
        assert row.lengths == list(map(len, token_ids))


def test_empty_input_and_invalid_lengths(spark, no_documents):
    assert (
        packing.pack_documents(
            no_documents, queries.load_packing_vocabulary(spark)
        ).collect()
        == []
    )
    for length in (None, 0, 11):
        with pytest.raises(DataError, match="from 1 to 10"):
            run_packing(spark, [length], capacity=10)
