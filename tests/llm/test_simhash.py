"""Tests for SimHash, pigeonhole blocking and connected components against all-pairs comparison."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hamsieve.llm import queries
from hamsieve.llm.components import connected_components
from hamsieve.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    compute_simhashes,
)
from hamsieve.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.support import CLASHING_NAMES, EDGE_CASE_ROWS
from tests.support import assert_same_rows, read_records


def expected_groups(rows):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    components = brute_force.components(
        range(len(rows)), brute_force.find_near_duplicate_pairs(fingerprints, 4)
    )
    for i, (doc_id, _) in enumerate(rows):
        member_ids = [rows[j][0] for j in components if components[j] == components[i]]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, f"{fingerprints[i]:016x}", min_id, len(member_ids)


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \n\v\x1c\xa0"), min_size=1), st.integers(1, 5))
def test_fingerprints_are_bitwise_majority_of_shingle_hashes(texts, shingle_size):
    actual = compute_simhashes(pa.array(texts), shingle_size).view("u8").tolist()
    assert actual == [brute_force.simhash(text, shingle_size) for text in texts]


def test_sample_document_groups_match_brute_force(spark, larger_tables):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(larger_tables, "documents")
    ]
    assert_same_rows(
        queries.near_duplicates(spark, larger_tables), expected_groups(rows)
    )


def test_deduplicates_edge_case_rows_to_one_per_group(
    odd_documents, without_broadcasts
):
    expected = expected_groups([row[:2] for row in EDGE_CASE_ROWS])
    assert_same_rows(find_near_duplicate_groups(odd_documents), expected)
    retained_rows = [
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (1, 2, 5, 14, 18)
    ]
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert_same_rows(
        deduplicated_df, [(*row, *CLASHING_NAMES) for row in retained_rows]
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(4)
    base_hash = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(3, 6)) for _ in range(900))
    fingerprints = [
        (base_hash ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
    ]
    fingerprints_df = create_local_table(spark, zip(fingerprints), "fingerprint long")
    edges = link_fingerprints(
        fingerprints_df, SimHashSettings(bucket_size=120)
    ).collect()
    reference_edges = [
        (fingerprints[i], fingerprints[j])
        for i, j in brute_force.find_near_duplicate_pairs(fingerprints, 4)
    ]
    expected = brute_force.components(fingerprints, reference_edges)
    assert brute_force.components(fingerprints, edges) == expected
    assert 50 < len(set(expected.values())) < 800


@pytest.mark.parametrize(
    "edges",
    [
        [(node, node + 1) for node in range(150)],
        [(500, leaf) for leaf in range(-500, 501)] + [(900, 901), (901, 900)],
    ],
    ids=["chain", "star"],
)
def test_connected_components_of_chain_and_star_graphs(spark, edges):
    labels = connected_components(
        create_local_table(spark, edges, "a long, b long")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    expected = brute_force.components(nodes, edges)
    assert (
        len(labels) == len(nodes) and brute_force.components(nodes, labels) == expected
    )
    assert len({label for _, label in labels}) == len(set(expected.values()))


def test_empty_input(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []
    assert drop_near_duplicates(no_documents).collect() == []
