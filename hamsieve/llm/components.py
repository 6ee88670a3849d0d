"""Connected components of a graph with 64-bit integer node IDs."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.operators.joins import broadcast_or_salted_join
from hamsieve.sources.scratch import checkpoint


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union `left` with `right` in memory and return the smallest index in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        root_pairs = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, root_pairs[1], root_pairs[0])
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint(ordered.where(F.col("a") != F.col("b")).distinct())


def _select_leaders(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each `node` to its `leader`, the minimum-rank node among itself and its neighbours."""

    def rank(node_col: str) -> Column:
        return F.col(node_col) if seed is None else F.xxhash64(F.lit(seed), node_col)

    edge_leader = F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), edge_leader.alias("leader")
    )
    leader = F.min_by("leader", rank("leader")).alias("leader")
    return checkpoint(candidates.groupBy("node").agg(leader))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint, other in ("ab", "ba"):
        joined = broadcast_or_salted_join(
            edges, leaders.toDF(endpoint, "leader"), [endpoint], [other]
        )
        edges = joined.select(F.col("leader").alias(endpoint), other)
    return _normalize_edges(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a `component`, a representative node's ID.

    Each round contracts every node into its minimum-rank neighbour. Ranking by ID collapses star
    graphs immediately. If a round fails to halve the edge count, the next uses random ranks, which
    takes a logarithmic number of rounds on any graph (Bögeholz et al., 2020). The graph never
    grows, and high-degree nodes are pre-aggregated and salted. Self-loops are ignored.
    """
    edges = _normalize_edges(edges)
    rounds, n_edges, halved = [], edges.count(), True
    while n_edges:
        rounds.append(_select_leaders(edges, None if halved else len(rounds)))
        edges = _contract_edges(edges, rounds[-1])
        prev_n_edges, n_edges = n_edges, edges.count()
        halved = 2 * n_edges <= prev_n_edges

    labels = rounds.pop() if rounds else edges
    for leaders in reversed(rounds):
        joined = broadcast_or_salted_join(
            leaders, labels.toDF("leader", "component"), ["leader"], ["node"], "left"
        )
        labels = checkpoint(
            joined.select("node", F.coalesce("component", "leader").alias("label"))
        )
    return labels.toDF("node", "component")
