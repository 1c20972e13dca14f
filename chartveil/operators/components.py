"""Connected components of an undirected graph.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). In each step, every node merges into its neighbour with the lowest random rank. The graph
shrinks by a constant fraction per step and finished components drop out, so the number of steps is logarithmic
even for a single long path. No step collects a node's full adjacency list in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.operators.skew import lookup
from chartveil.sources.scratch import materialize

# Steps between reseeding the random ranks. With fixed ranks, a star graph of any size collapses in two steps.
STEPS_PER_DRAW = 4


def build_edges_by_key(
    df: DataFrame, node_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes sharing a key.

    Each node is linked to the smallest node with that key, which takes one edge per node instead of one per pair.
    """
    df = materialize(df.select(node_col, *key_cols))
    shared_keys = (
        df.groupBy(*key_cols)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("_highest"))
        .where("a < _highest")
        .drop("_highest")
    )
    edges = lookup(df, shared_keys, key_cols, spread_by=node_col, how="inner")
    return edges.select("a", F.col(node_col).alias("b")).where("a < b")


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``group_id`` (the smallest node in the component) and ``group_size`` to ``nodes``.

    ``edges`` has the columns ``a`` and ``b``. An isolated node forms a component of size one.
    """
    roots = _find_roots(edges)
    components = roots.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = (
        lookup(roots, components, "root", spread_by="node")
        .drop("root")
        .withColumnRenamed("node", node_col)
    )
    return nodes.join(members, node_col, "left").withColumns(
        {
            "group_id": F.coalesce("group_id", node_col),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in ``edges`` (``a``, ``b``) with its component's minimum as ``group_id``."""
    roots = _find_roots(edges)
    components = roots.groupBy("root").agg(F.min("node").alias("group_id"))
    return materialize(
        lookup(roots, components, "root", spread_by="node").select("node", "group_id")
    )


def _find_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to a ``root`` that uniquely identifies its component."""
    leaders_by_step = []
    edges = materialize(_symmetrize_edges(input_edges))
    while not leaders_by_step or not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(leaders_by_step) // STEPS_PER_DRAW)
        leaders_by_step.append(leaders)
        edges = materialize(_symmetrize_edges(_contract_edges(edges, leaders)))

    roots = leaders_by_step.pop().withColumnRenamed("leader", "root")
    for leaders in reversed(leaders_by_step):
        joined = lookup(
            leaders,
            roots.withColumnRenamed("node", "leader"),
            "leader",
            spread_by="node",
        )
        roots = joined.select("node", F.coalesce("root", "leader").alias("root"))
    return materialize(roots)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates, then emit each edge in both directions."""
    distinct_edges = (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return distinct_edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    rank_a = F.xxhash64(F.lit(seed), "a")
    rank_b = F.xxhash64(F.lit(seed), "b")
    min_rank_node = F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b"))
    return edges.groupBy(F.col("a").alias("node")).agg(
        F.min_by(min_rank_node, F.least(rank_a, rank_b)).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    contracted = edges.where("a < b")
    for endpoint, other in (("a", "b"), ("b", "a")):
        contracted = lookup(
            contracted,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            endpoint,
            spread_by=other,
            how="inner",
        )
    return contracted.selectExpr("leader_a AS a", "leader_b AS b")
