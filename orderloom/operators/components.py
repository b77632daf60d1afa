"""Connected components by iterative graph contraction.

Each iteration merges every node into the node with the lowest hash within two hops. This collapses a star in one
iteration and shrinks a long chain to a third, so the iteration count is logarithmic in the graph size. See Łącki,
Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from orderloom.operators.combine import join_summary
from orderloom.sources.scratch import materialize, release


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each row of ``nodes``. A component's id is its lowest node id.

    ``nodes`` has one bigint column and ``edges`` has two. An isolated node forms a component of size 1.
    """
    leaders = component_leaders(edges)
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    node_components = leaders.join(materialize(components), "leader")
    return (
        nodes.toDF("node")
        .join(node_components, "node", "left")
        .select(
            "node",
            coalesce("component", "node").alias("component"),
            coalesce("size", lit(1)).alias("size"),
        )
    )


def component_leaders(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for every node connected to another, with one arbitrary leader per component."""
    edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_assign_local_leaders(edges, seed=len(leader_mappings)))
        )
        previous = edges
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
        release(previous)
    release(edges)

    leaders = leader_mappings.pop()
    for leader_mapping in reversed(leader_mappings):
        joined = leader_mapping.join(leaders.toDF("leader", "final"), "leader", "left")
        previous = leaders
        leaders = materialize(
            joined.select("node", coalesce("final", "leader").alias("leader"))
        )
        release(previous, leader_mapping)
    return leaders


def _normalize_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return normalized.distinct()


def _assign_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def select_min_hash_leader(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("node").agg(
            min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
        )

    symmetric_edges = edges.toDF("node", "neighbour").union(edges.select("b", "a"))
    one_hop_leaders = select_min_hash_leader(
        symmetric_edges.select(
            "node", explode(array("node", "neighbour")).alias("leader")
        )
    )
    return select_min_hash_leader(
        join_summary(
            symmetric_edges, one_hop_leaders.toDF("neighbour", "leader"), "neighbour"
        )
    )


def _contract_edges(edges: DataFrame, leader_mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(leader_mapping.toDF("a", "new_a"), "a").join(
        leader_mapping.toDF("b", "new_b"), "b"
    )
    return _normalize_edges(relabelled.select("new_a", "new_b").toDF("a", "b"))
