"""Weighted PageRank over the item co-occurrence graph, with cost proportional to basket size.

Only small baskets are expanded into edges. For a large basket, each item receives the sum of the basket's
contributions minus its own, which gives the same result without enumerating the edges.

Edges are grouped once into adjacency lists by source item, so each iteration joins lists rather than individual edges.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod, size

from orderloom.operators.baskets import (
    CHUNK_SIZE,
    PAIR_BYTES,
    large_basket_items,
    count_small_basket_pairs,
)
from orderloom.operators.combine import join_summary
from orderloom.operators.sizing import task_count
from orderloom.operators.twins import neighbour_counts
from orderloom.session import Step, run_concurrently
from orderloom.sources.scratch import materialize, release


def basket_centrality(
    baskets: DataFrame, iterations: int, damping: float, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return ``(item, neighbours, score)`` for items that co-occur in a packed basket. The scores sum to 1."""
    pairs = materialize(count_small_basket_pairs(baskets))
    adjacency = materialize(build_adjacency_lists(pairs))
    degrees = adjacency.select("item", size("links"))
    steps = {
        "neighbours": Step(
            lambda: materialize(neighbour_counts(baskets, pairs, degrees, chunk_size))
        ),
        "scores": Step(
            lambda: _compute_pagerank(
                adjacency,
                materialize(large_basket_items(baskets).drop("chunks")),
                iterations,
                damping,
            )
        ),
    }
    results = run_concurrently(baskets.sparkSession, steps)
    return (
        results["scores"]
        .join(results["neighbours"], "item")
        .select("item", "neighbours", "score")
    )


def build_adjacency_lists(pairs: DataFrame) -> DataFrame:
    """Convert ``(a, b, listed)`` pairs to ``(item, links)``, listing ``(other, weight)`` edges in both directions.

    Edges are partitioned on a 2D grid of source by destination. This splits a high-degree item's list across
    partitions and limits the number of destination items each task has to aggregate.
    """

    def group_edges_by_source(batches):
        import numpy as np
        import pyarrow as pa

        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            src, dst, weight = (column.to_numpy() for column in table.columns)
            sort_indices = np.argsort(src)
            items, offsets = np.unique(src[sort_indices], return_index=True)
            links = pa.StructArray.from_arrays(
                [dst[sort_indices], weight[sort_indices]], ["other", "weight"]
            )
            adjacency_lists = pa.ListArray.from_arrays(
                np.append(offsets, len(sort_indices)), links
            )
            yield pa.record_batch(
                [pa.array(items), adjacency_lists], names=["item", "links"]
            )

    num_tasks = task_count(pairs.sparkSession, 2 * pairs.count(), PAIR_BYTES)
    src_buckets = math.isqrt(num_tasks)
    dst_buckets = math.ceil(num_tasks / src_buckets)
    partition_id = pmod(F.hash("other"), lit(dst_buckets)) * src_buckets + pmod(
        F.hash("item"), lit(src_buckets)
    )
    edges = pairs.union(pairs.select("b", "a", "listed")).toDF(
        "item", "other", "weight"
    )
    partitioned_edges = (
        edges.repartitionById(src_buckets * dst_buckets, partition_id)
        if num_tasks > 1
        else edges
    )
    item_type = pairs.schema["a"].dataType.simpleString()
    return partitioned_edges.mapInArrow(
        group_edges_by_source,
        f"item {item_type}, links array<struct<other: {item_type}, weight: bigint>>",
    )


def _compute_pagerank(
    adjacency: DataFrame, basket_items: DataFrame, iterations: int, damping: float
) -> DataFrame:
    # Propagating a share of 1 from every item yields each item's weighted degree.
    unit_share = {"share": lit(1)}
    items = _received(
        adjacency.withColumns(unit_share), basket_items.withColumns(unit_share)
    ).toDF("item", "strength")
    items = materialize(items.filter(col("strength") > 0))
    uniform_score = 1 / max(items.count(), 1)

    scores = items.withColumn("score", lit(uniform_score))
    for _ in range(iterations):
        shares = scores.select("item", (col("score") / col("strength")).alias("share"))
        contributions = items.join(
            _received(
                adjacency.join(shares, "item"), basket_items.join(shares, "item")
            ),
            "item",
        )
        score = (1 - damping) * uniform_score + damping * col("received")
        previous_scores = scores
        scores = materialize(contributions.select(*items.columns, score.alias("score")))
        release(previous_scores)
    return scores


def _received(adjacency: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Sum each item's incoming contributions, where a neighbour contributes its ``share`` times the edge weight."""
    with_basket_totals = join_summary(
        basket_items,
        basket_items.groupBy("basket").agg(F.sum("share").alias("pool")),
        "basket",
    )
    edge_contributions = adjacency.select("share", inline("links")).select(
        "other", col("weight") * col("share")
    )
    contributions = edge_contributions.union(
        with_basket_totals.select("item", col("pool") - col("share"))
    ).toDF("item", "amount")
    return contributions.groupBy("item").agg(F.sum("amount").alias("received"))
