"""Market basket analysis. A basket is the set of products in one active order, with no size limit."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from orderloom import facts
from orderloom.operators.baskets import (
    count_baskets,
    frequent_pairs,
    frequent_itemsets,
    item_support,
    pack_baskets,
)
from orderloom.operators.centrality import basket_centrality
from orderloom.operators.components import connected_components
from orderloom.operators.twins import spanning_edges
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import materialize


def product_pairs(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Return product pairs in at least ``min_orders`` baskets. ``lift`` is observed over expected co-occurrence."""
    baskets = pack_baskets(*_load_basket_items_and_active_orders(spark, source))
    basket_count = count_baskets(baskets).scalar()
    pairs = _join_support_counts(
        frequent_pairs(baskets, min_orders), materialize(item_support(baskets))
    )
    lift = (
        col("support").cast("double")
        * basket_count
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return pairs.select("a", "b", "support", "orders_a", "orders_b", lift).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )


def product_families(
    spark: SparkSession,
    source: Source,
    min_orders: int = 3,
    min_jaccard: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_orders`` baskets and the Jaccard similarity of their
    basket sets is at least ``min_jaccard``.
    """
    baskets = pack_baskets(*_load_basket_items_and_active_orders(spark, source))
    supports = materialize(item_support(baskets))
    families = connected_components(
        supports.select("item"),
        spanning_edges(baskets, supports, min_orders, min_jaccard),
    )
    return families.toDF("product_id", "family_id", "family_size")


def product_centrality(
    spark: SparkSession, source: Source, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank, weighting each edge by the number of baskets that contain both products."""
    scores = basket_centrality(
        pack_baskets(*_load_basket_items_and_active_orders(spark, source)),
        iterations,
        damping,
    )
    return scores.toDF("product_id", "neighbour_count", "score")


def frequent_product_bundles(
    spark: SparkSession,
    source: Source,
    min_orders: int = 10,
    min_support: Fraction = Fraction(2, 10_000),
) -> DataFrame:
    """Return itemsets of two or more products in at least ``min_orders`` baskets and ``min_support`` of all baskets."""
    basket_items, active_orders = _load_basket_items_and_active_orders(spark, source)
    basket_count = active_orders.join(
        basket_items.select("order_id").distinct(), "order_id"
    ).count()
    bundles = frequent_itemsets(
        basket_items,
        max(min_orders, math.ceil(min_support * basket_count)),
        only=active_orders,
    )
    return bundles.select(
        array_join(col("items").cast("array<string>"), ",").alias("bundle"),
        size("items").alias("bundle_size"),
        col("support").alias("order_count"),
    )


def _load_basket_items_and_active_orders(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, source)
    return tables["orderitems"].select(
        "order_id", "product_id"
    ), facts.get_active_orders(tables).select("order_id")


def _join_support_counts(pairs: DataFrame, supports: DataFrame) -> DataFrame:
    return pairs.join(supports.toDF("a", "orders_a"), "a").join(
        supports.toDF("b", "orders_b"), "b"
    )
