"""Item co-occurrence graphs that avoid enumerating the item pairs shared by very large baskets.

Items that appear in exactly the same large baskets form an equivalence class, which can be replaced by a single
representative (the ``twin`` column). Three orders that share 50,000 products thus reduce to a few items. Pairs are
enumerated only for small baskets, where there are few, and between representatives.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from orderloom.functions.money import coalesce_zero
from orderloom.operators import baskets as packed
from orderloom.operators.combine import join_summary
from orderloom.sources.scratch import materialize


class EquivalentItems(NamedTuple):
    """``members`` has ``(item, twin, large)``: each large-basket item, its representative, and its large-basket
    count. ``baskets`` contains the large baskets, repacked with representatives only.
    """

    members: DataFrame
    baskets: DataFrame


def find_equivalent_items(
    baskets: DataFrame,
    supports: DataFrame | None = None,
    chunk_size: int = packed.CHUNK_SIZE,
) -> EquivalentItems:
    """Group equivalent items, choosing representatives by lowest support (if given), then lowest item id."""
    basket_items = packed.large_basket_items(baskets).select("basket", "item")
    digests = [
        bit_xor(xxhash64(lit(seed), "basket")).alias(f"digest_{seed}")
        for seed in (1, 2)
    ]
    items = basket_items.groupBy("item").agg(count("*").alias("large"), *digests)
    signature_columns = items.columns[1:]
    items = materialize(
        items.withColumn("support", lit(0))
        if supports is None
        else items.join(supports, "item")
    )
    representatives = items.groupBy(signature_columns).agg(
        F.min(struct("support", "item"))["item"].alias("twin")
    )
    members = materialize(
        join_summary(items, representatives, signature_columns).select(
            "item", "twin", "large"
        )
    )
    representative_items = basket_items.join(
        members.filter(col("item") == col("twin")), "item", "left_semi"
    )
    return EquivalentItems(
        members,
        packed.pack_baskets(
            representative_items.select("basket", "item"), chunk_size=chunk_size
        ),
    )


def neighbour_counts(
    baskets: DataFrame,
    small_pairs: DataFrame,
    degrees: DataFrame,
    chunk_size: int = packed.CHUNK_SIZE,
) -> DataFrame:
    """Return ``(item, neighbours)``: the number of other items that share a basket with each item.

    ``small_pairs`` holds the small-basket pairs, and the ``(item, count)`` rows of ``degrees`` sum to each item's
    number of such pairs. All items in a representative's largest basket are neighbours, so they are counted
    without enumerating pairs.
    """
    equivalents = find_equivalent_items(baskets, chunk_size=chunk_size)
    class_sizes = materialize(
        equivalents.members.groupBy(col("twin").alias("other")).agg(
            count("*").alias("size")
        )
    )
    largest_baskets = packed.select_skipped_baskets(equivalents.baskets, per_item=1)
    enumerated_pairs = materialize(
        _symmetrize_pairs(
            packed.count_enumerated_pairs(equivalents.baskets, largest_baskets)
        ).union(class_sizes.select("other", "other"))
    )
    basket_items = packed.large_basket_items(equivalents.baskets).select(
        "basket", col("item").alias("other")
    )

    def exclude_largest_basket_pairs(pairs: DataFrame) -> DataFrame:
        with_largest_basket = pairs.join(
            largest_baskets.toDF("twin", "basket"), "twin", "left"
        )
        return with_largest_basket.join(basket_items, ["basket", "other"], "left_anti")

    basket_sizes = materialize(
        basket_items.join(class_sizes, "other")
        .groupBy("basket")
        .agg(F.sum("size").alias("size"))
    )
    partial_counts = (
        exclude_largest_basket_pairs(enumerated_pairs.toDF("twin", "other"))
        .join(class_sizes, "other")
        .select("twin", "size")
    )
    partial_counts = partial_counts.union(
        largest_baskets.join(basket_sizes, "basket").select("item", "size")
    )
    large_basket_degrees = join_summary(
        equivalents.members,
        partial_counts.groupBy("twin").agg((F.sum("size") - 1).alias("others")),
        "twin",
    )

    # To avoid double counting, subtract pairs that may also share a large basket, then add back the false positives.
    candidate_pairs = materialize(
        _large_basket_candidate_pairs(small_pairs, baskets, equivalents)
    )
    false_positives = exclude_largest_basket_pairs(
        candidate_pairs.join(
            enumerated_pairs.toDF("twin", "other"), ["twin", "other"], "left_anti"
        )
    )
    counts = large_basket_degrees.select("item", "others").union(degrees)
    for pairs, delta in ((candidate_pairs, -1), (false_positives, 1)):
        counts = counts.union(pairs.select(explode(array("a", "b")), lit(delta)))
    return counts.groupBy("item").agg(F.sum("others").alias("neighbours"))


def spanning_edges(
    baskets: DataFrame,
    supports: DataFrame,
    min_support: int,
    min_overlap: Fraction,
    chunk_size: int = packed.CHUNK_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full item similarity graph.

    Two items are similar if they share at least ``min_support`` baskets and their Jaccard similarity is at least
    ``min_overlap``. Substituting an equivalent item with lower support only increases similarity through large baskets.
    An item with such an edge is therefore also similar to its neighbour's representative, as is its own representative,
    so a single edge from the item to its own representative preserves connectivity.
    """

    def meets_thresholds(pair_support: Column) -> Column:
        union_support = col("support_a") + col("support_b") - pair_support
        return (pair_support >= min_support) & (
            pair_support * min_overlap.denominator
            >= union_support * min_overlap.numerator
        )

    def with_supports(pairs: DataFrame) -> DataFrame:
        return pairs.join(supports.toDF("a", "support_a"), "a").join(
            supports.toDF("b", "support_b"), "b"
        )

    equivalents = find_equivalent_items(baskets, supports, chunk_size)
    small_pairs = with_supports(
        _with_representatives(packed.count_small_basket_pairs(baskets), equivalents)
    )
    small_pairs = small_pairs.filter(
        meets_thresholds(col("listed") + least("large_a", "large_b"))
    )
    ordered_representatives = {
        "twin_a": least("twin_a", "twin_b"),
        "twin_b": greatest("twin_a", "twin_b"),
    }
    small_pairs = materialize(small_pairs.withColumns(ordered_representatives))

    requested_pairs = small_pairs.filter(col("twin_a") != col("twin_b")).select(
        "twin_a", "twin_b"
    )
    inter_class_pairs = packed.pair_supports(
        equivalents.baskets, min_support, requested_pairs
    )
    intra_class_pairs = equivalents.members.filter(col("item") == col("twin"))
    large_pairs = materialize(inter_class_pairs.union(intra_class_pairs))

    small_pairs = small_pairs.join(
        large_pairs.toDF("twin_a", "twin_b", "in_large"), ["twin_a", "twin_b"], "left"
    )
    representative_edges = materialize(
        with_supports(large_pairs).filter(meets_thresholds(col("support")))
    )
    # An item shares its representative's edge if its support times the overlap numerator is at most this bound.
    support_bound = (
        col("support") * sum(min_overlap.as_integer_ratio())
        - col("partner") * min_overlap.numerator
    )
    endpoints = representative_edges.select("a", "support", "support_b").union(
        representative_edges.select("b", "support", "support_a")
    )
    max_bounds = (
        endpoints.toDF("twin", "support", "partner")
        .groupBy("twin")
        .agg(F.max(support_bound).alias("room"))
    )
    candidate_members = join_summary(
        equivalents.members.join(supports, "item"), max_bounds, "twin"
    )
    return (
        small_pairs.filter(meets_thresholds(col("listed") + coalesce_zero("in_large")))
        .select("a", "b")
        .union(representative_edges.select("a", "b"))
        .union(
            candidate_members.filter(
                col("support") * min_overlap.numerator <= col("room")
            ).select("item", "twin")
        )
    )


def _large_basket_candidate_pairs(
    pairs: DataFrame, baskets: DataFrame, equivalents: EquivalentItems
) -> DataFrame:
    """Return ``(a, b, twin, other)``: the ``pairs`` that may share a large basket, with both representatives.

    Each large basket sets one bit in its items' 64-bit signatures. Items with disjoint signatures share no large
    basket, so the result may contain false positives but has no false negatives.
    """
    bit_mask = bit_or(expr("shiftleft(1L, hash(basket) & 63)")).alias("bits")
    signatures = (
        packed.large_basket_items(baskets)
        .groupBy("item")
        .agg(bit_mask)
        .join(equivalents.members, "item")
    )
    signatures = materialize(signatures.select("item", "twin", "bits"))
    pairs = pairs.join(signatures.toDF("b", "other", "bits_b"), "b").join(
        signatures.toDF("a", "twin", "bits_a"), "a"
    )
    return pairs.filter(col("bits_a").bitwiseAND(col("bits_b")) != 0).select(
        "a", "b", "twin", "other"
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        inline(
            array(struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b")))
        )
    )


def _with_representatives(pairs: DataFrame, equivalents: EquivalentItems) -> DataFrame:
    for endpoint in "ab":
        representative_column = f"twin_{endpoint}"
        large_count_column = f"large_{endpoint}"
        pairs = pairs.join(
            equivalents.members.toDF(
                endpoint, representative_column, large_count_column
            ),
            endpoint,
            "left",
        )
        pairs = pairs.withColumns(
            {
                representative_column: coalesce(representative_column, endpoint),
                large_count_column: coalesce_zero(large_count_column),
            }
        )
    return pairs
