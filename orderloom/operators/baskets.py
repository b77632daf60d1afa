"""Exact co-occurrence of items in baskets of any size.

Enumerating a basket's pairs is quadratic in its size. That cost is bounded for small baskets but prohibitive
for very large ones. Each item therefore *skips* its few largest baskets, and a pair is never enumerated in a
basket that both of its items skip. The skipped baskets are added back afterwards by intersecting the short
per-item lists of them (the ``spared_*`` columns), so counts stay exact. A basket containing the whole catalogue
is skipped by all of its items and has only linear cost. This is based on prefix filtering; see Chaudhuri, Ganti
and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_remove,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderloom.functions.money import coalesce_zero
from orderloom.operators.combine import union_all
from orderloom.operators.id_sets import IdSet
from orderloom.operators.sizing import (
    exceeds_broadcast_threshold,
    rows_per_task,
    spread,
    task_count,
)
from orderloom.sources.scratch import materialize, release

# Baskets with more entries than this count as large and are split into chunks of about this many items.
CHUNK_SIZE = 64

# Maximum number of baskets skipped per item. Any value below the minimum support gives the same exact result.
_MAX_SKIPPED_BASKETS = 16

# Approximate size of one enumerated pair in a task.
PAIR_BYTES = 32


def pack_baskets(
    entries: DataFrame, only: DataFrame | None = None, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Group ``(basket, item)`` entries into materialized ``(basket, chunk, chunks, items)`` rows.

    ``items`` is sorted and deduplicated, and the chunks of a basket are disjoint. ``entries`` is read twice.
    ``only`` lists the baskets to keep; it is applied after packing, when there are far fewer rows to join.
    """
    entries = entries.toDF("basket", "item")
    chunk_counts = entries.groupBy("basket").agg(
        ceil(count("*") / chunk_size).alias("chunks")
    )
    with_counts = entries.join(
        materialize(chunk_counts.filter(col("chunks") > 1)), "basket", "left"
    ).fillna({"chunks": 1})
    # Grouping by one struct makes Spark shuffle by chunk, instead of keeping the join's partitioning by basket.
    chunk_key = struct(
        "basket", pmod(xxhash64("item"), col("chunks")).alias("chunk"), "chunks"
    )
    packed = with_counts.groupBy(chunk_key.alias("place")).agg(
        sort_array(collect_set("item")).alias("items")
    )
    packed = packed.select("place.*", "items")
    return materialize(packed if only is None else IdSet(only).within(packed, "basket"))


def count_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row with the basket count. Only large baskets span multiple rows and need a distinct count."""
    is_small = col("chunks") == 1
    return baskets.agg(
        count_if(is_small) + count_distinct(when(~is_small, col("basket")))
    )


def item_support(baskets: DataFrame) -> DataFrame:
    """Return ``(item, support)``, where support is the number of baskets containing the item."""
    return (
        baskets.select(explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("support"))
    )


def frequent_pairs(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return ``(a, b, support)`` with ``a < b`` for all item pairs that co-occur in at least ``min_support`` baskets."""
    return pair_supports(baskets, min_support).filter(col("support") >= min_support)


def pair_supports(
    baskets: DataFrame, min_support: int, requested_pairs: DataFrame | None = None
) -> DataFrame:
    """Return the exact support of all frequent pairs and any ``requested_pairs``. Other pairs may also be included."""
    # Skipping fewer than min_support baskets guarantees that every frequent pair is enumerated at least once.
    skipped = select_skipped_baskets(
        baskets, min(min_support - 1, _MAX_SKIPPED_BASKETS)
    )
    skipped_by_item = materialize(skipped.groupBy("item").agg(collect_list("basket")))
    pairs = count_enumerated_pairs(baskets, skipped)
    if requested_pairs is not None:
        pairs = pairs.join(
            requested_pairs.toDF("a", "b").distinct(), ["a", "b"], "full"
        )
    elif exceeds_broadcast_threshold(skipped_by_item) and (
        items_with_skips := IdSet(skipped_by_item.select("item"))
    ).can_mark(pairs, "a"):
        # Prune before the shuffle joins: a pair below min_support can only reach it if both items skip a basket.
        flagged = items_with_skips.mark(
            items_with_skips.mark(pairs, "a", "a_spares"), "b", "b_spares"
        )
        pairs = flagged.filter(
            (col("listed") >= min_support) | (col("a_spares") & col("b_spares"))
        )
    pairs = pairs.join(skipped_by_item.toDF("a", "spared_a"), "a", "left").join(
        skipped_by_item.toDF("b", "spared_b"), "b", "left"
    )
    support = coalesce_zero("listed") + coalesce_zero(
        array_size(array_intersect("spared_a", "spared_b"))
    )
    return pairs.select("a", "b", support.alias("support"))


def count_small_basket_pairs(baskets: DataFrame) -> DataFrame:
    """Count the small baskets containing each pair. Returns ``(a, b, listed)`` with ``a < b``."""
    small_baskets = baskets.filter(col("chunks") == 1)
    num_tasks = _task_count_for_pairs(_pairs_per_small_basket(small_baskets))
    return _aggregate_pairs(
        _explode_small_basket_pairs(spread(small_baskets, num_tasks, "basket")),
        count("*"),
        small_baskets,
        num_tasks,
    )


def large_basket_items(baskets: DataFrame) -> DataFrame:
    """Explode the large baskets into ``(basket, chunks, item)`` rows."""
    return baskets.filter(col("chunks") > 1).select(
        "basket", "chunks", explode("items").alias("item")
    )


def select_skipped_baskets(baskets: DataFrame, per_item: int) -> DataFrame:
    """Return ``(item, basket)`` for each item's top ``per_item`` large baskets, ranked by chunk count."""
    largest_first = Window.partitionBy("item").orderBy(desc("chunks"), "basket")
    ranked = large_basket_items(baskets).withColumn(
        "place", row_number().over(largest_first)
    )
    return materialize(ranked.filter(col("place") <= per_item).select("item", "basket"))


def count_enumerated_pairs(baskets: DataFrame, skipped: DataFrame) -> DataFrame:
    """Count the baskets containing each pair, except those both items skip. Returns ``(a, b, listed)`` with ``a < b``."""
    large_baskets = baskets.filter(col("chunks") > 1)
    probes = large_basket_items(baskets).join(skipped, ["item", "basket"], "left_anti")
    sizes = large_baskets.groupBy("basket").agg(F.sum(F.size("items")).alias("size"))
    large_pair_counts = (
        probes.groupBy("basket")
        .count()
        .join(sizes, "basket")
        .select(col("count") * col("size"))
    )
    num_tasks = _task_count_for_pairs(
        _pairs_per_small_basket(baskets).union(large_pair_counts)
    )

    small_basket_pairs = _explode_small_basket_pairs(
        spread(baskets, num_tasks, "basket")
    )
    small_basket_pairs = small_basket_pairs.select(
        "a", "b", lit(1).alias("by_a"), lit(1).alias("by_b")
    )
    # Join each item to every chunk of the large baskets it doesn't skip; chunking distributes the work across tasks.
    probes = probes.select(
        "basket", "item", explode(sequence(lit(0), col("chunks") - 1)).alias("chunk")
    )
    item, other = col("item"), col("other")
    large_basket_pairs = (
        spread(probes, num_tasks, "basket", "chunk")
        .join(large_baskets, ["basket", "chunk"])
        .select("item", explode("items").alias("other"))
        .filter(item != other)
        .select(
            least(item, other),
            greatest(item, other),
            (item < other).cast("int"),
            (item > other).cast("int"),
        )
    )
    # All items rank baskets in the same order, so the shared baskets one item probes are a superset of the other's.
    return _aggregate_pairs(
        small_basket_pairs.union(large_basket_pairs),
        greatest(F.sum("by_a"), F.sum("by_b")),
        baskets,
        num_tasks,
    )


def frequent_itemsets(
    entries: DataFrame,
    min_support: int,
    only: DataFrame | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return ``(items, support)`` for every itemset of size two or more found in at least ``min_support`` baskets.

    Uses Apriori: itemsets grow by one item per pass, and only candidates with frequent subsets are counted (Agrawal
    and Srikant, "Fast Algorithms for Mining Association Rules", 1994). Only ids are shuffled to count them.
    """
    entries = entries.toDF("basket", "item")
    frequent_items = materialize(
        entries.groupBy("item")
        .count()
        .filter(col("count") >= min_support)
        .select("item")
    )
    baskets = pack_baskets(
        entries.join(frequent_items, "item", "left_semi").select("basket", "item"),
        only,
        chunk_size,
    )
    pairs = materialize(frequent_pairs(baskets, min_support))
    basket_items = baskets.select("basket", explode("items").alias("item"))

    levels = [pairs.select(array("a", "b").alias("items"), "support")]
    matches = None
    while not (
        candidates := materialize(_generate_candidates(levels[-1], pairs))
    ).isEmpty():
        if matches is None:
            matches = _baskets_with_prefix_pairs(baskets, candidates)
        previous_matches = matches
        matches = materialize(extend_itemset_matches(matches, candidates, basket_items))
        release(previous_matches, candidates)
        support_counts = matches.groupBy("items").agg(count("*").alias("support"))
        levels.append(materialize(support_counts.filter(col("support") >= min_support)))
    return union_all(levels)


def _explode_small_basket_pairs(baskets: DataFrame) -> DataFrame:
    exploded = baskets.filter(col("chunks") == 1).select(
        "basket", explode("items").alias("a"), "items"
    )
    return exploded.select("basket", "a", explode("items").alias("b")).filter(
        col("a") < col("b")
    )


def _pairs_per_small_basket(baskets: DataFrame) -> DataFrame:
    size = F.size("items").cast("bigint")
    return baskets.filter(col("chunks") == 1).select(
        (size * (size - 1) / 2).cast("bigint").alias("pairs")
    )


def _task_count_for_pairs(pair_counts: DataFrame) -> int:
    (total_pairs,) = pair_counts.agg(F.sum("pairs")).first()
    return task_count(pair_counts.sparkSession, total_pairs or 0, PAIR_BYTES)


def _aggregate_pairs(
    pairs: DataFrame, count_expr: Column, baskets: DataFrame, num_tasks: int
) -> DataFrame:
    """Aggregate the ``pairs`` from ``baskets`` into ``(a, b, listed)``, with a bounded number of pairs per task.

    Most pairs occur once, so map-side aggregation would fill memory for little benefit. It is used only for hot pairs
    that could skew a task: those where both items appear in more baskets than the per-task row limit.
    """
    splits = [pairs]
    if num_tasks > 1:
        is_hot_item = col("support") > rows_per_task(pairs.sparkSession, PAIR_BYTES)
        hot_items = [
            row.item for row in item_support(baskets).filter(is_hot_item).collect()
        ]
        is_hot_pair = (
            col("a").isin(hot_items) & col("b").isin(hot_items)
            if len(hot_items) > 1
            else lit(False)
        )
        splits = [
            spread(pairs.filter(~is_hot_pair), num_tasks, "a", "b"),
            pairs.filter(is_hot_pair),
        ]
    return union_all(
        df.groupBy("a", "b").agg(count_expr.alias("listed")) for df in splits
    )


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each itemset with an item paired with its last item, then prune candidates by infrequent subsets."""
    frequent_subsets = itemsets.select(col("items").alias("subset"))
    candidates = itemsets.select("items", element_at("items", -1).alias("a")).join(
        pairs.select("a", "b"), "a"
    )
    candidates = candidates.select(array_append("items", col("b")).alias("items"))
    for position in (1, -2):
        candidates = candidates.join(
            frequent_subsets, _without(position) == col("subset"), "left_semi"
        )
    return candidates


def _without(position: int) -> Column:
    return array_remove("items", element_at("items", position))


def _baskets_with_prefix_pairs(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(basket, items)`` for each two-item candidate prefix and each basket that contains it."""
    prefixes = materialize(
        candidates.select(
            col("items")[0].alias("a"), col("items")[1].alias("b")
        ).distinct()
    )
    basket_items = large_basket_items(baskets).drop("chunks")
    large_basket_matches = (
        basket_items.toDF("basket", "a")
        .join(prefixes, "a")
        .join(basket_items.toDF("basket", "b"), ["basket", "b"])
    )
    matches = (
        _explode_small_basket_pairs(baskets)
        .join(prefixes, ["a", "b"])
        .unionByName(large_basket_matches)
    )
    return matches.select("basket", array("a", "b").alias("items"))


def extend_itemset_matches(
    matches: DataFrame, candidates: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return ``(basket, items)`` for each candidate and each basket that contains both its prefix and its last item."""
    extensions = candidates.select(
        F.slice("items", 1, F.size("items") - 1).alias("start"),
        element_at("items", -1).alias("item"),
        "items",
    )
    prefix_matches = matches.toDF("basket", "start").join(extensions, "start")
    return prefix_matches.join(basket_items, ["basket", "item"]).select(
        "basket", "items"
    )
