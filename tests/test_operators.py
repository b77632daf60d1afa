"""Tests that compare the generic operators with brute-force results on hot keys, ties, chains and very large groups."""

import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from orderloom.operators import baskets
from orderloom.operators.centrality import basket_centrality
from orderloom.operators.claims import blocked_claimants
from orderloom.operators.combine import join_children
from orderloom.operators.components import connected_components
from orderloom.operators.keyed import apply_changes, prune_by_ids
from orderloom.operators.ordered import (
    Ranking,
    RunningAggregate,
    rank,
    with_preceding_aggregates,
    with_preceding_sum,
)
from orderloom.operators.sessions import merge_spans, aggregate_slot_spans
from orderloom.operators.twins import spanning_edges
from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted


@pytest.fixture
def many_slices(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )


@pytest.fixture
def skewed_rows():
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None, None, "a", "b"]
    values = [3] * 9 + list(range(-9, 30))
    return [(n, rng.choice(keys), rng.choice(values)) for n in range(400)]


@pytest.fixture
def entries():
    """Return (basket, item) rows for many small baskets, overlapping large ones, and one with a single repeated item."""
    rng = random.Random(2)
    sizes = [rng.randint(1, 4) for _ in range(90)] + [7, 9, 9, 12, 20, 20, 45]
    rows = [
        (basket, int(40 * rng.random() ** 1.5) - 5)
        for basket, size in enumerate(sizes)
        for _ in range(size)
    ]
    return rows + [(-1, 99)] * 10


def test_running_sum_across_partitions(spark, many_slices, skewed_rows):
    df = spark.createDataFrame(skewed_rows, "id bigint, key string, value int")
    expected = [
        (*row, sum(v for n, key, v in skewed_rows if key == row[1] and n > row[0]))
        for row in skewed_rows
    ]
    assert (
        collect_sorted(
            with_preceding_sum(df, "before", col("value"), [desc("id")], ["key"])
        )
        == expected
    )


def test_running_max_across_partitions(spark, many_slices, skewed_rows):
    df = spark.createDataFrame(skewed_rows, "id bigint, key string, value int")
    result_df = with_preceding_aggregates(
        df, {"most": RunningAggregate(F.max, col("value"))}, ["id"], ["key"]
    )
    preceding_values = (
        [v for n, key, v in skewed_rows if key == row[1] and n < row[0]]
        for row in skewed_rows
    )
    assert collect_sorted(result_df) == [
        (*row, max(values, default=None))
        for row, values in zip(skewed_rows, preceding_values)
    ]


def test_ranks_with_ties_and_a_null_group(spark, many_slices, skewed_rows):
    df = spark.createDataFrame(skewed_rows, "id bigint, key string, value int")
    ranked_df = rank(
        df, overall=Ranking("value"), within=Ranking("value", ["key"], ascending=True)
    )
    assert collect_sorted(ranked_df) == [
        (
            n,
            key,
            value,
            1 + sum(v > value for _, _, v in skewed_rows),
            1 + sum(k == key and v < value for _, k, v in skewed_rows),
        )
        for n, key, value in skewed_rows
    ]


def test_older_change_does_not_overwrite_newer_change(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c")], "id int, value string"
    )
    newer_df = spark.createDataFrame(
        [(1, "x", 4), (1, None, 5), (9, "z", 6)], "id int, value string, n int"
    )
    older_df = spark.createDataFrame([(1, "y", 1), (2, "y", 2)], newer_df.schema)
    for changes_df in (newer_df, older_df, newer_df):
        target_df = apply_changes(target_df, changes_df, ["id"], "n")
    assert collect_sorted(target_df) == [(1, None, 5), (2, "y", 2), (3, "c", None)]


@pytest.mark.parametrize(("few_rows", "kept"), [(3, [3, 6]), (2, [3, 4, 5, 6])])
def test_prune_by_ids_retains_all_matching_rows(spark, few_rows, kept):
    ids_df = spark.createDataFrame([(3,), (6,), (6,), (None,)], "id bigint")
    assert collect_sorted(prune_by_ids(spark.range(10), ids_df, "id", few_rows)) == [
        (n,) for n in kept
    ]
    assert prune_by_ids(
        spark.range(10), ids_df.filter("id IS NULL"), "id", few_rows
    ).isEmpty()


def test_join_children_matches_left_join(spark):
    parents_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "id int, name string"
    )
    children_df = spark.createDataFrame(
        [(1, 10), (1, 10), (3, 30), (None, 40)], "id int, value int"
    )
    assert collect_sorted(
        join_children(parents_df, children_df, "id")
    ) == collect_sorted(parents_df.join(children_df, "id", "left"))


def test_connected_components_of_chain_star_and_sparse_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-100, 200), 300)
    edges = list(zip(chain, chain[1:])) + [(300, n) for n in range(200, 400)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    components_df = connected_components(
        spark.range(-100, 600), spark.createDataFrame(edges)
    )
    assert collect_sorted(components_df) == brute_force.components(
        range(-100, 600), edges
    )


@pytest.mark.parametrize(("chains", "length"), [(1, 9), (20, 1_000)])
def test_blocked_claimants_match_sequential_resolution_with_bounded_job_count(
    spark, chains, length
):
    rng = random.Random(4)
    tracker = spark.sparkContext.statusTracker()
    claims = [
        (n, f"link {n + step}") for n in range(chains * length) for step in (0, chains)
    ]
    for n in list(range(1, 120)) * 2:
        claims.append(
            (-n, rng.choice(["hot", str(rng.randrange(150)), str(rng.randrange(150))]))
        )
    last_job_id = max(tracker.getJobIdsForGroup(), default=0)
    blocked_df = blocked_claimants(spark.createDataFrame(claims))
    assert [
        claimant for (claimant,) in collect_sorted(blocked_df)
    ] == brute_force.blocked(claims)
    assert max(tracker.getJobIdsForGroup()) - last_job_id < 250


@pytest.mark.parametrize("min_support", [1, 3, 5])
def test_frequent_pairs_are_exact_with_large_baskets(spark, entries, min_support):
    packed = baskets.pack_baskets(spark.createDataFrame(entries), chunk_size=4)
    expected = brute_force.pairs(brute_force.baskets_of(entries), min_support)
    assert_same_rows(baskets.frequent_pairs(packed, min_support).collect(), expected)


def test_frequent_itemsets_are_exact_with_large_baskets(spark, entries):
    entries += [
        (200 + offset, item) for offset in range(4) for item in (0, 1, 2, 50, 51, 52)
    ]
    actual = baskets.frequent_itemsets(
        spark.createDataFrame(entries), min_support=4, chunk_size=4
    ).collect()
    expected = brute_force.item_sets(brute_force.baskets_of(entries), 4)
    assert sorted((tuple(items), support) for items, support in actual) == sorted(
        expected.items()
    )
    assert max(map(len, expected)) == 6


def test_centrality_is_exact_with_large_baskets(spark, entries):
    packed = baskets.pack_baskets(spark.createDataFrame(entries), chunk_size=4)
    expected = brute_force.page_rank(brute_force.baskets_of(entries), iterations=3)
    assert_same_rows(
        basket_centrality(packed, iterations=3, damping=0.85, chunk_size=4).collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("min_support", "overlap"),
    [(2, Fraction(1, 3)), (3, Fraction(1, 4)), (1, Fraction(2, 5))],
)
def test_spanning_edges_and_centrality_are_exact_for_items_sharing_large_baskets(
    spark, min_support, overlap
):
    rng = random.Random(min_support)
    item_groups = [range(start, start + 5) for start in range(0, 70, 5)]
    basket_items = [
        {item for group in rng.sample(item_groups, rng.randint(1, 7)) for item in group}
        for _ in range(7)
    ]
    basket_items += [
        {start, start + rng.randint(0, 6)}
        for start in rng.choices(range(0, 80, 2), k=130)
    ]
    entries = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    packed = baskets.pack_baskets(spark.createDataFrame(entries), chunk_size=4)

    supports = Counter(item for _, item in entries)
    pairs = brute_force.pairs(basket_items, min_support)
    similar_pairs = [
        (a, b)
        for a, b, pair_support in pairs
        if pair_support >= overlap * (supports[a] + supports[b] - pair_support)
    ]
    edges = spanning_edges(
        packed, baskets.item_support(packed), min_support, overlap, chunk_size=4
    ).collect()
    assert brute_force.components(supports, edges) == brute_force.components(
        supports, similar_pairs
    )
    assert_same_rows(
        basket_centrality(packed, 1, 0.85, chunk_size=4).collect(),
        brute_force.page_rank(basket_items, 1),
    )


def test_huge_basket_pairs_are_not_materialized(spark):
    size = 200_000
    huge_basket_df = spark.range(size).select(lit(0).cast("bigint"), "id")
    packed = baskets.pack_baskets(
        huge_basket_df.union(
            spark.createDataFrame([(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)])
        )
    )
    assert collect_sorted(baskets.frequent_pairs(packed, 3)) == [(5, 6, 3)]
    scores_df = basket_centrality(packed, iterations=1, damping=0.85)
    assert collect_sorted(
        scores_df.groupBy("neighbours").agg(count("*"), F.round(F.sum("score"), 9))
    ) == [(size - 1, size, 1)]


def test_late_event_merges_two_sessions(spark):
    gap = timedelta(minutes=30)
    start = datetime(2024, 3, 31, 1, 50)

    def build_spans(*minute_offsets):
        rows = [(1, start + timedelta(minutes=offset)) for offset in minute_offsets]
        events_df = spark.createDataFrame(rows, "key int, time timestamp_ntz")
        return aggregate_slot_spans(events_df, ["key"], "time", gap)

    initial_df = merge_spans(build_spans(0, 0, 60, 90.01), ["key"], gap)
    assert collect_sorted(initial_df, "events") == [(1,), (1,), (2,)]
    merged_df = merge_spans(initial_df.unionByName(build_spans(30)), ["key"], gap)
    assert (
        collect_sorted(merged_df)[0] == (1, start, start + timedelta(hours=1), 4)
        and merged_df.count() == 2
    )
