"""Test the large-table code paths by lowering Spark's size thresholds so a few thousand rows trigger them."""

import random
import re
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from orderloom import analytics, integrity
from orderloom.integrity import rules
from orderloom.loading import batches, dataset, intake
from orderloom.model import TABLES
from orderloom.operators import baskets, centrality
from orderloom.operators.id_sets import IdSet
from orderloom.plain_sql import plain_sql
from orderloom.sources.landing import Landing
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted
from tests.landings import lines, order, product


@pytest.fixture
def little_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("step", "is_packed"), [(3, True), (10**12, False)])
def test_id_set_matches_equivalent_joins(
    spark, tmp_path, little_broadcasts, step, is_packed
):
    edge_cases = [None, -(2**63), -513, -512, -1, 0, 63, 64, 511, 512, 2**63 - 1]
    ids_df = spark.createDataFrame(
        [(n,) for n in [*edge_cases, *edge_cases, *range(0, 300 * step, step)]],
        "id bigint",
    )
    probes = list(
        enumerate([*edge_cases, 1 - 2**63, 2**32, 2**63 - 2, step, *range(-600, 1200)])
    )
    spark.createDataFrame(probes, "n int, id bigint").write.parquet(
        f"{tmp_path}/100% of rows"
    )
    probe_df = spark.read.parquet(f"{tmp_path}/100% of rows")
    id_set = IdSet(ids_df)

    def add_tag(df):
        return df.join(
            ids_df.selectExpr("id AS tag"), col("id").eqNullSafe(col("tag")), "left"
        )

    assert id_set.can_mark(probe_df, "id") == is_packed
    assert collect_sorted(id_set.within(probe_df, "id")) == collect_sorted(
        probe_df.join(ids_df, "id", "left_semi")
    )
    assert collect_sorted(id_set.without(probe_df, "id")) == collect_sorted(
        probe_df.join(ids_df, "id", "left_anti")
    )
    assert collect_sorted(id_set.confine(probe_df, "id", add_tag)) == collect_sorted(
        add_tag(probe_df)
    )


def test_split_new_orders_avoids_shuffle(spark, landing, plan_of, little_broadcasts):
    orders = [
        order(n, created_at="2025-08-01" if n % 3 == 0 else "2025-01-10")
        for n in range(3000)
    ]
    folder = landing(
        customer_orders=orders, orderitems=lines(*[(n, 1, 1, "5") for n in range(3010)])
    )
    earlier_df, new_df = (
        tables["orderitems"]
        for tables in intake.split_new_orders(Landing(spark, folder), date(2025, 7, 1))
    )
    assert (
        collect_sorted(new_df, "order_id") == [(n,) for n in range(0, 3000, 3)]
        and earlier_df.count() == 2010
    )
    assert "hashpartitioning" not in plan_of(earlier_df) + plan_of(new_df)


@pytest.fixture
def little_tasks(settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"})


def test_pair_counting_avoids_partition_skew(spark, little_tasks):
    rng = random.Random(5)
    basket_items = [
        [1, 2, *rng.sample(range(3, 2000), size)] for size in [5] * 1100 + [70] * 3
    ]
    expected = Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )
    entries = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    packed_df = baskets.pack_baskets(spark.createDataFrame(entries))
    pair_counts_df = baskets.count_enumerated_pairs(
        packed_df, baskets.select_skipped_baskets(packed_df, 0)
    )
    actual = pair_counts_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*pair, count) for pair, count in expected.items()
    )
    assert max(Counter(row.task for row in actual).values()) < 1200


def test_frequent_pairs_are_exact_with_many_large_baskets(
    spark, little_tasks, little_broadcasts
):
    rng = random.Random(6)
    basket_items = [rng.sample(range(600), 9) for _ in range(200)] + [
        rng.sample(range(400), 90) for _ in range(8)
    ]
    expected = Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )
    entries = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    packed_df = baskets.pack_baskets(spark.createDataFrame(entries))
    assert collect_sorted(baskets.frequent_pairs(packed_df, 3)) == sorted(
        (*pair, n) for pair, n in expected.items() if n >= 3
    )


@pytest.fixture
def rows_given(monkeypatch):
    """Return a helper that spies on a function and records the row count of its first argument on each call."""

    def spy_on(module, name: str) -> list[int]:
        original, row_counts = getattr(module, name), []

        def wrapper(df, *args):
            row_counts.append(df.count())
            return original(df, *args)

        monkeypatch.setattr(module, name, wrapper)
        return row_counts

    return spy_on


def test_conflict_resolution_only_processes_rows_with_duplicate_keys(
    spark, landing, rows_given, little_broadcasts
):
    # Lines 3001-3003 duplicate a key from an earlier batch, the same batch and the stored table; 3004 has no matching order.
    order_lines = lines(*[(n, 1, 1, "5") for n in [*range(1, 3001), 7, 3000, 0, -1]])
    folder = landing(
        customer_orders=[order(n) for n in range(3001)],
        products=[product(1)],
        orderitems=order_lines,
    )
    tables = Landing(spark, folder)
    stored_folder = landing(orderitems=[order_lines[-2] | {"orderitem_id": 9000}])
    pending_df = tables["orderitems"].withColumn("write_id", col("orderitem_id"))
    pending_df = pending_df.withColumn(
        "batch_id", expr("if(write_id = 3002, 3000, write_id)")
    )
    row_counts = rows_given(batches, "blocked_claimants")
    validated_df = batches.validate_batches(
        pending_df,
        TABLES["orderitems"],
        Landing(spark, stored_folder)["orderitems"],
        tables,
    )
    assert sorted(
        map(tuple, validated_df.select("write_id", "outcome", "rules").collect())
    ) == [
        *[(n, "stored", None) for n in range(1, 3000)],
        *[(n, "duplicate", ["unique:order_id,product_id"]) for n in range(3000, 3004)],
        (3004, "invalid", ["foreign_key:order_id"]),
    ]
    assert row_counts == [2]


def test_foreign_key_check_on_large_parent_avoids_sort_merge_join(
    spark, landing, plan_of, little_broadcasts
):
    order_lines = lines(*[(n, 1, 1, "5") for n in range(1, 3001)])
    folder = landing(
        customer_orders=[order(n) for n in range(3000) if n != 64],
        orderitems=order_lines,
    )
    violations_df = integrity.check_foreign_key(spark, folder)
    assert collect_sorted(
        violations_df.filter("rule = 'foreign_key:order_id'"), "row_key"
    ) == [("3000",), ("64",)]
    assert not re.search(
        r"SortMergeJoin \[(order_id|orderitem_id)", plan_of(violations_df)
    )


def test_integrity_checks_join_only_candidate_lines(
    spark, landing, rows_given, little_broadcasts
):
    return_items = [
        {"write_id": n, "return_id": 1, "orderitem_id": n, "quantity": n}
        for n in (1, 2)
    ]
    folder = landing(
        orderitems=lines(*[(n, 1, 1, "5") for n in [*range(1, 3001), 7]]),
        returnitems=return_items,
    )
    row_counts = rows_given(rules, "sharing_key")
    assert (
        collect_sorted(integrity.check_unique(spark, folder), "row_key")
        == [("3001",), ("7",)]
        and max(row_counts) == 2
    )
    assert collect_sorted(
        integrity.check_return_quantity(spark, folder), "row_key"
    ) == [("1/2",)]


def test_scorecard_is_independent_of_broadcast_threshold(spark, odd_landing, settings):
    expected = collect_sorted(integrity.quality_scorecard(spark, odd_landing))
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert collect_sorted(integrity.quality_scorecard(spark, odd_landing)) == expected


def test_rollup_window_partition_count_scales_with_line_count(
    spark, landing, plan_of, little_tasks
):
    order_lines = lines(*[(n // 2, n % 3, 1, "5") for n in range(6000)])
    folder = landing(
        customer_orders=[order(n, n % 50) for n in range(3000)], orderitems=order_lines
    )
    rollup_df = analytics.revenue_rollup(spark, folder)
    for key in ("order_id", "customer_id"):
        assert (
            min(
                map(
                    int,
                    re.findall(
                        rf"hashpartitioning\({key}#\w+, (\d+)\)", plan_of(rollup_df)
                    ),
                )
            )
            >= 6000 / 256
        )
    assert_matches_sql(rollup_df, plain_sql(analytics.revenue_rollup), folder)


def test_centrality_joins_adjacency_lists(spark, rows_given, little_tasks):
    rng = random.Random(7)
    basket_items = [rng.sample(range(90), 6) for _ in range(400)] + [
        rng.sample(range(300), 70) for _ in range(3)
    ]
    entries = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    row_counts = rows_given(centrality, "_received")
    actual_df = centrality.basket_centrality(
        baskets.pack_baskets(spark.createDataFrame(entries)), 2, 0.85
    )
    assert_same_rows(
        actual_df.collect(), brute_force.page_rank(brute_force.baskets_of(entries), 2)
    )
    num_edges = 2 * len(
        {
            pair
            for items in basket_items[:400]
            for pair in combinations(sorted(items), 2)
        }
    )
    assert max(row_counts) < num_edges / 4


def test_load_shuffles_only_duplicate_or_invalid_rows(
    spark, landing, rows_given, little_broadcasts
):
    payment_defaults = {
        "payment_method": "card",
        "created_at": "2025-01-10",
        "amount": "5",
        "current_status": "Paid",
    }
    payments = [
        {"payment_id": n, "order_id": n, **payment_defaults} for n in [*range(3001), 7]
    ]
    payments[5]["amount"] = None
    statuses = [{"entity": "payment_status", "entry_id": 1, "status_name": "Paid"}]
    folder = landing(
        master_data=statuses,
        customer_orders=[order(n) for n in range(3000)],
        payments=payments,
    )
    tables = Landing(spark, folder)
    row_counts = rows_given(dataset, "without_copies")
    validated_df = dataset.with_validation_results(
        tables["payments"], TABLES["payments"], [], tables
    )
    expected_violations = {5: ["not_null:amount"], 3000: ["foreign_key:order_id"]}
    actual = sorted(
        map(tuple, validated_df.select("payment_id", "rejected.rules").collect())
    )
    assert actual == [
        (n, expected_violations.get(n)) for n in range(3001)
    ] and row_counts == [3]
