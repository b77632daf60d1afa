"""Test analytics jobs that have no exact SQL equivalent, using brute-force results or error bounds."""

from decimal import Decimal

import pytest

from orderloom import analytics
from orderloom.plain_sql import load_sql
from orderloom.sources.landing import row_schema
from orderloom.sources.stored import StoredTable
from tests import brute_force
from tests.compare import (
    run_named_sql,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted,
)
from tests.landings import lines as order_lines
from tests.landings import order


@pytest.fixture(params=["odd rows", "sample"])
def folder(request, odd_landing, samples):
    return odd_landing if request.param == "odd rows" else samples / "sf0.1"


@pytest.fixture
def baskets(folder):
    return brute_force.baskets_of(run_named_sql(folder, "analytics/basket_entries"))


def assert_counts_and_estimates(df, expected):
    """Compare ``(keys..., count, distinct)`` rows: counts must be exact, and distinct estimates within 5% or 2."""
    actual, expected = sorted(map(tuple, df.collect())), sorted(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        abs(approx[-1] - exact[-1]) <= max(2, 0.05 * exact[-1])
        for approx, exact in zip(actual, expected)
    )


def test_centrality(spark, folder, baskets):
    assert_same_rows(
        analytics.product_centrality(spark, folder).collect(),
        brute_force.page_rank(baskets),
    )


def test_full_catalogue_orders_avoid_pair_enumeration(spark):
    size = 50_000
    shared_df = spark.range(3 * size).selectExpr(
        f"id DIV {size} AS order_id", f"id % {size} AS product_id"
    )
    # Give each product its own order so that no two products appear in exactly the same baskets.
    lines_df = shared_df.union(spark.range(size + 1).selectExpr("id + 3", "id"))
    orders_df = spark.range(size + 4).selectExpr(
        "id AS order_id", "'Delivered' AS current_status"
    )
    tables = {"orderitems": lines_df, "customer_orders": orders_df}
    families_df = (
        analytics.product_families(spark, tables)
        .groupBy("family_id", "family_size")
        .count()
    )
    assert collect_sorted(families_df) == [(0, size, size), (size, 1, 1)]
    scores_df = analytics.product_centrality(spark, tables, iterations=2)
    assert_same_rows(
        scores_df.groupBy("neighbour_count").agg({"score": "max"}).collect(),
        [(size - 1, 1 / size)],
    )


def test_bundles(spark, folder, baskets):
    bundles = brute_force.item_sets(baskets, max(10, -(-2 * len(baskets) // 10_000)))
    expected = [
        (",".join(map(str, items)), len(items), count)
        for items, count in bundles.items()
    ]
    assert_same_rows(
        analytics.frequent_product_bundles(spark, folder).collect(), expected
    )


def test_customer_reach(spark, folder):
    expected = run_named_sql(folder, "analytics/exact_customer_reach")
    assert_counts_and_estimates(
        analytics.approx_customer_reach(spark, folder), expected
    )


def test_rolling_customers(spark, folder):
    expected = run_named_sql(folder, "analytics/exact_rolling_customers")
    assert_counts_and_estimates(
        analytics.approx_rolling_customers(spark, folder), expected
    )


def test_order_value_quantiles(spark, folder):
    values_by_month = brute_force.group_by_key(
        run_named_sql(folder, "analytics/sorted_order_values")
    )
    actual = analytics.approx_order_value_quantiles(spark, folder).collect()
    assert {row.sales_month: row.order_count for row in actual} == {
        month: len(values_by_month[month]) for month in values_by_month
    }
    for month, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, value in enumerate(values_by_month[month], 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_quantiles_preserve_decimal_precision_for_large_orders(spark, landing):
    large_price = Decimal("1234567890123456.78")
    folder = landing(
        customer_orders=[order(1), order(2)],
        orderitems=order_lines((1, 1, 1, "0.10"), (2, 1, 7, large_price)),
    )
    quantiles = analytics.approx_order_value_quantiles(spark, folder).collect()
    assert quantiles == [
        ("2025-01", 2, Decimal("0.10"), 7 * large_price, 7 * large_price)
    ]


def test_best_sellers(spark, folder):
    exact_counts = dict(run_named_sql(folder, "analytics/lines_per_product"))
    total = sum(exact_counts.values())
    actual = analytics.approx_best_sellers(spark, folder).collect()
    assert {row.product_id for row in actual} >= {
        product for product, count in exact_counts.items() if count >= 0.005 * total
    }
    for product, estimate, total_lines in actual:
        assert (
            exact_counts[product] >= 0.0025 * total
            and abs(estimate - exact_counts[product]) <= 0.001 * total
        )
        assert total_lines == total


def test_best_sellers_with_far_more_products_than_counters(spark):
    lines_df = spark.range(1_000_000).selectExpr(
        "if(id % 200 = 0, -1, if(id % 401 = 1, -2, id)) AS product_id"
    )
    ((product, estimate, _),) = analytics.approx_best_sellers(
        spark, {"orderitems": lines_df}
    ).collect()
    assert product == -1 and abs(estimate - 5000) <= 1000


def test_best_sellers_with_low_min_share(spark):
    lines_df = spark.range(300_000).selectExpr(
        "if(id % 9000 = 0, -1, id) AS product_id"
    )
    assert collect_sorted(
        analytics.approx_best_sellers(spark, {"orderitems": lines_df}, min_share=0.0001)
    ) == [(-1, 34, 300_000)]


def test_reconciliation_writes_unmatched_payments(spark, odd_landing, tmp_path):
    analytics.payment_reconciliation(spark, odd_landing, tmp_path)
    unmatched_df = StoredTable(
        spark, f"{tmp_path}/unmatched_payments", row_schema("payments")
    ).read()
    assert_matches_sql(
        unmatched_df, load_sql("analytics/unmatched_payments"), odd_landing
    )
