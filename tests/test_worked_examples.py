"""Tests for analytics, data quality checks and listings, using small inputs and hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from orderloom import analytics, integrity, listings
from tests.compare import collect_sorted
from tests.landings import (
    parse_timestamp,
    customer,
    master_data_entry,
    lines,
    order,
    product,
    write_landing,
)


def table(columns: str, *rows, **defaults) -> list[dict]:
    return [{**defaults, **dict(zip(columns.split(), row))} for row in rows]


def payments(*rows, **defaults) -> list[dict]:
    return table(
        "payment_id order_id amount created_at",
        *rows,
        **{"current_status": "Paid", **defaults},
    )


def shipments(*rows) -> list[dict]:
    columns = "shipment_id order_id created_at delivered_at current_status"
    return table(columns, *rows, warehouse_id=1, current_status="In Transit")


def counts(*rows) -> list[dict]:
    return table(
        "write_id warehouse_id quantity_on_hand",
        *rows,
        product_id=1,
        reorder_threshold=10,
    )


def test_quality_scorecard_counts_violating_keys_per_thousand_rows(spark, landing):
    invalid_customers = [
        customer(2, email="C1@SHOP.example"),
        customer(3, postal_code="123456"),
    ]
    landing_dir = landing(customers=[customer(1), *invalid_customers, customer(4)])
    assert collect_sorted(integrity.quality_scorecard(spark, landing_dir)) == [
        ("customers", "foreign_key:postal_code", 1, 4, 250),
        ("customers", "length:postal_code", 1, 4, 250),
        ("customers", "unique:email", 2, 4, 500),
    ]


def test_stock_transfer_allocates_largest_surplus_to_largest_shortage(spark, landing):
    inventory_rows = counts((1, 1, 17), (2, 2, 12), (3, 3, 5), (4, 4, 4), (5, 9, 99))
    landing_dir = landing(
        master_data=[master_data_entry("warehouses", n) for n in range(1, 5)],
        inventory=inventory_rows,
    )
    assert collect_sorted(analytics.stock_transfer_plan(spark, landing_dir)) == [
        (1, 1, 3, 1),
        (1, 1, 4, 6),
        (1, 2, 3, 2),
    ]


def test_shortage_ends_at_reorder_threshold_and_ignores_null_quantities(spark, landing):
    landing_dir = landing(
        inventory=counts(
            (1, 1, 8),
            (2, 1, None),
            (3, 1, 3),
            (3, 1, 3),
            (4, 1, 10),
            (5, 1, 11),
            (6, 1, 9),
        )
    )
    assert collect_sorted(analytics.shortage_spells(spark, landing_dir)) == [
        (1, 1, 1, 2, 7, 4),
        (1, 1, 6, 1, 1, None),
    ]


def test_duplicate_payments_excludes_equal_instalments_and_redelivered_rows(
    spark, landing
):
    payment_rows = payments(
        (1, 1, 10),
        (2, 1, 10),
        (3, 2, 5),
        (4, 2, 5),
        (5, 3, 10),
        (5, 3, 10),
        payment_method="Card",
    )
    landing_dir = landing(
        orderitems=lines(*[(n, 1, 1, "10") for n in (1, 2, 3)]), payments=payment_rows
    )
    assert collect_sorted(analytics.duplicate_payments(spark, landing_dir)) == [
        (1, "card", 10, 2, 1, 10)
    ]


def test_excess_refunds_caps_returned_quantity_at_quantity_sold(spark, landing):
    returns = [
        (1, 1, 35, "Refunded"),
        (2, 1, 10, "Refunded"),
        (3, 1, 4, "Refunded"),
        (4, 1, 99, "Rejected"),
    ]
    landing_dir = landing(
        orderitems=lines((1, 1, 2, "10")),
        order_returns=table("return_id order_id refund_amount return_status", *returns),
        returnitems=table(
            "write_id return_id quantity", (1, 1, 5), (2, 2, 1), orderitem_id=1
        ),
    )
    assert analytics.excess_refunds(spark, landing_dir).collect() == [
        (1, 1, 35, 20, 15),
        (3, 1, 4, 0, 4),
    ]


def test_order_funnel_excludes_cancelled_orders_from_later_stages(spark, landing):
    landing_dir = landing(
        customer_orders=[
            order(1),
            order(2),
            order(3, status="Cancelled"),
            order(4, created_at="2025-02-01"),
        ],
        payments=payments((1, 1, 5), (2, 1, 5), (3, 3, 5)),
        shipments=shipments(
            *[(n, n, "2025-01-11", "2025-01-12") for n in (1, 2)], (3, 2, "2025-01-11")
        ),
        order_returns=table("return_id order_id created_at", (1, 1, "2025-01-20")),
    )
    funnel_df = analytics.order_funnel(spark, landing_dir)
    assert collect_sorted(funnel_df) == [
        ("2025-01", 3, 1, 1, 2, 1, 1),
        ("2025-02", 1, 0, 0, 0, 0, 0),
    ]


def test_delivery_lanes_ignores_invalid_transit_times(spark, landing):
    shipment_rows = [
        (n, 1, "2025-01-10", f"2025-01-{day:02d}") for n, day in enumerate((12, 16, 9))
    ] + [(3, 9, "2025-01-10")]
    landing_dir = landing(
        master_data=[
            master_data_entry("locations", 1, postal_code="01001", state="Hamburg")
        ],
        customers=[customer(1, postal_code="01001")],
        customer_orders=[order(1)],
        shipments=shipments(*shipment_rows),
    )
    lanes_df = analytics.delivery_lanes(spark, landing_dir)
    assert collect_sorted(lanes_df) == [
        (1, "Hamburg", 3, 4, 0.5),
        (1, "unknown", 1, None, None),
    ]


def test_revenue_rollup_counts_distinct_orders_and_customers(spark, landing):
    departments = [
        master_data_entry("prod_department", n, department_name=name)
        for n, name in [(1, "Cups"), (2, "Lamps")]
    ]
    landing_dir = landing(
        master_data=[
            *departments,
            master_data_entry("locations", 3, postal_code="01001", state="Berlin"),
        ],
        customers=[customer(1, postal_code="01001")],
        products=[product(1, department_id=1), product(2, department_id=2)],
        customer_orders=[order(1), order(2, created_at="2025-02-01")],
        orderitems=lines((1, 1, 1, "1"), (1, 2, 1, "10"), (2, 1, 1, "100")),
    )
    assert collect_sorted(analytics.revenue_rollup(spark, landing_dir)) == [
        (0, "all", "all", "all", 111, 2, 1),
        (1, "Berlin", "all", "all", 111, 2, 1),
        (2, "Berlin", "Cups", "all", 101, 2, 1),
        (2, "Berlin", "Lamps", "all", 10, 1, 1),
        (3, "Berlin", "Cups", "2025-01", 1, 1, 1),
        (3, "Berlin", "Cups", "2025-02", 100, 1, 1),
        (3, "Berlin", "Lamps", "2025-01", 10, 1, 1),
    ]


def test_tied_customers_get_equal_rfm_scores(spark, landing):
    orders = [
        order(n, customer_id, f"2025-01-{day:02d}")
        for n, (customer_id, day) in enumerate([(1, 1), (2, 5), (3, 5), (3, 11)])
    ]
    order_lines = lines(*[(n, 1, 1, price) for n, price in enumerate((9, 5, 2, 3))])
    landing_dir = landing(customer_orders=orders, orderitems=order_lines)
    assert collect_sorted(analytics.customer_rfm_scores(spark, landing_dir)) == [
        (1, 10, 1, 9, 1, 1, 4),
        (2, 6, 1, 5, 2, 1, 1),
        (3, 0, 2, 5, 4, 4, 1),
    ]


def test_stock_is_allocated_to_oldest_pending_order_first(spark, landing):
    pending_orders = [
        order(n, created_at=f"2025-01-0{day}", status="Pending")
        for n, day in [(1, 2), (2, 1), (3, 3)]
    ]
    landing_dir = landing(
        customer_orders=[*pending_orders, order(4)],
        orderitems=lines(*[(n, 1, 3, "1") for n in range(1, 5)]),
        inventory=counts((1, 1, 99), (2, 1, 4), (3, 2, -7), (4, 3, 1)),
    )
    allocation_df = analytics.pending_order_allocation(spark, landing_dir)
    assert collect_sorted(allocation_df, "order_id", "allocated", "backordered") == [
        (1, 2, 1),
        (2, 3, 0),
        (3, 0, 3),
    ]


def test_shipment_backlog_includes_days_without_activity(spark, landing):
    valid_rows = [
        (1, 1, "2025-01-01 23:59", "2025-01-02 00:01"),
        (2, 1, "2025-01-01"),
        (3, 1, "2025-01-04", "2025-01-09"),
    ]
    invalid_rows = [
        (4, 1, "2025-01-02", "2025-01-01"),
        (5, 1, "2025-01-02", None, "Delivered"),
    ]
    backlog_df = analytics.shipment_backlog(
        spark, landing(shipments=shipments(*valid_rows, *invalid_rows))
    )
    expected_counts = [(2, 0, 2), (0, 1, 1), (0, 0, 1), (1, 0, 2)]
    assert collect_sorted(backlog_df) == [
        (1, date(2025, 1, day), *row) for day, row in enumerate(expected_counts, 1)
    ]


def test_delivery_days_ignore_time_of_day(spark, landing):
    delivery_times = [
        "2025-01-02 00:01",
        "2025-01-03 00:01",
        "2025-01-05 23:59",
        "2025-01-06 00:00",
        None,
    ]
    landing_dir = landing(
        shipments=shipments(
            *[
                (n, 1, "2025-01-01 23:59", delivered_at)
                for n, delivered_at in enumerate(delivery_times)
            ]
        )
    )
    assert collect_sorted(
        analytics.warehouse_delivery_performance(spark, landing_dir)
    ) == [(1, "2025-01", 5, 1, 1, 2, 1, 2, 5)]


def test_ledger_debt_starts_when_balance_last_turned_positive(spark, landing):
    days = [parse_timestamp(f"2025-01-0{day}") for day in range(1, 5)]
    landing_dir = landing(
        customer_orders=[
            order(1, created_at=days[0]),
            order(2, created_at=days[1]),
            order(3, created_at=days[3]),
        ],
        orderitems=lines((1, 1, 1, "10"), (2, 1, 1, "5"), (3, 1, 1, "7")),
        payments=payments((1, 2, 4), (2, 1, 12, days[2]), (2, 1, 12, days[2])),
    )
    assert collect_sorted(analytics.customer_ledger(spark, landing_dir)) == [
        (1, 1, "order", 1, days[0], 10, 10, days[0]),
        (1, 2, "order", 2, days[1], 5, 15, days[0]),
        (1, 3, "payment", 1, days[1], -4, 11, days[0]),
        (1, 4, "payment", 2, days[2], -12, -1, None),
        (1, 5, "order", 3, days[3], 7, 6, days[3]),
    ]


def test_orphan_payment_match_is_unique_only_when_one_to_one(spark, landing):
    prices = [10, 20, 20, 30]
    orphan_payments = [
        (10, "2025-01-24"),
        (10, "2025-01-24 00:01"),
        (20, "2025-01-10"),
        (30, "2025-01-11"),
        (30, "2025-01-12"),
    ]
    landing_dir = landing(
        customer_orders=[order(n) for n in range(1, 5)],
        orderitems=lines(*[(n, 1, 1, price) for n, price in enumerate(prices, 1)]),
        payments=payments(
            *[(n, None, *row) for n, row in enumerate(orphan_payments, 1)],
            (6, 99, None),
        ),
    )
    assert collect_sorted(analytics.match_stray_payments(spark, landing_dir)) == [
        (1, 10, 1, 1, "unique"),
        (2, 10, 0, None, "unmatched"),
        (3, 20, 2, 2, "ambiguous"),
        (4, 30, 1, 4, "ambiguous"),
        (5, 30, 1, 4, "ambiguous"),
        (6, None, 0, None, "unmatched"),
    ]


def test_month_end_stock_is_forward_filled_until_next_count(spark, landing):
    inventory_rows = [
        (1, 1, 4, "2025-01-31 23:59:59"),
        (2, 1, 9, "2025-01-02"),
        (3, 2, 1, "2025-01-05"),
    ]
    inventory_rows += [(4, 1, -2, "2025-03-01")]
    landing_dir = landing(
        master_data=[master_data_entry("warehouses", 1)],
        products=[product(1, unit_price="2.50"), product(2)],
        inventory=table(
            "write_id product_id quantity_on_hand updated_at",
            *inventory_rows,
            (5, 2, 50, "soon"),
            warehouse_id=1,
        ),
    )
    assert collect_sorted(analytics.month_end_stock_value(spark, landing_dir)) == [
        ("2025-01", 1, 1, 2, 0, 5, 20),
        ("2025-02", 1, 1, 2, 2, 5, 20),
        ("2025-03", 1, 1, 2, 1, 1, 10),
    ]


@pytest.fixture(scope="module")
def corner_shop(tmp_path_factory):
    """Write a small landing dataset for the listing tests.

    Order 1 is delivered and has six lines, order 2 is cancelled, order 3 has no lines, and line 8 is orphaned.
    """
    master_data = [
        master_data_entry("prod_department", n, department_name=name)
        for n, name in [(1, "Cups"), (2, "Empty")]
    ]
    master_data += [master_data_entry("employees", 7, postal_code="01001")]
    master_data += [
        master_data_entry("locations", 8, postal_code="01001", city="Ashby")
    ]
    returns = [
        (1, 1, "400", "Refunded"),
        (2, 2, "0.01", "Rejected"),
        (3, 3, None, "Requested"),
    ]
    payment_rows = [(1, "card", "Paid")] * 2 + [
        (2, "transfer", "Paid"),
        (3, None, "Paid"),
        (4, "card", "Unpaid"),
    ]
    tables = {
        "master_data": master_data,
        "customers": [customer(1), customer(2, first_name="Bo")],
        "products": [product(1), product(2, unit_price="0.00"), product(3)],
        "customer_orders": [
            order(1),
            order(2, 2, "2025-02-01", "Cancelled", 7),
            order(3, 9),
        ],
        "orderitems": lines(
            *[(1, 1, 1, "10")] * 6, (2, 2, 4, "2.50"), (9, 1, 2, "7.50")
        ),
        "inventory": counts((1, 1, 2), (2, 1, 10), (3, 2, 9)),
        "payments": table(
            "payment_id payment_method current_status",
            *payment_rows,
            order_id=1,
            amount=5,
        ),
        "reviews": table(
            "write_id customer_id rating",
            (1, 1, 3),
            (2, 1, 5),
            (3, 2, 2),
            product_id=1,
            review_id=4,
        ),
        "shipments": shipments(
            (1, 1, "2025-01-01", "2025-01-02", "Delivered"),
            (2, 1, "2025-01-01", "2025-01-06"),
        ),
        "order_returns": table(
            "return_id order_id refund_amount return_status", *returns, warehouse_id=1
        ),
        "returnitems": table(
            "write_id orderitem_id quantity",
            (1, 7, 1),
            (2, 7, 3),
            (3, 99, 2),
            return_id=2,
        ),
    }
    return write_landing(tmp_path_factory.mktemp("shop"), tables)


CENT, FIRST_SIX = Decimal("0.01"), range(1, 7)
EXPECTED_ROWS = {
    "customer_directory": [(1, "Ada Quill"), (2, "Bo Quill")],
    "delivered_outside_band": [(1, 1, "Delivered", 1)],
    "department_assortment": [
        *[(1, "Cups", 1, n, 1) for n in FIRST_SIX],
        *[
            (1, "Cups", 1, 8, 2),
            (1, "Cups", 2, 7, 4),
            (1, "Cups", 3, None, None),
            (2, "Empty", None, None, None),
        ],
    ],
    "large_orders": [(1, 60)],
    "line_amounts": [
        *[(n, 10, 0, 0) for n in FIRST_SIX],
        (7, 10, -2.5, None),
        (8, 15, 2.5, 0.25),
    ],
    "lines_with_customer_id": [
        *[(n, 1, 1, 1, 10, 1) for n in FIRST_SIX],
        (7, 2, 2, 4, 2.5, 2),
    ],
    "lines_with_customer_name": [
        *[(n, 1, 1, 1, 10, 1, "Ada Quill") for n in FIRST_SIX],
        (7, 2, 2, 4, 2.5, 2, "Bo Quill"),
    ],
    "lines_with_department_and_city": [(7, 2, "Cups", "01001", "Ashby")],
    "lines_with_live_order": [
        *[(n, 1, 10, 1, parse_timestamp("2025-01-10"), "Delivered") for n in FIRST_SIX],
        *[(7, 2, 10, None, None, None), (8, 9, 15, None, None, None)],
    ],
    "mean_line_prices": [(1, Decimal("9.64")), (2, 2.5)],
    "mean_refund_by_warehouse": [(1, Decimal("200.005"))],
    "middling_reviews": [(4, 2, 1, 2)],
    "order_months": [(1, "2025-01"), (2, "2025-02"), (3, "2025-01")],
    "order_value_by_status": [("Cancelled", 10), ("Delivered", 60)],
    "orders_and_products_by_status": [("Cancelled", 1, 1), ("Delivered", 1, 1)],
    "orders_per_customer": [(1, "Ada Quill", 1), (2, "Bo Quill", 1)],
    "orders_per_month": [("2025-01", 2), ("2025-02", 1)],
    "paid_without_bank": [(1, 1, "card", 5)],
    "positions_below_threshold": [(1, 2, 9, 10)],
    "product_catalogue": [
        (1, "item 1", 1, 10),
        (2, "item 2", 1, 0),
        (3, "item 3", 1, 10),
    ],
    "product_sales": [
        (1, "item 1", 8, 75),
        (2, "item 2", 4, 10),
        (3, "item 3", None, None),
    ],
    "product_unit_ranks": [(1, 1, 8, 1), (2, 1, 4, 2)],
    "products_per_department": [(1, "Cups", 3), (2, "Empty", 0)],
    "refunds": [(1, 1, 400), (2, 2, CENT), (3, 3, 0)],
    "refunds_above_mean": [(1, 1, 400)],
    "return_impacts": [
        (1, 400, None, "Critical Loss"),
        (2, CENT, 5, "Significant"),
        (3, None, None, "Minor"),
    ],
    "returned_and_ordered_quantities": [(2, 7, 3, 4), (2, 99, 2, None)],
    "returns_by_refund": [
        (1, "Refunded", 400),
        (2, "Rejected", CENT),
        (3, "Requested", None),
    ],
    "returns_with_items": [
        (2, 2, "Rejected", 7, 3, None),
        (2, 2, "Rejected", 99, 2, None),
    ],
    "seller_order_ranks": [(1, 2, 1), (7, 1, 2)],
    "shipment_days": [(1, 1, "Delivered", 1), (2, 1, "In Transit", 5)],
    "slow_shipments": [(2, 1, "In Transit", 5)],
    "stock_gaps": [(1, 1, 10, 0), (1, 2, 9, 1)],
    "units_by_department_and_status": [(1, "Cancelled", 4), (1, "Delivered", 6)],
}


@pytest.mark.parametrize("name", listings.__all__)
def test_listing_returns_expected_rows(spark, corner_shop, name):
    assert (
        collect_sorted(getattr(listings, name)(spark, corner_shop))
        == EXPECTED_ROWS[name]
    )
