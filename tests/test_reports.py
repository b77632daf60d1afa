"""Tests for the reports' less obvious business rules, using small inputs and hand-calculated results."""

from decimal import Decimal

import pytest

from orderloom import analytics, listings, reports
from orderloom.reports.deliveries import with_days_to_deliver
from orderloom.sources.landing import Landing
from tests.compare import collect_sorted
from tests.landings import customer, master_data_entry, lines, order, product


def sales_employee(employee_id, team_id, first_name="Ada", postal_code=None):
    name_fields = {"first_name": first_name, "last_name": "Quill"}
    return master_data_entry(
        "employees",
        employee_id,
        **name_fields,
        team_id=team_id,
        postal_code=postal_code,
    )


def test_only_live_department_sales_excludes_cancelled_lines(spark, landing):
    names = ["no products", "unsold", "cancelled only"]
    landing_dir = landing(
        master_data=[
            master_data_entry("prod_department", n, department_name=name)
            for n, name in enumerate(names)
        ],
        products=[product(1, department_id=1), product(2, department_id=2)],
        customer_orders=[order(1, status="Cancelled")],
        orderitems=lines((1, 2, 3, "20.00")),
    )
    zero_rows = [(name, 0, 0, 0, 0) for name in sorted(names)]
    assert collect_sorted(reports.department_sales(spark, landing_dir)) == [
        ("cancelled only", 1, 3, 60, 20),
        *zero_rows[1:],
    ]
    assert (
        collect_sorted(reports.department_sales_live(spark, landing_dir)) == zero_rows
    )


@pytest.mark.parametrize(
    ("sold", "mean"),
    [
        ([(1, "10.00"), (9, "20.00")], "15.00"),
        ([(1, "1.00"), (1, "1.01")], "1.01"),
        ([(1, "-1.00"), (1, "-1.01")], "-1.01"),
        ([(1, "0.00")] * 5001 + [(1, "0.01")] * 5000, "0.01"),
    ],
    ids=["unweighted", "half up", "half away from zero", "six places first"],
)
def test_mean_line_price(spark, landing, sold, mean):
    landing_dir = landing(
        master_data=[master_data_entry("prod_department", 1, department_name="Toys")],
        products=[product(1)],
        orderitems=lines(*[(1, 1, quantity, price) for quantity, price in sold]),
    )
    assert reports.department_sales(
        spark, landing_dir
    ).first().avg_item_price == Decimal(mean)


def test_monthly_performance_counts_non_cancelled_orders_with_lines_newest_first(
    spark, landing
):
    orders = [
        order(1),
        order(2),
        order(3, 2, status="cancelled"),
        order(4, status="Cancelled"),
        order(5, 3),
    ]
    landing_dir = landing(
        customer_orders=[*orders, order(6, created_at="2025-02-01 00:00:00")],
        orderitems=lines(
            (1, 1, 1, 50),
            (1, 2, 1, 10),
            (2, 1, 2, 15),
            (3, 1, 1, 10),
            (4, 1, 1, 7),
            (6, 1, 1, 1),
        ),
    )
    assert [
        tuple(row) for row in reports.monthly_performance(spark, landing_dir).collect()
    ] == [
        ("2025-02", 1, 1, 1, 1),
        ("2025-01", 3, 100, 2, Decimal("33.333333")),
    ]


def test_employee_ranking_groups_by_name_and_leaderboard_filters_by_team_type(
    spark, landing
):
    teams = [
        master_data_entry("teams", 10, team_name="East", team_type="Sales"),
        master_data_entry("teams", 11, team_name="People", team_type="HR"),
    ]
    landing_dir = landing(
        master_data=[
            *teams,
            sales_employee(1, 10),
            sales_employee(2, 10),
            sales_employee(3, 11, "Bo"),
            sales_employee(4, 10, "Cy"),
        ],
        customer_orders=[order(n, employee_id=n) for n in (1, 2, 3, 4)],
        orderitems=lines(
            (1, 1, 1, "40"), (2, 1, 1, "60"), (3, 1, 1, "100"), (4, 1, 1, "50")
        ),
    )
    assert [
        tuple(row) for row in reports.employee_ranking(spark, landing_dir).collect()
    ] == [
        (1, "East", "Ada Quill", 100, 1),
        (1, "People", "Bo Quill", 100, 1),
        (3, "East", "Cy Quill", 50, 2),
    ]
    assert collect_sorted(reports.team_leaderboard(spark, landing_dir)) == [
        ("East", 3, 150)
    ]
    assert collect_sorted(
        reports.team_leaderboard(spark, landing_dir, team_type="HR")
    ) == [("People", 1, 100)]


def test_impact_thresholds_and_mean_refund_including_returns_without_items(
    spark, landing
):
    impact_cases = [
        ("350", 1),
        ("350.01", 1),
        ("50", 4),
        ("50", 5),
        ("50", 10),
        (None, 10),
    ]
    refunds = [refund for refund, _ in impact_cases] + ["0"] * 20
    landing_dir = landing(
        order_returns=[
            {"return_id": n, "order_id": n, "refund_amount": refund}
            for n, refund in enumerate(refunds)
        ],
        returnitems=[
            {"return_id": n, "orderitem_id": 1, "quantity": units, "write_id": n}
            for n, (_, units) in enumerate(impact_cases)
        ],
    )
    expected_levels = [
        "Significant",
        "Critical Loss",
        "Minor",
        "Significant",
        "Critical Loss",
    ]
    assert collect_sorted(
        reports.high_value_returns(spark, landing_dir), "return_id", "impact_level"
    ) == list(enumerate(expected_levels))


def test_regional_revenue_uses_employee_postal_code(spark, landing):
    locations = [
        master_data_entry("locations", n, postal_code=code)
        for n, code in enumerate(["01001", "01001", "02002"], 100)
    ]
    employees = [
        sales_employee(1, 10, postal_code="01001"),
        sales_employee(2, 10),
        sales_employee(3, 10, postal_code="1001"),
    ]
    other_entries = [
        master_data_entry("teams", 10, postal_code="02002"),
        master_data_entry("prod_department", 20, department_name="Toys"),
    ]
    landing_dir = landing(
        master_data=locations + employees + other_entries,
        customers=[customer(1, postal_code="02002")],
        products=[product(1, department_id=20)],
        customer_orders=[order(n, employee_id=n) for n in (1, 2, 3)],
        orderitems=lines((1, 1, 1, "5"), (2, 1, 1, "70"), (3, 1, 1, "900")),
    )
    assert collect_sorted(reports.regional_department_revenue(spark, landing_dir)) == [
        ("01001", "Toys", 5)
    ]


def test_customers_are_grouped_by_id_and_order_reports_use_line_items(spark, landing):
    landing_dir = landing(
        customers=[customer(1), customer(2)],
        customer_orders=[
            order(1, 1),
            order(2, 1),
            order(3, 2),
            order(4, 2),
            order(5, 2, status="Cancelled"),
        ],
        orderitems=lines(*[(n, 1, 1, "10") for n in (1, 2, 3, 4, 5, 5)]),
    )
    assert collect_sorted(reports.customer_lifetime_value(spark, landing_dir)) == [
        (1, "Ada Quill", 20, 2),
        (2, "Ada Quill", 20, 2),
    ]
    assert collect_sorted(reports.multi_product_orders(spark, landing_dir)) == [
        (2, 5, 1)
    ]
    assert collect_sorted(
        reports.order_drilldown(spark, landing_dir, customer_id=2, order_id=5),
        "orderitem_id",
    ) == [(5,), (6,)]
    assert reports.order_drilldown(
        spark, landing_dir, customer_id=1, order_id=5
    ).isEmpty()


def test_delivery_days_are_calendar_days_per_shipment(spark, landing):
    delivery_times = [
        "09 12:00",
        "10 23:59",
        "11 00:01",
        "12 00:00",
        "14 23:59",
        "15 00:00",
        None,
    ]
    shipment = {
        "order_id": 1,
        "warehouse_id": 1,
        "current_status": "Picked",
        "created_at": "2025-01-10 23:59",
    }
    landing_dir = landing(
        master_data=[
            master_data_entry(
                "warehouses", 1, warehouse_name="North", postal_code="01001"
            ),
            master_data_entry("locations", 2, postal_code="01001", city="Ashby"),
        ],
        customer_orders=[order(1)],
        shipments=[
            {**shipment, "shipment_id": n, "delivered_at": day and f"2025-01-{day}"}
            for n, day in enumerate(delivery_times)
        ],
    )
    expected = [(1, "North", "Ashby", days) for days in (5, 1, 0, -1)]
    assert [
        tuple(row) for row in reports.delivery_outliers(spark, landing_dir).collect()
    ] == expected
    assert [
        tuple(row) for row in reports.transit_outliers(spark, landing_dir).collect()
    ] == expected

    ids_df = spark.createDataFrame([(2,), (2,), (6,), (99,), (None,)], "wanted bigint")
    result_df = with_days_to_deliver(
        ids_df, Landing(spark, landing_dir)["shipments"], "wanted"
    )
    assert collect_sorted(result_df) == [
        (2, 1),
        (2, 1),
        (6, None),
        (99, None),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (reports.low_stock, "shortage_amount"),
        (reports.team_leaderboard, "total_revenue"),
        (reports.high_value_returns, "refund_amount"),
        (reports.regional_department_revenue, "regional_revenue"),
        (reports.customer_lifetime_value, "total_spending"),
        (listings.returns_by_refund, "refund_amount"),
    ],
)
def test_report_is_sorted_descending_with_nulls_last(spark, samples, report, column):
    values = [row[column] for row in report(spark, samples / "sf0.001").collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=True
    )
    assert (
        len(sorted_non_null) > 5 and values[: len(sorted_non_null)] == sorted_non_null
    )


def test_reconciliation_buckets_match_report_totals(spark, odd_landing):
    buckets = dict(
        collect_sorted(
            analytics.revenue_reconciliation(spark, odd_landing), "bucket", "revenue"
        )
    )
    monthly_total = sum(
        row.monthly_revenue
        for row in reports.monthly_performance(spark, odd_landing).collect()
    )
    team_total = sum(
        row.total_revenue
        for row in reports.team_leaderboard(spark, odd_landing).collect()
    )
    assert (
        buckets["no_team"] + buckets["sales_team"] + buckets["other_team"]
        == monthly_total
    )
    assert buckets["sales_team"] == team_total
