"""Tests for the SQL catalog, the incremental monthly report and the sales fact table."""

import shutil

import pytest

from orderloom import plans, reports
from orderloom.plain_sql import plain_sql
from orderloom.plans.catalog import (
    VIEWS,
    publish_all,
    publish_days_to_deliver,
    publish_delivery_reports,
    publish_tables,
    publish_views,
)
from orderloom.plans.monthly_refresh import MonthlySales
from orderloom.plans.sales_facts import open_sales_facts
from orderloom.sources.landing import Landing
from tests.compare import assert_matches_sql, collect_sorted
from tests.conftest import SimulatedCrash
from tests.landings import write_delivery_file, lines, order


def test_publish_views_is_idempotent(spark, odd_landing):
    for _ in range(2):
        publish_views(spark, odd_landing)
    assert collect_sorted(spark.table("view_low_stock_tracker")) == collect_sorted(
        reports.low_stock(spark, odd_landing)
    )


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_report(spark, odd_landing, name):
    publish_views(spark, odd_landing)
    view_df = spark.table(name)
    report_df = VIEWS[name].compute(spark, odd_landing)
    assert (
        view_df.dtypes == report_df.dtypes
        and collect_sorted(view_df) == collect_sorted(report_df) != []
    )


def test_views_and_sql_functions_pick_up_new_landing_files(spark, landing):
    landing_dir = landing(customer_orders=[order(1)], orderitems=lines((1, 1, 1, "10")))
    publish_all(spark, landing_dir)
    assert collect_sorted(
        spark.table("view_monthly_performance"), "monthly_revenue"
    ) == [(10,)]
    write_delivery_file(
        landing_dir, "orderitems", lines((1, 1, 1, "10"), (1, 2, 1, "20"))[1:]
    )
    write_delivery_file(
        landing_dir,
        "shipments",
        [{"shipment_id": 1, "created_at": "2025-01-01", "delivered_at": "2025-01-04"}],
    )
    assert collect_sorted(
        spark.table("view_monthly_performance"), "monthly_revenue"
    ) == [(30,)]
    assert collect_sorted(
        spark.sql("SELECT days_to_deliver(order_id) FROM orderloom_customer_orders")
    ) == [(3,)]


def test_tables_are_published_with_name_prefix(spark, odd_landing):
    publish_tables(spark, odd_landing, prefix="shop_")
    assert collect_sorted(spark.table("shop_warehouses"), "entry_id") == [
        (n,) for n in range(101, 106)
    ]


def test_delivery_reports_accept_default_and_named_arguments(spark, odd_landing):
    publish_delivery_reports(spark, odd_landing)
    default_args_df = spark.sql("SELECT * FROM transit_outliers()")
    expected_df = reports.transit_outliers(spark, odd_landing)
    assert default_args_df.columns == expected_df.columns and collect_sorted(
        default_args_df
    ) == collect_sorted(expected_df)
    days = [row.days_in_transit for row in default_args_df.collect()]
    assert days == sorted(days, reverse=True)
    named_args_df = spark.sql("SELECT * FROM delivery_outliers(high => 6)")
    assert collect_sorted(named_args_df) == collect_sorted(
        reports.delivery_outliers(spark, odd_landing, high=6)
    )


def test_days_to_deliver_accepts_literal_ids(spark, landing, settings):
    # A literal ID is pushed down as a scan filter, so Spark cross joins the single matching row.
    settings({"spark.sql.crossJoin.enabled": "true"})
    shipment = {
        "shipment_id": 7,
        "created_at": "2025-01-01 23:59",
        "delivered_at": "2025-01-02 00:01",
    }
    publish_days_to_deliver(spark, landing(shipments=[shipment]))
    result_df = spark.sql(
        "SELECT days_to_deliver(7), days_to_deliver(8), days_to_deliver(NULL)"
    )
    assert collect_sorted(result_df) == [(1, None, None)]


@pytest.mark.parametrize("stopped_table", ["activity", "report"])
def test_monthly_refresh_recovers_from_crash_with_different_increments(
    spark, odd_landing, tmp_path, stop_at, stopped_table
):
    tables = dict(Landing(spark, odd_landing))
    initial_tables = tables | {
        "customer_orders": tables["customer_orders"].filter("order_id <= 20")
    }
    plans.refresh_monthly_performance(spark, initial_tables, tmp_path, increments=1)
    stop_at(f"{tmp_path}/{stopped_table}")
    with pytest.raises(SimulatedCrash):
        plans.refresh_monthly_performance(spark, tables, tmp_path, increments=5)
    for _ in range(2):
        report_df = plans.refresh_monthly_performance(spark, tables, tmp_path)
    assert_matches_sql(
        report_df, plain_sql(plans.refresh_monthly_performance), odd_landing
    )


def test_monthly_refresh_resumes_after_compaction_and_retention(
    spark, odd_landing, tmp_path
):
    tables = dict(Landing(spark, odd_landing))
    initial_tables = tables | {
        "customer_orders": tables["customer_orders"].filter("order_id <= 100")
    }
    plans.refresh_monthly_performance(spark, initial_tables, tmp_path)
    MonthlySales(spark, tmp_path).activity.compact()
    for superseded_dir in (tmp_path / "activity").glob("*-append-*"):
        shutil.rmtree(superseded_dir)
    report_df = plans.refresh_monthly_performance(spark, tables, tmp_path, increments=1)
    assert_matches_sql(
        report_df, plain_sql(plans.refresh_monthly_performance), odd_landing
    )
    assert len(MonthlySales(spark, tmp_path).activity.live_versions()) == 2


def test_backdated_order_updates_only_its_month(spark, landing, tmp_path):
    landing_dir = landing(
        customer_orders=[
            order(month, created_at=f"2025-0{month}-05") for month in (1, 2, 3)
        ],
        orderitems=lines((1, 1, 1, "10"), (2, 1, 1, "20"), (4, 1, 1, "5")),
    )
    plans.refresh_monthly_performance(spark, landing_dir, tmp_path, increments=1)
    write_delivery_file(
        landing_dir, "customer_orders", [order(4, created_at="2025-02-20")]
    )
    report_df = plans.refresh_monthly_performance(spark, landing_dir, tmp_path)
    assert collect_sorted(report_df) == [
        ("2025-01", 1, 10, 1, 0),
        ("2025-02", 2, 25, 1, 1),
    ]
    sales = MonthlySales(spark, tmp_path)
    assert sales.position() == "4" and list(
        sales.activity.folders(sales.activity.versions.newest())
    ) == ["2025-02"]


def test_sales_facts_overwrites_only_requested_month_partition(
    spark, landing, tmp_path
):
    orders = [order(1, created_at="2025-01-05"), order(2, created_at="2025-02-05")]
    for _ in range(2):
        initial_dir = landing(
            customer_orders=orders, orderitems=lines((1, 1, 1, "10"), (2, 1, 1, "20"))
        )
        plans.write_sales_facts(spark, initial_dir, tmp_path)
    corrected_dir = landing(
        customer_orders=orders, orderitems=lines((1, 1, 1, "11"), (2, 1, 1, "22"))
    )
    facts_df = plans.write_sales_facts(
        spark, corrected_dir, tmp_path, months=["2025-02"]
    )
    assert collect_sorted(facts_df, "sales_month", "line_amount") == [
        ("2025-01", 10),
        ("2025-02", 22),
    ]
    assert len(open_sales_facts(spark, tmp_path).read(["2025-01"]).inputFiles()) == 1
