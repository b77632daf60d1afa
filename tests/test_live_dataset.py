"""Tests that loads, inserts, updates, merges and CLI commands modify one stored dataset and are visible to SQL."""

from collections import Counter

import pytest

from orderloom import loading, plans, reports
from orderloom.cli import main
from orderloom.loading.dataset import load_tables, open_dataset, open_quarantine
from orderloom.loading.statements import insert, update
from orderloom.model import TABLES
from orderloom.plans.archive import ARCHIVE, REMAINDER, open_split
from orderloom.plans.catalog import publish_all
from orderloom.plans.customer_merge import merged_folder
from orderloom.sources.landing import Landing, row_number_column
from tests.compare import sort_rows, collect_sorted
from tests.conftest import SimulatedCrash
from tests.landings import customer, master_data_entry, lines, order, product

DAY = "2025-01-10"


def count(write_id, quantity, product_id=1):
    base_row = {"product_id": product_id, "warehouse_id": 2, "reorder_threshold": 5}
    return {**base_row, "write_id": write_id, "quantity_on_hand": quantity}


def review(write_id, review_id, rating, customer_id=1, product_id=1):
    ids = {
        "write_id": write_id,
        "batch_id": 1,
        "review_id": review_id,
        "customer_id": customer_id,
    }
    return {
        **ids,
        "product_id": product_id,
        "rating": rating,
        "created_at": DAY,
        "updated_at": DAY,
    }


def minimal_dataset_rows() -> dict:
    """Return a minimal set of valid rows for most tables. Names and contact details are synthetic."""
    employee = {
        name: value for name, value in customer(9).items() if name != "customer_id"
    }
    shipment = {
        "shipment_id": 1,
        "order_id": 1,
        "warehouse_id": 2,
        "current_status": "Delivered",
        "created_at": DAY,
    }
    return {
        "master_data": [
            master_data_entry("employees", 1, **employee, team_id=3),
            master_data_entry(
                "warehouses", 2, warehouse_name="North", postal_code="01001"
            ),
            master_data_entry(
                "teams", 3, team_name="Counter", team_type="Sales", postal_code="01001"
            ),
            master_data_entry(
                "locations", 4, postal_code="01001", city="Ashby", state="Berlin"
            ),
            master_data_entry("prod_department", 5, department_name="Lamps"),
            master_data_entry("order_status", 6, status_name="Delivered"),
            master_data_entry("shipment_status", 7, status_name="Delivered"),
        ],
        "customers": [customer(1)],
        "products": [product(n, department_id=5) for n in (1, 2, 3)],
        "customer_orders": [order(1)],
        "orderitems": lines((1, 1, 1, "10")),
        "shipments": [shipment],
        "inventory": [count(1, 9)],
        "reviews": [review(1, 1, 2)],
    }


def test_sql_and_reports_reflect_all_write_operations(spark, landing, tmp_path):
    def run_query(query):
        return collect_sorted(spark.sql(query))

    dataset = load_tables(
        spark, Landing(spark, landing(**minimal_dataset_rows())), tmp_path
    )
    publish_all(spark, dataset)
    columns = TABLES["orderitems"].columns
    insert(dataset, "orderitems", spark.createDataFrame([(2, 1, 2, 1, "20")], columns))
    assert run_query("SELECT monthly_revenue FROM view_monthly_performance") == [(30,)]
    update(
        dataset,
        "orderitems",
        spark.createDataFrame([(2, 2, 1)], ["orderitem_id", "quantity", "step"]),
        "step",
    )
    assert run_query("SELECT total_revenue FROM view_teams_leaderboard") == [(50,)]

    spark.createDataFrame(
        [(3, 1, 3, 1, "1"), (4, 77, 3, 1, "1")], columns
    ).write.parquet(f"{tmp_path}/new")
    main(["insert", str(tmp_path), "orderitems", f"{tmp_path}/new"], spark)
    assert run_query("SELECT total_revenue FROM view_department_sales") == [(50,)]
    main(
        ["insert", str(tmp_path), "orderitems", f"{tmp_path}/new", "--by", "order_id"],
        spark,
    )
    spark.createDataFrame(
        [(5, "Lights", 1)], ["entry_id", "department_name", "n"]
    ).write.parquet(f"{tmp_path}/names")
    main(
        [
            "update",
            str(tmp_path),
            "prod_department",
            f"{tmp_path}/names",
            "--sequence",
            "n",
        ],
        spark,
    )
    assert run_query(
        "SELECT department_name, total_revenue FROM view_department_sales"
    ) == [("Lights", 51)]

    incremental_dir = landing(
        shipment_updates=[
            {"update_id": 1, "shipment_id": 1, "delivered_at": "2025-01-17"}
        ],
        inventory=[count(2, 1), count(3, 4, product_id=2), count(4, 0, product_id=77)],
        reviews=[
            review(2, 8, 5),
            review(3, 9, 4, product_id=2),
            review(4, 10, 1, customer_id=77),
        ],
    )
    for job in (
        loading.apply_delivery_updates,
        loading.upsert_inventory,
        loading.upsert_reviews,
    ):
        job(spark, incremental_dir, tmp_path)
    assert run_query("SELECT order_id, delivery_time FROM delivery_outliers()") == [
        (1, 7)
    ]
    assert run_query("SELECT review_id, rating FROM orderloom_reviews") == [
        (1, 5),
        (9, 4),
    ]
    assert collect_sorted(
        reports.low_stock(spark, open_dataset(spark, tmp_path)), "shortage_amount"
    ) == [(1,), (4,)]
    assert dataset["inventory"].count() == 2


def test_root_causes_match_brute_force_quarantine_traversal(
    spark, odd_landing, tmp_path
):
    result_df = loading.rejection_root_causes(spark, odd_landing, tmp_path)
    source_rows = {
        name: df.collect() for name, df in Landing(spark, odd_landing).items()
    }
    rejected = {
        (name, row[row_number_column(name)]): row
        for name in TABLES
        for row in open_quarantine(spark, tmp_path, name).read().collect()
    }

    def find_parents(row, field):
        key_col = TABLES[field.parent].primary_key[0]
        row_number_col = row_number_column(field.parent)
        return [
            (field.parent, parent_row[row_number_col])
            for parent_row in source_rows[field.parent]
            if parent_row[key_col] == row[field.name]
        ]

    def get_ordered_quantity(row):
        return next(
            (
                line.quantity
                for line in source_rows["orderitems"]
                if line.orderitem_id == row.orderitem_id
            ),
            1e10,
        )

    root_causes = {}
    for (name, row_number), row in rejected.items():
        parent_matches = [
            find_parents(row, field)
            for field in TABLES[name].foreign_keys
            if row[field.name] is not None
        ]
        is_over_quantity = (
            name == "returnitems"
            and row.quantity is not None
            and row.quantity > get_ordered_quantity(row)
        )
        is_root = (
            is_over_quantity
            or [] in parent_matches
            or any(not rule.startswith("foreign_key") for rule in row.rules)
        )
        rejected_parents = [
            parent
            for matches in parent_matches
            if set(matches) <= rejected.keys()
            for parent in matches
        ]
        root_causes[name, row_number] = {(name, row_number)} if is_root else set()
        root_causes[name, row_number].update(
            *(root_causes[parent] for parent in rejected_parents)
        )

    expected = []
    for root in Counter(
        root for row, causes in root_causes.items() for root in causes - {row}
    ):
        blocked = [row for row, causes in root_causes.items() if root in causes - {row}]
        revenue = sum(
            rejected[row].quantity * rejected[row].unit_price
            for row in blocked
            if row[0] == "orderitems"
        )
        order_count = sum(row[0] == "customer_orders" for row in blocked)
        sole_cause_count = sum(root_causes[row] == {root} for row in blocked)
        expected.append((*root, len(blocked), order_count, revenue, sole_cause_count))
    assert collect_sorted(result_df) == sort_rows(expected) and len(expected) > 20


def test_customer_merge_reassigns_orders_and_reviews_and_is_idempotent(
    spark, landing, tmp_path, stop_at
):
    landing_dir = landing(
        customers=[customer(1), customer(2, email=" C1@shop.example"), customer(3)],
        customer_orders=[order(1, 1), order(2, 2), order(3, 77)],
        reviews=[
            review(1, 1, 5),
            review(2, 2, 1, 2),
            review(3, 2, 3, 2),
            review(4, 4, 4, 2, 2),
            review(5, 5, 5, None),
        ],
    )
    assert collect_sorted(plans.merge_customers(spark, landing_dir, tmp_path)) == [
        (1, 1, 2, 1, 2, 1, 7),
        (3, 0, 0, 0, 0, 0, 0),
    ]
    first_merge_dir = merged_folder(spark, tmp_path)
    for name, write_id in [("dropped_reviews", 1), ("incomplete_reviews", 5)]:
        assert collect_sorted(
            spark.read.parquet(f"{first_merge_dir}/{name}.parquet"), "write_id"
        ) == [(write_id,)]

    stop_at("merged")
    with pytest.raises(SimulatedCrash):
        plans.merge_customers(spark, first_merge_dir, tmp_path)
    assert merged_folder(spark, tmp_path) == first_merge_dir
    plans.merge_customers(spark, first_merge_dir, tmp_path)
    for name in ("customers", "customer_orders", "reviews"):
        assert collect_sorted(
            Landing(spark, merged_folder(spark, tmp_path))[name]
        ) == collect_sorted(Landing(spark, first_merge_dir)[name])


def test_linked_orders_are_only_archived_together(spark, landing, tmp_path):
    returns = [
        {"return_id": n, "order_id": n, "return_status": "Refunded"} for n in (1, 2, 4)
    ]
    return_items = [
        {"write_id": n, "return_id": n, "orderitem_id": n + 1} for n in (1, 2, 4, 4)
    ]
    landing_dir = landing(
        customer_orders=[
            *[order(n, created_at="2024-12-31 23:59") for n in range(1, 6)],
            order(6),
        ],
        orderitems=lines(*[(n, 1, 1, "5") for n in range(1, 7)]),
        payments=[{"payment_id": 1, "order_id": 3, "current_status": "Unpaid"}],
        order_returns=returns,
        returnitems=return_items,
    )
    assert collect_sorted(plans.archive_orders(spark, landing_dir, tmp_path)) == [
        *[("customer_orders", 4), ("customer_orders", 5), ("order_returns", 4)],
        *[("orderitems", 4), ("orderitems", 5), ("returnitems", 4)],
    ]
    archive, remainder = (
        open_split(spark, tmp_path, split) for split in (ARCHIVE, REMAINDER)
    )
    for name, archived_df in archive.items():
        assert collect_sorted(archived_df.union(remainder[name])) == collect_sorted(
            Landing(spark, landing_dir)[name].distinct()
        )
