"""Tests for loads, inserts, updates and merges: stored rows, rejected rows and recovery after a failure."""

from datetime import datetime

import pytest
from pyspark.sql.functions import array_contains, lit

from orderloom import integrity, loading
from orderloom.loading.batches import BatchedTable
from orderloom.loading.conform import fill_defaults
from orderloom.loading.dataset import open_dataset, open_quarantine
from orderloom.loading.deliveries import open_rejected_updates
from orderloom.loading.statements import (
    ConstraintViolationError,
    insert,
    insert_each,
    open_statement_log,
    update,
    update_each,
)
from orderloom.model import TABLES
from orderloom.operators.keyed import BLOCK_IDS
from orderloom.plain_sql import plain_sql
from orderloom.sources.landing import Landing, row_schema
from orderloom.sources.stored import StoredDataset, StoredTable
from tests.brute_force import group_by_key
from tests.compare import assert_matches_sql, collect_sorted
from tests.conftest import SimulatedCrash
from tests.landings import customer, write_delivery_file, product, read_rows


@pytest.fixture(scope="module")
def loaded(spark, odd_landing, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("loaded"))
    loading.load_dataset(spark, odd_landing, output_dir)
    return output_dir


@pytest.mark.parametrize(
    "check", [name for name in integrity.__all__ if name.startswith("check_")]
)
def test_loaded_tables_pass_integrity_checks(spark, odd_landing, loaded, check):
    assert not getattr(integrity, check)(spark, odd_landing).isEmpty()
    assert getattr(integrity, check)(spark, open_dataset(spark, loaded)).collect() == []


def test_quarantine_preserves_raw_values_and_violated_rules(spark, loaded):
    locations = collect_sorted(
        open_quarantine(spark, loaded, "locations").read(), "postal_code", "rules"
    )
    assert locations == [
        ("01001", ["primary_key"]),
        ("010011", ["length:postal_code"]),
        ("01005", ["enum:state"]),
        ("01006", ["not_null:state"]),
        (None, ["enum:state", "not_null:postal_code"]),
    ]
    malformed_df = (
        open_quarantine(spark, loaded, "inventory")
        .read()
        .filter(array_contains("rules", "type:updated_at"))
    )
    assert malformed_df.count() == malformed_df.dropna(subset="updated_at").count() > 0


def test_write_dataset_overwrites_existing_data(spark, landing, tmp_path):
    loading.write_dataset(
        spark, landing(customers=[customer(1), customer(2)]), tmp_path
    )
    loading.write_dataset(spark, landing(customers=[customer(3, address="")]), tmp_path)
    customers_df = open_dataset(spark, tmp_path)["customers"]
    assert collect_sorted(customers_df, "customer_id", "address", "postal_code") == [
        (3, "", None)
    ]


def simulate_sequential_inserts(landing_dir, table_name):
    """Simulate inserting batches in order. Return each batch's row count and outcome, and the stored write IDs."""
    parent_rows = {
        table: {
            row[TABLES[table].columns[0]]: row for row in read_rows(landing_dir, table)
        }
        for table in ("customers", "products", "order_returns", "orderitems")
    }

    def exceeds_ordered_quantity(row):
        order_item = parent_rows["orderitems"].get(row.get("orderitem_id"))
        return (
            order_item is not None
            and row["quantity"] is not None
            and row["quantity"] > order_item["quantity"]
        )

    def is_valid(row):
        if any(
            value is None
            for column, value in row.items()
            if column not in ("review_comment", "reason")
        ):
            return False
        if table_name == "returnitems":
            parents_exist = (
                row["return_id"] in parent_rows["order_returns"]
                and row["orderitem_id"] in parent_rows["orderitems"]
            )
            return parents_exist and len(row["reason"] or "") <= 200
        parents_exist = (
            row["customer_id"] in parent_rows["customers"]
            and row["product_id"] in parent_rows["products"]
        )
        return (
            parents_exist
            and 1 <= row["rating"] <= 5
            and len((row["review_comment"] or "").encode()) <= 65_535
        )

    def get_unique_keys(row):
        if table_name == "returnitems":
            return [(row["return_id"], row["orderitem_id"])]
        return [row["review_id"], (row["customer_id"], row["product_id"])]

    writes = {
        row["write_id"]: row for row in read_rows(landing_dir, table_name)
    }.values()
    outcomes = []
    stored_write_ids = []
    existing_keys = set()
    for batch_id, rows in sorted(
        group_by_key((row["batch_id"], row) for row in writes).items()
    ):
        batch_keys = [key for row in rows for key in get_unique_keys(row)]
        if any(map(exceeds_ordered_quantity, rows)):
            outcome = "over_quantity"
        elif not all(map(is_valid, rows)):
            outcome = "invalid"
        elif len(set(batch_keys) - existing_keys) < len(batch_keys):
            outcome = "duplicate"
        else:
            outcome = "stored"
            existing_keys.update(batch_keys)
            stored_write_ids += [(row["write_id"],) for row in rows]
        outcomes.append((batch_id, len(rows), outcome))
    return outcomes, sorted(stored_write_ids)


BATCH_JOBS = {
    "reviews": loading.insert_review_batches,
    "returnitems": loading.insert_return_batches,
}


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_outcomes_match_sequential_inserts(spark, samples, name):
    result_df = BATCH_JOBS[name](spark, samples / "sf0.1")
    assert (
        collect_sorted(result_df, "batch_id", "row_count", "outcome")
        == simulate_sequential_inserts(samples / "sf0.1", name)[0]
    )
    if name == "returnitems":
        assert collect_sorted(
            result_df.select("outcome", "sql_state").dropna().distinct()
        ) == [("over_quantity", "45000")]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_inserts_are_atomic_and_idempotent_across_partial_runs(
    spark, odd_landing, tmp_path, stop_at, name
):
    tables = dict(Landing(spark, odd_landing))
    # The first runs receive partial batches and miss entire batches that come earlier in the insert order.
    stop_at(f"tables/{name}")
    with pytest.raises(SimulatedCrash):
        BATCH_JOBS[name](
            spark,
            tables | {name: tables[name].filter("batch_id < 70 AND write_id % 3 > 0")},
            tmp_path,
        )
    BATCH_JOBS[name](
        spark,
        tables | {name: tables[name].filter("batch_id > 40 AND batch_id % 5 > 0")},
        tmp_path,
    )
    for _ in range(2):
        result_df = BATCH_JOBS[name](spark, tables, tmp_path)

    expected_outcomes, expected_write_ids = simulate_sequential_inserts(
        odd_landing, name
    )
    target = BatchedTable(spark, tmp_path, name)
    assert (
        collect_sorted(result_df, "batch_id", "row_count", "outcome")
        == expected_outcomes
    )
    assert collect_sorted(target.stored.read(), "write_id") == expected_write_ids
    batches_with_violations = collect_sorted(
        target.refused().dropna(subset="rules").select("batch_id").distinct()
    )
    assert batches_with_violations == [
        (batch_id,) for batch_id, _, outcome in expected_outcomes if outcome != "stored"
    ]


def review(batch_id, review_id, rating=5):
    day = "2025-01-01"
    write_id = 10 * batch_id + review_id
    values = (review_id, 1, review_id, rating, None, day, day, batch_id, write_id)
    return dict(zip(row_schema("reviews").names, values))


def test_late_row_can_roll_back_its_batch_without_rewriting_older_blocks(
    spark, landing, tmp_path
):
    first_batch = BLOCK_IDS
    second_batch = BLOCK_IDS + 1
    reviews = [
        review(1, 4),
        review(first_batch, 1),
        review(second_batch, 1),
        review(second_batch, 3),
    ]
    landing_dir = landing(
        customers=[customer(1)],
        products=[product(n) for n in range(1, 5)],
        reviews=reviews,
    )
    outcomes_df = loading.insert_review_batches(spark, landing_dir, tmp_path)
    assert collect_sorted(outcomes_df) == [
        (1, 1, "stored"),
        (first_batch, 1, "stored"),
        (second_batch, 2, "duplicate"),
    ]
    stored_table = BatchedTable(spark, tmp_path, "reviews").stored
    oldest_block = stored_table.pieces()["0"]

    write_delivery_file(landing_dir, "reviews", [review(first_batch, 2, rating=9)])
    outcomes_df = loading.insert_review_batches(spark, landing_dir, tmp_path)
    assert collect_sorted(outcomes_df) == [
        (1, 1, "stored"),
        (first_batch, 2, "invalid"),
        (second_batch, 2, "stored"),
    ]
    assert collect_sorted(stored_table.read(), "review_id", "batch_id") == [
        (1, second_batch),
        (3, second_batch),
        (4, 1),
    ]
    assert stored_table.pieces()["0"] == oldest_block


def test_rejected_batch_does_not_reserve_keys(spark, landing):
    landing_dir = landing(
        customers=[customer(1)],
        products=[product(n) for n in range(1, 5)],
        reviews=[
            review(1, 1, rating=6),
            *[review(*ids) for ids in [(2, 1), (3, 1), (3, 2), (4, 2), (4, 3), (5, 3)]],
        ],
    )
    outcomes = [
        outcome
        for _, _, outcome in collect_sorted(
            loading.insert_review_batches(spark, landing_dir)
        )
    ]
    assert outcomes == ["invalid", "stored", "duplicate", "stored", "duplicate"]


@pytest.mark.parametrize(
    ("job", "name"),
    [(loading.upsert_inventory, "inventory"), (loading.upsert_reviews, "reviews")],
)
def test_overlapping_upserts_match_single_upsert(
    spark, odd_landing, tmp_path, job, name
):
    writes_df = Landing(spark, odd_landing)[name]
    for predicate in ("write_id > 120", "write_id < 70", "write_id > 50"):
        merged_df = job(spark, {name: writes_df.filter(predicate)}, tmp_path)
    assert_matches_sql(merged_df, plain_sql(job), odd_landing)
    rejected_ids = collect_sorted(
        StoredTable(
            spark, f"{tmp_path}/refused_writes/{name}", row_schema(name)
        ).read(),
        "write_id",
    )
    assert len(rejected_ids) == len(set(rejected_ids)) > 0


def test_delivery_updates_only_modify_delivered_at(spark, odd_landing, tmp_path):
    for _ in range(2):
        loading.apply_delivery_updates(spark, odd_landing, tmp_path)
    other_columns = [
        name for name in TABLES["shipments"].columns if name != "delivered_at"
    ]
    stored_df = open_dataset(spark, tmp_path)["shipments"]
    source_df = Landing(spark, odd_landing)["shipments"]
    assert collect_sorted(stored_df, *other_columns) == collect_sorted(
        source_df, *other_columns
    )
    rejected = dict(
        collect_sorted(
            open_rejected_updates(spark, tmp_path).read(), "update_id", "delivered_at"
        )
    )
    assert "2025-02-30" in rejected.values() and None not in rejected.values()


def test_dry_run_writes_only_violations(spark, odd_landing, tmp_path):
    integrity.validate_recent_reviews(spark, odd_landing, tmp_path)
    violations_df = StoredTable(
        spark, f"{tmp_path}/violations", "rule string, row_key string"
    ).read()
    assert ("not_null:review_id", "null") in collect_sorted(violations_df)
    assert [path.name for path in tmp_path.iterdir()] == ["violations"]


def test_defaults_apply_only_to_omitted_columns(spark):
    input_df = spark.createDataFrame([(1, 2, None, 5)], TABLES["inventory"].schema[:4])
    assert collect_sorted(fill_defaults(input_df, TABLES["inventory"])) == [
        (1, 2, None, 5, None)
    ]
    assert collect_sorted(
        fill_defaults(input_df.drop("quantity_on_hand"), TABLES["inventory"])
    ) == [(1, 2, 0, 5, None)]


@pytest.fixture
def shop(spark, tmp_path):
    """Create a stored dataset with two warehouses, a product, an order line of three units and a return."""
    dataset = StoredDataset(spark, tmp_path)
    rows_by_table = {
        "warehouses": [(1, "North", None, None), (2, "South", None, None)],
        "products": [(1, "lamp", 1, None)],
        "orderitems": [(1, 1, 1, 3, None)],
        "order_returns": [(1, 1, 1, None, None, None, None)],
    }
    for name, rows in rows_by_table.items():
        dataset.table(name).replace(
            spark.createDataFrame(rows, TABLES[name].schema).coalesce(1)
        )
    return dataset


def test_insert_casts_types_and_fills_defaults(spark, shop):
    insert(
        shop,
        "locations",
        spark.createDataFrame(
            [("Berlin", 1067, "Ashby")], ["state", "postal_code", "city"]
        ),
    )
    columns = ["product_id", "warehouse_id", "reorder_threshold", "updated_at"]
    inventory_df = spark.createDataFrame([(1, "2", 5, "2025-03-01")], columns)
    for _ in range(2):
        insert(shop, "inventory", inventory_df, tag="first-count")
    assert collect_sorted(shop["locations"]) == [("1067", "Ashby", "Berlin")]
    assert collect_sorted(shop["inventory"]) == [(1, 2, 0, 5, datetime(2025, 3, 1))]


def test_any_violation_rejects_entire_insert(spark, shop):
    input_rows = [("3", "West"), ("2", "East"), ("4", "NÖRTH"), ("five", "Far")]
    batch_df = spark.createDataFrame(input_rows, ["entry_id", "warehouse_name"])
    with pytest.raises(ConstraintViolationError) as exc_info:
        insert(shop, "warehouses", batch_df)
    expected_violations = [
        ("primary_key", "2"),
        ("type:entry_id", "null"),
        ("unique:warehouse_name", "4"),
    ]
    assert collect_sorted(exc_info.value.violations) == expected_violations
    assert exc_info.value.sql_state == "23000" and shop["warehouses"].count() == 2
    with pytest.raises(ValueError, match="no column colour"):
        insert(shop, "warehouses", batch_df.withColumn("colour", lit("red")))


def test_return_quantity_limit_is_enforced_only_on_insert(spark, shop):
    return_item_df = spark.createDataFrame(
        [(1, 1, 4)], ["return_id", "orderitem_id", "quantity"]
    )
    with pytest.raises(ConstraintViolationError) as exc_info:
        insert(shop, "returnitems", return_item_df)
    assert exc_info.value.sql_state == "45000"
    insert(shop, "returnitems", return_item_df.withColumn("quantity", lit(3)))
    update(
        shop, "returnitems", return_item_df.withColumn("step", lit(1)), sequence="step"
    )
    assert collect_sorted(shop["returnitems"]) == [(1, 1, 4, None)]


def test_update_applies_latest_change_and_enforces_constraints(spark, shop):
    columns = ["entry_id", "warehouse_name", "step"]
    update(
        shop,
        "warehouses",
        spark.createDataFrame(
            [(1, "Dock", 2), (1, "Yard", 1), (9, "Shed", 3)], columns
        ),
        "step",
    )
    with pytest.raises(ConstraintViolationError) as exc_info:
        change_df = spark.createDataFrame(
            [(2, "dock", 4, 7)], [*columns, "postal_code"]
        )
        update(shop, "warehouses", change_df, "step")
    assert exc_info.value.counts == {
        "unique:warehouse_name": 2,
        "foreign_key:postal_code": 1,
    }
    assert collect_sorted(shop["warehouses"], "entry_id", "warehouse_name") == [
        (1, "Dock"),
        (2, "South"),
    ]


def test_insert_each_stores_or_logs_each_statement_atomically(spark, shop):
    input_rows = [
        (1, "3", "West"),
        (1, "4", "nörth"),
        (2, "3", "West"),
        (3, "5", "WEST"),
        (4, "six", "Far"),
    ]
    input_df = spark.createDataFrame(input_rows, ["step", "entry_id", "warehouse_name"])
    for _ in range(2):
        outcomes_df = insert_each(
            shop, "warehouses", input_df, by="step", tag="openings"
        )
    assert collect_sorted(outcomes_df) == [
        (1, 2, "duplicate"),
        (2, 1, "stored"),
        (3, 1, "duplicate"),
        (4, 1, "invalid"),
    ]
    assert collect_sorted(shop["warehouses"], "entry_id", "warehouse_name") == [
        (1, "North"),
        (2, "South"),
        (3, "West"),
    ]
    invalid_row = (
        open_statement_log(shop, "warehouses")
        .read()
        .filter("outcome = 'invalid'")
        .first()
    )
    assert (
        invalid_row.rules == ["type:entry_id"]
        and '"entry_id":"six"' in invalid_row.offered
    )


@pytest.mark.parametrize(
    ("upsert", "unknown", "added"),
    [(False, "no_row", []), (True, "applied", [(9, "Shed")])],
)
def test_update_each_validates_statements_individually(
    spark, shop, upsert, unknown, added
):
    changes = [
        (1, 1, "Yard"),
        (2, 1, "Dock"),
        (2, 1, "Dock"),
        (3, 1, None),
        (4, 2, "DOCK"),
        (5, 9, "Shed"),
    ]
    statements_df = spark.createDataFrame(
        changes, ["step", "entry_id", "warehouse_name"]
    )
    outcomes_df = update_each(shop, "warehouses", statements_df, "step", upsert=upsert)
    assert collect_sorted(outcomes_df) == [
        (1, "superseded"),
        (2, "applied"),
        (3, "refused"),
        (4, "refused"),
        (5, unknown),
    ]
    assert collect_sorted(shop["warehouses"], "entry_id", "warehouse_name") == [
        (1, "Dock"),
        (2, "South"),
        *added,
    ]
    rejected_df = (
        open_statement_log(shop, "warehouses").read().filter("outcome = 'refused'")
    )
    assert collect_sorted(rejected_df, "rules") == [
        (["not_null:warehouse_name"],),
        (["unique:warehouse_name"],),
    ]
