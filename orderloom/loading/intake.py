"""Incremental writes to a loaded dataset: insert new orders and update existing rows.

Each job loads a dataset and then modifies it. All writes are tagged with the job's ``run_id``, so an interrupted run
resumes where it stopped when restarted with the same id. A new id starts from scratch.
"""

from __future__ import annotations

from collections import ChainMap
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from orderloom.facts import without_copies
from orderloom.functions.times import start_of_day
from orderloom.loading.dataset import load_tables, open_quarantine
from orderloom.loading.statements import insert_each, update_each
from orderloom.loading.upserts import REVIEW_CONTENT_COLUMNS
from orderloom.operators.combine import union_labelled
from orderloom.operators.id_sets import IdSet
from orderloom.session import Step, run_concurrently
from orderloom.sources.landing import Source, Tables, open_tables
from orderloom.sources.scratch import output_folder
from orderloom.sources.stored import StoredDataset

# Default cutoff: orders created on or after this date are treated as new.
NEW_ORDERS_SINCE = date(2025, 7, 1)
FIRST_RUN_ID = "first"

ORDER_CHILD_TABLES = ("orderitems", "payments", "shipments")
UPDATED_TABLES = ("shipments", "reviews", "inventory")


def take_in_orders(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    since: date = NEW_ORDERS_SINCE,
    run_id: str = FIRST_RUN_ID,
) -> DataFrame:
    """Load the orders created before ``since``, then insert each newer order with its items, payments and shipments.

    Each order issues one validated insert per table, header first. Returns every insert with its outcome:
    'stored', 'invalid' or 'duplicate'.
    """
    base_tables, new_tables = split_new_orders(open_tables(spark, source), since)
    dataset = load_tables(
        spark, base_tables, output_folder(spark, output_dir), run_id, ORDER_CHILD_TABLES
    )
    return insert_orders(dataset, new_tables, f"{run_id}.inserted")


def update_dataset(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_id: str = FIRST_RUN_ID,
) -> DataFrame:
    """Load the dataset, then apply delivery updates, review edits and stock recounts while enforcing its constraints.

    Returns every statement with its outcome: 'applied', 'superseded' by a later one, 'refused', or 'no_row'.
    """
    tables = open_tables(spark, source)
    output_dir = output_folder(spark, output_dir)
    dataset = load_tables(spark, tables, output_dir, run_id, UPDATED_TABLES)
    return apply_corrections(
        dataset, tables["shipment_updates"], output_dir, f"{run_id}.updated"
    )


def split_new_orders(tables: Tables, since: date) -> tuple[Tables, Tables]:
    """Split off the orders created on or after ``since`` and their child rows. Returns ``(base_tables, new_tables)``."""
    orders = tables["customer_orders"]
    is_new = col("created_at") >= start_of_day(since)
    base_tables = {"customer_orders": orders.filter(~is_new | isnull("created_at"))}
    new_tables = {"customer_orders": orders.filter(is_new)}
    new_ids = IdSet(new_tables["customer_orders"].select("order_id"))
    for name in ORDER_CHILD_TABLES:
        base_tables[name] = new_ids.without(tables[name], "order_id")
        new_tables[name] = without_copies(
            new_ids.within(tables[name], "order_id"), name
        )
    return ChainMap(base_tables, tables), new_tables


def insert_orders(
    dataset: StoredDataset, new_tables: Tables, tag: str | None = None
) -> DataFrame:
    """Insert orders and their child rows. Returns ``(order_id, table_name, row_count, outcome)`` per statement."""

    def build_insert_step(name: str, dependencies: tuple[str, ...] = ()) -> Step:
        return Step(
            partial(insert_each, dataset, name, new_tables[name], "order_id", tag),
            dependencies,
        )

    steps = {"customer_orders": build_insert_step("customer_orders")}
    steps |= {
        name: build_insert_step(name, dependencies=("customer_orders",))
        for name in ORDER_CHILD_TABLES
    }
    outcomes = union_labelled("table_name", run_concurrently(dataset.spark, steps))
    return outcomes.select(
        col("statement_id").alias("order_id"), "table_name", "row_count", "outcome"
    )


def apply_corrections(
    dataset: StoredDataset,
    delivery_updates: DataFrame,
    output_dir: str,
    tag: str | None = None,
) -> DataFrame:
    """Apply the delivery updates, and replay quarantined reviews as updates and quarantined stock counts as upserts."""
    edits, recounts = (
        open_quarantine(dataset.spark, output_dir, name).read()
        for name in ("reviews", "inventory")
    )

    def build_update_step(
        name: str, statements: DataFrame, sequence: str, upsert: bool = False
    ) -> Step:
        return Step(
            partial(
                update_each, dataset, name, statements, sequence, upsert=upsert, tag=tag
            )
        )

    steps = {
        "shipments": build_update_step(
            "shipments", delivery_updates.drop("issued_at"), "update_id"
        ),
        "reviews": build_update_step(
            "reviews",
            edits.select("write_id", "review_id", *REVIEW_CONTENT_COLUMNS),
            "write_id",
        ),
        "inventory": build_update_step(
            "inventory", recounts.drop("rules"), "write_id", upsert=True
        ),
    }
    return union_labelled("table_name", run_concurrently(dataset.spark, steps))
