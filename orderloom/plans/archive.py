"""Archive old, closed orders together with their dependent records."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from orderloom import facts
from orderloom.functions.times import start_of_day
from orderloom.operators.combine import join_summary, union_labelled
from orderloom.operators.components import component_leaders
from orderloom.session import Step, run_concurrently
from orderloom.sources.folders import VersionedFolder
from orderloom.sources.landing import (
    Source,
    Tables,
    open_tables,
    row_number_column,
    row_schema,
)
from orderloom.sources.scratch import materialize, output_folder

ARCHIVE, REMAINDER = "archive", "remainder"
_ORDER_TABLES = (
    "customer_orders",
    "orderitems",
    "payments",
    "shipments",
    "order_returns",
)


def archive_orders(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    before: date = date(2025, 1, 1),
) -> DataFrame:
    """Partition orders, lines, payments, shipments and returns into archive and remainder; return archived row ids.

    An order is eligible if it predates ``before``, is delivered or cancelled, and has no unpaid payments or open
    returns. A return that references another order's line links the two orders. Linked orders are only archived
    together, preserving referential integrity within each partition. All tables are published atomically in one new
    folder, so an interrupted run never exposes partial output.
    """
    tables = open_tables(spark, source)
    output_dir = output_folder(spark, output_dir)
    return_lines = materialize(_return_lines_with_orders(tables))
    archivable_orders = materialize(
        _orders_to_archive(tables, return_lines, before).withColumn(
            "place", lit(ARCHIVE)
        )
    )
    deduplicated_tables = {
        name: facts.without_copies(tables[name], name) for name in _ORDER_TABLES
    }
    deduplicated_tables["returnitems"] = return_lines.withColumn(
        "order_id", coalesce("of_return", "of_line")
    )

    def write_table(path: str, name: str) -> None:
        labelled = (
            deduplicated_tables[name]
            .join(archivable_orders, "order_id", "left")
            .fillna({"place": REMAINDER})
        )
        labelled.select(*tables[name].columns, "place").write.partitionBy(
            "place"
        ).parquet(f"{path}/{name}")

    def write_all_tables(path: str) -> None:
        run_concurrently(
            spark,
            {
                name: Step(partial(write_table, path, name))
                for name in deduplicated_tables
            },
        )

    VersionedFolder(spark, f"{output_dir}/split").publish(write_all_tables, "split")
    archived_tables = open_split(spark, output_dir, ARCHIVE).items()
    archived_ids = {
        name: df.select(row_number_column(name)).toDF("row_id")
        for name, df in archived_tables
    }
    return union_labelled("table_name", archived_ids)


def open_split(spark: SparkSession, output_dir: str, partition: str) -> Tables:
    """Read the 'archive' or 'remainder' partition of all six tables from the latest published version."""
    versioned_folder = VersionedFolder(spark, f"{output_dir}/split")
    if not (latest_version := versioned_folder.newest()):
        raise FileNotFoundError(f"nothing has been archived in {output_dir}")

    def read_table(name: str) -> DataFrame:
        df = spark.read.schema(row_schema(name).add("place", "string")).parquet(
            f"{versioned_folder.path_of(latest_version)}/{name}"
        )
        return df.filter(col("place") == partition).drop("place")

    return {name: read_table(name) for name in (*_ORDER_TABLES, "returnitems")}


def _return_lines_with_orders(tables: Tables) -> DataFrame:
    """Add the order ids of each returned line's return (``of_return``) and order line (``of_line``), where known."""
    returns = tables["order_returns"].select(
        "return_id", col("order_id").alias("of_return")
    )
    order_lines = tables["orderitems"].select(
        "orderitem_id", col("order_id").alias("of_line")
    )
    return_lines = facts.without_copies(tables["returnitems"], "returnitems")
    return return_lines.join(returns, "return_id", "left").join(
        order_lines, "orderitem_id", "left"
    )


def _orders_to_archive(
    tables: Tables, return_lines: DataFrame, before: date
) -> DataFrame:
    is_candidate = (col("created_at") < start_of_day(before)) & facts.has_status(
        facts.DELIVERED, facts.CANCELLED
    )
    unpaid = tables["payments"].filter(facts.has_status(facts.UNPAID))
    open_returns = tables["order_returns"].filter(
        ~col("return_status").isin(facts.REFUNDED, facts.REJECTED)
    )
    unsettled_orders = (
        unpaid.select("order_id").union(open_returns.select("order_id")).distinct()
    )
    candidate_orders = tables["customer_orders"].filter(is_candidate).select("order_id")
    eligible_orders = materialize(
        candidate_orders.join(unsettled_orders, "order_id", "left_anti")
    )

    linked_orders = component_leaders(return_lines.select("of_return", "of_line")).toDF(
        "order_id", "group"
    )
    ineligible_groups = (
        linked_orders.join(eligible_orders, "order_id", "left_anti")
        .select("group")
        .distinct()
    )
    return eligible_orders.join(
        join_summary(linked_orders, ineligible_groups, "group"), "order_id", "left_anti"
    )
