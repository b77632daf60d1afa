"""Denormalized fact table of order lines for downstream reporting, partitioned by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom import facts
from orderloom.functions.money import TOTAL_TYPE, line_amount
from orderloom.functions.times import in_months, month_of
from orderloom.operators.keyed import prune_by_ids
from orderloom.sources.landing import Source, Tables, open_tables
from orderloom.sources.scratch import output_folder
from orderloom.sources.stored import StoredTable

SCHEMA = f"""
    orderitem_id bigint, order_id bigint, product_id bigint, quantity int, line_amount {TOTAL_TYPE},
    sales_month string, current_status string, customer_id bigint, employee_id bigint,
    customer_name string, department_name string, seller_postal_code string, team_name string
"""


def open_sales_facts(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the sales fact table. ``read(["2025-03"])`` scans only that month's partition."""
    return StoredTable(
        spark, f"{output_dir}/sales_facts", SCHEMA, partition_by="sales_month"
    )


def write_sales_facts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Write the lines of known orders with their customer, department, seller and team, and return the table.

    Unmatched dimensions yield nulls and never drop a line. If ``months`` is given, only those are read and rebuilt.
    """
    table = open_sales_facts(spark, output_folder(spark, output_dir))
    tables = open_tables(spark, source)
    if months:
        orders = tables["customer_orders"].filter(in_months("created_at", months))
        table.restate(
            _denormalize_order_lines(
                tables, orders, prune_by_ids(tables["orderitems"], orders, "order_id")
            ),
            months,
        )
    else:
        table.replace(
            _denormalize_order_lines(
                tables, tables["customer_orders"], tables["orderitems"]
            )
        )
    return table.read()


def _denormalize_order_lines(
    tables: Tables, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    # Join customers to orders first, since there are far fewer orders than order lines.
    orders = orders.join(facts.get_customer_names(tables), "customer_id", "left")
    return (
        lines.join(facts.get_product_departments(tables), "product_id", "left")
        .join(orders.withColumn("sales_month", month_of("created_at")), "order_id")
        .join(facts.get_departments(tables), "department_id", "left")
        .transform(facts.with_seller_and_team, tables, how="left")
        .withColumnRenamed("postal_code", "seller_postal_code")
        .withColumn("line_amount", line_amount().cast(TOTAL_TYPE))
    )
