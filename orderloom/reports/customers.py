"""Reports on customer spending and order contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc

from orderloom import facts
from orderloom.model import TABLES
from orderloom.sources.landing import Source, Tables, open_tables


def customer_lifetime_value(
    spark: SparkSession, source: Source, min_orders: int = 2
) -> DataFrame:
    """Return spend and order count of known customers with at least ``min_orders`` active orders, top spend first."""
    tables = open_tables(spark, source)
    return (
        facts.aggregate_sales_by(tables, "customer_id")
        .filter(col("order_count") >= min_orders)
        .join(facts.get_customer_names(tables), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            col("revenue").alias("total_spending"),
            "order_count",
        )
        .orderBy(desc("total_spending"), "customer_id")
    )


def multi_product_orders(
    spark: SparkSession, source: Source, min_lines: int = 2
) -> DataFrame:
    """Count distinct products in known customers' orders with at least ``min_lines`` lines, regardless of status.

    An order with the same product on two lines is included, with a ``product_count`` of 1.
    """
    tables = open_tables(spark, source)
    return (
        tables["orderitems"]
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            count_distinct("product_id").alias("product_count"),
        )
        .filter(col("lines") >= min_lines)
        .join(tables["customer_orders"], "order_id")
        .join(tables["customers"], "customer_id", "left_semi")
        .select("customer_id", "order_id", "product_count")
    )


def order_drilldown(
    spark: SparkSession, source: Source, customer_id: int = 1, order_id: int = 26
) -> DataFrame:
    """Return one order's lines with the customer's name, or no rows if the order doesn't belong to that customer.

    The id predicates are pushed down to the scans of all three tables.
    """
    lines = order_lines_with_customers(open_tables(spark, source))
    return lines.filter(
        (col("customer_id") == customer_id) & (col("order_id") == order_id)
    )


def order_lines_with_customers(tables: Tables) -> DataFrame:
    """Return the order lines of known customers, with ``customer_id`` and ``customer_name``."""
    orders = tables["customer_orders"].join(
        facts.get_customer_names(tables), "customer_id"
    )
    lines = tables["orderitems"].join(orders, "order_id")
    return lines.select(*TABLES["orderitems"].columns, "customer_id", "customer_name")
