"""Order listings and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from orderloom import facts
from orderloom.functions.money import line_amount, mean_amount
from orderloom.functions.times import month_of
from orderloom.operators.ordered import Ranking, rank
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import materialize


def order_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's sales month as 'YYYY-MM'."""
    return open_tables(spark, source)["customer_orders"].select(
        "order_id", month_of("created_at").alias("sales_month")
    )


def orders_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per month, regardless of status."""
    orders_by_month = open_tables(spark, source)["customer_orders"].groupBy(
        month_of("created_at").alias("sales_month")
    )
    return orders_by_month.agg(count("*").alias("order_count"))


def units_by_department_and_status(spark: SparkSession, source: Source) -> DataFrame:
    """Sum units by department and order status."""
    tables = open_tables(spark, source)
    return (
        tables["orderitems"]
        .join(tables["customer_orders"], "order_id")
        .join(facts.get_product_departments(tables), "product_id")
        .groupBy("department_id", "current_status")
        .agg(F.sum("quantity").alias("units"))
    )


def orders_and_products_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact distinct counts of orders and products over order lines, grouped by order status."""
    tables = open_tables(spark, source)
    return (
        tables["orderitems"]
        .join(tables["customer_orders"], "order_id")
        .groupBy("current_status")
        .agg(
            count_distinct("order_id").alias("order_count"),
            count_distinct("product_id").alias("product_count"),
        )
    )


def order_value_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean order value per status, excluding orders without lines."""
    tables = open_tables(spark, source)
    orders = tables["customer_orders"].join(
        facts.compute_order_totals(tables["orderitems"]), "order_id"
    )
    mean_value = mean_amount(F.sum("order_value"), count("*"))
    return orders.groupBy("current_status").agg(mean_value.alias("avg_order_value"))


def large_orders(
    spark: SparkSession, source: Source, more_lines_than: int = 5
) -> DataFrame:
    """Return the value of each order whose line count exceeds ``more_lines_than``."""
    return (
        open_tables(spark, source)["orderitems"]
        .groupBy("order_id")
        .agg(F.sum(line_amount()).alias("order_value"), count("*").alias("lines"))
        .filter(col("lines") > more_lines_than)
        .drop("lines")
    )


def seller_order_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank seller IDs, including unknown ones, by order count across all statuses."""
    counts = (
        open_tables(spark, source)["customer_orders"]
        .groupBy("employee_id")
        .agg(count("*").alias("order_count"))
    )
    return rank(materialize(counts), order_rank=Ranking("order_count"))
