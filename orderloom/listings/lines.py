"""Listings at the order line grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom import facts
from orderloom.functions.money import TOTAL_TYPE, line_amount, mean_amount
from orderloom.reports.customers import order_lines_with_customers
from orderloom.sources.landing import Source, open_tables


def line_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each line's amount and its markdown from the list price, both absolute and as a fraction."""
    tables = open_tables(spark, source)
    list_prices = tables["products"].select(
        "product_id", col("unit_price").alias("list_price")
    )
    markdown = col("list_price") - col("unit_price")
    return (
        tables["orderitems"]
        .join(list_prices, "product_id", "left")
        .select(
            "orderitem_id",
            line_amount().cast(TOTAL_TYPE).alias("line_amount"),
            markdown.cast(TOTAL_TYPE).alias("markdown"),
            mean_amount(markdown, col("list_price")).alias("markdown_share"),
        )
    )


def lines_with_customer_id(spark: SparkSession, source: Source) -> DataFrame:
    """Return all columns of lines with a matching order, plus the order's customer ID."""
    tables = open_tables(spark, source)
    lines = tables["orderitems"]
    orders = tables["customer_orders"]
    return lines.join(orders, lines["order_id"] == orders["order_id"]).select(
        lines["*"], "customer_id"
    )


def lines_with_customer_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return all known customers' order lines with the customer name. Order drill-downs filter this dataset."""
    return order_lines_with_customers(open_tables(spark, source))


def lines_with_live_order(spark: SparkSession, source: Source) -> DataFrame:
    """Left join order lines to active orders. Order details are null for cancelled or unknown orders."""
    tables = open_tables(spark, source)
    lines = tables["orderitems"].join(
        facts.get_active_orders(tables), "order_id", "left"
    )
    amount = line_amount().cast(TOTAL_TYPE).alias("line_amount")
    return lines.select(
        "orderitem_id",
        "order_id",
        amount,
        "customer_id",
        "created_at",
        "current_status",
    )


def lines_with_department_and_city(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join order lines to their department and seller location. A line appears once per matching location."""
    tables = open_tables(spark, source)
    return (
        tables["orderitems"]
        .join(tables["customer_orders"], "order_id")
        .transform(facts.with_department_name, tables)
        .join(facts.get_sellers(tables), "employee_id")
        .join(tables["locations"], "postal_code")
        .select("orderitem_id", "order_id", "department_name", "postal_code", "city")
    )
