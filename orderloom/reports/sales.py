"""Revenue by department, month and region. Revenue is the sum of line amounts and ignores payments and refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from orderloom import facts
from orderloom.functions.money import line_amount, mean_amount, coalesce_zero
from orderloom.functions.times import month_of
from orderloom.model import MONEY
from orderloom.sources.landing import Source, Tables, open_tables


def department_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return line count, units, revenue and mean unit price per department, with zeros where there are no sales.

    Includes lines of cancelled orders. The mean price is not weighted by quantity.
    """
    tables = open_tables(spark, source)
    return _sales_per_department(tables, tables["orderitems"])


def department_sales_live(spark: SparkSession, source: Source) -> DataFrame:
    """Return department sales for active orders only. A department with only cancelled lines shows zeros."""
    tables = open_tables(spark, source)
    return _sales_per_department(tables, facts.get_active_order_lines(tables))


def monthly_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return active order count, revenue, distinct customers and mean order value per month, latest first."""
    by_month = facts.get_orders_with_totals(open_tables(spark, source)).groupBy(
        month_of("created_at").alias("sales_month")
    )
    totals = by_month.agg(
        count("*").alias("total_orders"),
        F.sum("order_value").alias("monthly_revenue"),
        count_distinct("customer_id").alias("unique_customers_served"),
    )
    return totals.select("*", avg_order_value()).orderBy(desc("sales_month"))


def regional_department_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue from active orders by region and department, highest first.

    The region is the seller's own postal code, not the customer's or the team's, and must exist in ``locations``.
    """
    tables = open_tables(spark, source)
    regions = tables["employees"].join(tables["locations"], "postal_code", "left_semi")
    regions = regions.select(col("entry_id").alias("employee_id"), "postal_code")
    return (
        facts.get_active_lines_with_department(tables)
        .groupBy("employee_id", "department_id")
        .agg(F.sum(line_amount()).alias("revenue"))
        .join(regions, "employee_id")
        .join(facts.get_departments(tables), "department_id")
        .groupBy("postal_code", "department_name")
        .agg(F.sum("revenue").alias("regional_revenue"))
        .orderBy(desc("regional_revenue"), "postal_code", "department_name")
    )


def avg_order_value() -> Column:
    return mean_amount(col("monthly_revenue"), col("total_orders")).alias(
        "avg_order_value"
    )


def _sales_per_department(tables: Tables, lines: DataFrame) -> DataFrame:
    # Pre-aggregate by product so best-selling products don't skew the join.
    by_product = lines.groupBy("product_id").agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("revenue"),
        F.sum("unit_price").alias("prices"),
    )
    sums = [F.sum(name).alias(name) for name in ("lines", "units", "revenue", "prices")]
    by_id = (
        by_product.join(facts.get_product_departments(tables), "product_id")
        .groupBy("department_id")
        .agg(*sums)
    )
    by_name = (
        facts.get_departments(tables)
        .join(by_id, "department_id", "left")
        .groupBy("department_name")
        .agg(*sums)
    )
    mean_price = F.round(mean_amount(col("prices"), col("lines")), 2).cast(MONEY)
    return by_name.select(
        "department_name",
        coalesce_zero("lines").alias("total_items_sold"),
        coalesce_zero("units").alias("total_quantity"),
        coalesce_zero("revenue").alias("total_revenue"),
        coalesce_zero(mean_price).alias("avg_item_price"),
    )
