"""Return rates, return reasons, and audits of returned quantities and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    lower,
    nullif,
    trim,
    when,
)

from orderloom import facts
from orderloom.functions.money import coalesce_zero
from orderloom.sources.landing import Source, Tables, open_tables
from orderloom.sources.scratch import materialize


def cumulative_return_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find order lines whose total returns exceed the ordered quantity, or that were returned under another order.

    The per-line quantity limit doesn't catch these cases.
    """
    tables = open_tables(spark, source)
    items = facts.get_latest_records(tables, "returnitems").join(
        tables["order_returns"], "return_id"
    )
    by_order = items.groupBy("orderitem_id", "order_id").agg(
        count("*").alias("items"), F.sum("quantity").alias("units")
    )
    by_order = materialize(by_order)
    by_line = by_order.groupBy("orderitem_id").agg(
        coalesce_zero(F.sum("units")).alias("returned_quantity"),
        F.sum("items").alias("return_count"),
    )
    # Each line joins to at most one row per aggregate: its total returns, and the returns under its own order.
    return (
        tables["orderitems"]
        .join(by_line, "orderitem_id")
        .join(by_order, ["orderitem_id", "order_id"], "left")
        .select(
            "orderitem_id",
            col("quantity").alias("ordered_quantity"),
            "returned_quantity",
            "return_count",
            (col("return_count") - coalesce_zero("items")).alias("foreign_returns"),
        )
        .filter(
            (col("returned_quantity") > col("ordered_quantity"))
            | (col("foreign_returns") > 0)
        )
    )


def product_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute units sold, units returned and return rate per product for active orders, excluding rejected returns."""
    tables = open_tables(spark, source)
    non_rejected_returns = tables["order_returns"].filter(
        col("return_status") != facts.REJECTED
    )
    items = facts.get_latest_records(tables, "returnitems").join(
        non_rejected_returns, "return_id", "left_semi"
    )
    returned_units = items.groupBy("orderitem_id").agg(
        F.sum("quantity").alias("returned")
    )
    return (
        facts.get_active_order_lines(tables)
        .join(returned_units, "orderitem_id", "left")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            coalesce_zero(F.sum("returned")).alias("units_returned"),
        )
        .withColumn(
            "return_rate",
            when(col("units_sold") > 0, col("units_returned") / col("units_sold")),
        )
    )


def return_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Count returned lines and units by department and reason. Reasons are trimmed and lowercased."""
    reason = coalesce(nullif(lower(trim("reason")), lit("")), lit("not given"))
    reason_counts = materialize(
        get_return_items_with_department(open_tables(spark, source))
        .withColumn("reason", reason)
        .groupBy("department_id", "reason")
        .agg(
            count("*").alias("item_count"),
            coalesce_zero(F.sum("quantity")).alias("units"),
        )
    )
    # Reasons are high-cardinality free text, so a per-department window partition could be too large.
    totals = materialize(
        reason_counts.groupBy("department_id").agg(F.sum("item_count").alias("total"))
    )
    shares = reason_counts.join(totals, "department_id").withColumn(
        "share", col("item_count") / col("total")
    )
    return shares.drop("total")


def excess_refunds(spark: SparkSession, source: Source) -> DataFrame:
    """Find refunded returns whose refund exceeds the sale value of their items, sorted by excess descending.

    Items are valued at the order line's unit price, capped at the ordered quantity. A return with no matching items
    is valued at zero.
    """
    tables = open_tables(spark, source)
    items = (
        facts.get_latest_records(tables, "returnitems")
        .withColumnRenamed("quantity", "units")
        .filter(col("units") > 0)
    )
    item_totals = (
        items.join(tables["orderitems"].filter(col("quantity") > 0), "orderitem_id")
        .groupBy("return_id")
        .agg(F.sum(least("units", "quantity") * col("unit_price")).alias("items_value"))
    )
    return (
        tables["order_returns"]
        .filter(col("return_status") == facts.REFUNDED)
        .join(item_totals, "return_id", "left")
        .select(
            "return_id",
            "order_id",
            "refund_amount",
            coalesce_zero("items_value").alias("items_value"),
        )
        .withColumn("excess", col("refund_amount") - col("items_value"))
        .filter(col("excess") > 0)
        .orderBy(desc("excess"), "return_id")
    )


def get_return_items_with_department(tables: Tables) -> DataFrame:
    """Get the latest return item records for products in the catalogue, with each product's ``department_id``."""
    lines = tables["orderitems"].select("orderitem_id", "product_id")
    items = facts.get_latest_records(tables, "returnitems").join(lines, "orderitem_id")
    return items.join(facts.get_product_departments(tables), "product_id")
