"""Listings of returns and return items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last

from orderloom import facts
from orderloom.functions.money import mean_amount, coalesce_zero
from orderloom.integrity.rules import with_ordered_quantity
from orderloom.reports.returns import above_mean_refund, impact_level, returned_units
from orderloom.sources.landing import Source, open_tables


def refunds(spark: SparkSession, source: Source) -> DataFrame:
    """List every return with its refund amount, replacing nulls with zero."""
    returns = open_tables(spark, source)["order_returns"]
    return returns.select(
        "return_id", "order_id", coalesce_zero("refund_amount").alias("refund_amount")
    )


def refunds_above_mean(spark: SparkSession, source: Source) -> DataFrame:
    """List returns whose refund exceeds the mean refund, including returns without items."""
    returns = open_tables(spark, source)["order_returns"]
    return above_mean_refund(returns).select("return_id", "order_id", "refund_amount")


def mean_refund_by_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean of the non-null refunds for each warehouse with returns."""
    mean_refund = mean_amount(F.sum("refund_amount"), count("refund_amount"))
    return (
        open_tables(spark, source)["order_returns"]
        .groupBy("warehouse_id")
        .agg(mean_refund.alias("mean_refund"))
    )


def return_impacts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the impact level of every return, regardless of refund amount."""
    tables = open_tables(spark, source)
    returns = tables["order_returns"].join(returned_units(tables), "return_id", "left")
    return returns.select(
        "return_id", "refund_amount", "total_items_returned", impact_level()
    )


def returns_with_items(spark: SparkSession, source: Source) -> DataFrame:
    """Join returns to their latest item records, producing one row per item."""
    tables = open_tables(spark, source)
    items = tables["order_returns"].join(
        facts.get_latest_records(tables, "returnitems"), "return_id"
    )
    return items.select(
        "return_id", "order_id", "return_status", "orderitem_id", "quantity", "reason"
    )


def returned_and_ordered_quantities(spark: SparkSession, source: Source) -> DataFrame:
    """List the latest return item records with the ordered quantity, which is null if no order line matches."""
    tables = open_tables(spark, source)
    items = with_ordered_quantity(
        facts.get_latest_records(tables, "returnitems"), tables["orderitems"]
    )
    return items.select("return_id", "orderitem_id", "quantity", "ordered_quantity")


def returns_by_refund(spark: SparkSession, source: Source) -> DataFrame:
    """List all returns sorted by refund amount, descending with nulls last."""
    returns = open_tables(spark, source)["order_returns"].select(
        "return_id", "return_status", "refund_amount"
    )
    return returns.orderBy(desc_nulls_last("refund_amount"), "return_id")
