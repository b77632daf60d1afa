"""Order lifecycle analytics across payments, shipments and returns.

Payments, shipments and returns are each aggregated to one row per order before joining. This avoids join fan-out
and lets all joins share the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, when

from orderloom import facts
from orderloom.functions.times import days_between, month_of
from orderloom.integrity.rules import find_violations
from orderloom.sources.landing import Source, Tables, open_tables


def order_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with its milestones. An order is complete once all of its shipments have been delivered."""
    orders = _build_order_milestones(open_tables(spark, source))
    return orders.withColumn(
        "completed_at", when(col("all_delivered"), col("last_delivered_at"))
    ).select(
        "order_id",
        col("created_at").alias("ordered_at"),
        "first_paid_at",
        "shipment_count",
        "first_shipped_at",
        "completed_at",
        "first_return_at",
        days_between("created_at", "completed_at").alias("days_to_complete"),
    )


def order_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find inconsistencies among an order's payments, shipments and returns that declared integrity rules miss."""
    is_sent = facts.has_status(facts.SHIPPED, facts.DELIVERED)
    is_cancelled = facts.has_status(facts.CANCELLED)
    checks = {
        "sent_unpaid": is_sent & (col("paid_rows") == 0),
        "sent_without_shipment": is_sent & (col("shipment_count") == 0),
        "cancelled_with_shipment": is_cancelled & (col("shipment_count") > 0),
        "cancelled_with_return": is_cancelled & col("first_return_at").isNotNull(),
        "delivered_before_shipped": col("delivered_early"),
        "return_before_delivery": col("first_return_at") < col("first_delivered_at"),
    }
    violations = find_violations(
        _build_order_milestones(open_tables(spark, source)), checks
    )
    return violations.select("order_id", col("rule").alias("finding"))


def order_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count placed and cancelled orders per month, and active orders that were paid, shipped, completed or returned."""
    stages = {
        "paid_orders": col("paid_rows") > 0,
        "shipped_orders": col("shipment_count") > 0,
        "completed_orders": col("all_delivered"),
        "returned_orders": col("first_return_at").isNotNull(),
    }
    return (
        _build_order_milestones(open_tables(spark, source))
        .groupBy(month_of("created_at").alias("sales_month"))
        .agg(
            count("*").alias("placed_orders"),
            count_if(~facts.is_active_order()).alias("cancelled_orders"),
            *[
                count_if(facts.is_active_order() & condition).alias(name)
                for name, condition in stages.items()
            ],
        )
        .orderBy("sales_month")
    )


def _build_order_milestones(tables: Tables) -> DataFrame:
    paid_payments = tables["payments"].filter(facts.has_status(facts.PAID))
    payments = paid_payments.groupBy("order_id").agg(
        count("*").alias("paid_rows"), F.min("created_at").alias("first_paid_at")
    )
    shipments = (
        tables["shipments"]
        .groupBy("order_id")
        .agg(
            count("*").alias("shipment_count"),
            F.min("created_at").alias("first_shipped_at"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
            bool_and(col("delivered_at").isNotNull()).alias("all_delivered"),
            bool_or(col("delivered_at") < col("created_at")).alias("delivered_early"),
        )
    )
    returns = (
        tables["order_returns"]
        .groupBy("order_id")
        .agg(F.min("created_at").alias("first_return_at"))
    )
    return (
        tables["customer_orders"]
        .join(payments, "order_id", "left")
        .join(shipments, "order_id", "left")
        .join(returns, "order_id", "left")
        .fillna(0, ["paid_rows", "shipment_count"])
    )
