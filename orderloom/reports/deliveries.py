"""Reports on delivery time outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from orderloom import facts
from orderloom.functions.times import transit_days
from orderloom.sources.landing import Source, Tables, open_tables

# Inclusive bounds of the expected delivery time, in calendar days.
LOW_DAYS, HIGH_DAYS = 2, 4


def is_delivery_outlier(
    days: Column, low: int = LOW_DAYS, high: int = HIGH_DAYS
) -> Column:
    """Check whether a delivery time is out of range. Negative values are low outliers, and null yields null."""
    return (days < low) | (days > high)


def shipments_with_delivery_time(tables: Tables) -> DataFrame:
    """Return the shipments of delivered orders, with ``delivery_time`` in days and the warehouse name and city.

    Filters on order status, not shipment status. Shipments from warehouses without a known location are excluded.
    """
    delivered_orders = tables["customer_orders"].filter(
        facts.has_status(facts.DELIVERED)
    )
    return (
        tables["shipments"]
        .join(delivered_orders, "order_id", "left_semi")
        .join(facts.get_warehouses(tables), "warehouse_id")
        .join(tables["locations"], "postal_code")
        .select(
            "shipment_id",
            "order_id",
            "warehouse_name",
            "city",
            transit_days().alias("delivery_time"),
        )
    )


def with_days_to_deliver(
    df: DataFrame, shipments: DataFrame, id_column: str = "shipment_id"
) -> DataFrame:
    """Add ``days_to_deliver`` by joining on ``id_column``; null for unknown or undelivered shipments."""
    delivery_days = shipments.select(
        col("shipment_id").alias(id_column), transit_days().alias("days_to_deliver")
    )
    return df.join(delivery_days, id_column, "left").select(
        *df.columns, "days_to_deliver"
    )


def delivery_outliers(
    spark: SparkSession, source: Source, low: int = LOW_DAYS, high: int = HIGH_DAYS
) -> DataFrame:
    """Return the shipments of delivered orders that took under ``low`` or over ``high`` days, slowest first."""
    return (
        shipments_with_delivery_time(open_tables(spark, source))
        .filter(is_delivery_outlier(col("delivery_time"), low, high))
        .orderBy(desc("delivery_time"), "shipment_id", "city")
        .drop("shipment_id")
    )


def transit_outliers(
    spark: SparkSession, source: Source, low: int = LOW_DAYS, high: int = HIGH_DAYS
) -> DataFrame:
    """Return the delivery outliers with ``delivery_time`` renamed to ``days_in_transit``.

    The value equals the ``days_to_deliver`` lookup for the same shipment, so no second table scan is needed.
    """
    return delivery_outliers(spark, source, low, high).withColumnRenamed(
        "delivery_time", "days_in_transit"
    )
