"""Shipment listings by transit time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom import facts
from orderloom.functions.times import transit_days
from orderloom.reports.deliveries import HIGH_DAYS, LOW_DAYS, is_delivery_outlier
from orderloom.sources.landing import Source, open_tables


def shipment_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return every shipment with its transit time in calendar days, which is null until delivery."""
    shipments = open_tables(spark, source)["shipments"]
    return shipments.select(
        "shipment_id",
        "order_id",
        "current_status",
        transit_days().alias("days_in_transit"),
    )


def slow_shipments(
    spark: SparkSession, source: Source, high: int = HIGH_DAYS
) -> DataFrame:
    """Return shipments with a transit time over ``high`` days, regardless of status."""
    return shipment_days(spark, source).filter(col("days_in_transit") > high)


def delivered_outside_band(
    spark: SparkSession, source: Source, low: int = LOW_DAYS, high: int = HIGH_DAYS
) -> DataFrame:
    """Return shipments whose own status is delivered and whose transit time is under ``low`` or over ``high`` days."""
    is_outlier = is_delivery_outlier(col("days_in_transit"), low, high)
    return shipment_days(spark, source).filter(
        facts.has_status(facts.DELIVERED) & is_outlier
    )
