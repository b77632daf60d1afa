"""Warehouse delivery performance and backlog analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from orderloom import facts
from orderloom.functions.text import coalesce_unknown
from orderloom.functions.times import day_of, month_of, transit_days
from orderloom.operators.calendar import date_span, fill_calendar
from orderloom.reports.deliveries import HIGH_DAYS, LOW_DAYS
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import materialize


def warehouse_delivery_performance(
    spark: SparkSession, source: Source, low: int = LOW_DAYS, high: int = HIGH_DAYS
) -> DataFrame:
    """Compare transit days with the expected range per warehouse and month, with exact median and 95th percentile.

    Percentiles are computed from a histogram of whole days to avoid sorting individual shipments.
    """
    days = col("days")
    group_keys = ["warehouse_id", "ship_month"]
    shipments = open_tables(spark, source)["shipments"].withColumn(
        "ship_month", month_of("created_at")
    )
    histogram = shipments.groupBy(*group_keys, transit_days().alias("days")).count()

    def count_shipments(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to_here") * 100 >= col("timed") * percent, days))

    timed_count = count_shipments(days.isNotNull())
    month_window = Window.partitionBy(*group_keys)
    return (
        histogram.withColumns(
            {
                "timed": timed_count.over(month_window),
                "up_to_here": timed_count.over(month_window.orderBy(days)),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("shipment_count"),
            count_shipments(days.isNull()).alias("untimed_count"),
            count_shipments(days < low).alias("fast_count"),
            count_shipments(days.between(low, high)).alias("on_time_count"),
            count_shipments(days > high).alias("slow_count"),
            percentile(50).alias("median_days"),
            percentile(95).alias("p95_days"),
        )
    )


def shipment_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count created, delivered and in-transit shipments per warehouse and day.

    Excludes shipments with inconsistent timestamps: those delivered before they were created, and those with a
    delivered or returned status but no delivery timestamp.
    """
    is_in_transit = col("delivered_at").isNull() & ~facts.has_status(
        facts.DELIVERED, facts.RETURNED
    )
    is_delivered = col("delivered_at") >= col("created_at")
    shipments = open_tables(spark, source)["shipments"].filter(
        is_in_transit | is_delivered
    )
    daily_counts = materialize(
        shipments.unpivot(
            "warehouse_id", ["created_at", "delivered_at"], "event", "time"
        )
        .dropna(subset="time")
        .groupBy("warehouse_id", day_of("time").alias("backlog_date"))
        .agg(
            count_if(col("event") == "created_at").alias("opened_count"),
            count_if(col("event") == "delivered_at").alias("delivered_count"),
        )
    )
    date_range = date_span(daily_counts.filter(col("opened_count") > 0), "backlog_date")
    cumulative_window = Window.partitionBy("warehouse_id").orderBy("backlog_date")
    return fill_calendar(
        daily_counts, ["warehouse_id"], "backlog_date", date_range
    ).withColumn(
        "open_count",
        F.sum(col("opened_count") - col("delivered_count")).over(cumulative_window),
    )


def delivery_lanes(
    spark: SparkSession, source: Source, high: int = HIGH_DAYS
) -> DataFrame:
    """Compute shipment count, mean transit days and the share over ``high`` days per warehouse and customer state.

    The mean and the share only include shipments delivered at or after their creation timestamp.
    """
    tables = open_tables(spark, source)
    orders = tables["customer_orders"].select("order_id", "customer_id")
    destinations = orders.join(facts.get_customer_states(tables), "customer_id")
    days = when(col("delivered_at") >= col("created_at"), transit_days())
    return (
        tables["shipments"]
        .join(destinations, "order_id", "left")
        .groupBy("warehouse_id", coalesce_unknown("state"))
        .agg(
            count("*").alias("shipment_count"),
            avg(days).alias("mean_days"),
            avg((days > high).cast("int")).alias("slow_share"),
        )
    )
