"""Streaming jobs for orders, which can arrive months late."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from orderloom import facts
from orderloom.functions.times import month_of
from orderloom.operators.keyed import prune_by_ids
from orderloom.operators.sessions import merge_spans, aggregate_slot_spans
from orderloom.plans.monthly_refresh import MonthlySales
from orderloom.reports.sales import avg_order_value
from orderloom.sources.landing import Landing
from orderloom.sources.merged import MergedTable
from orderloom.sources.scratch import output_folder
from orderloom.sources.stored import StoredTable
from orderloom.streaming.runner import StreamOptions, run_batches

SESSION_GAP = timedelta(minutes=30)

_CUSTOMER_MONTH_KEY = ["customer_id", "month"]
_MONTHLY_SESSIONS_SCHEMA = "customer_id bigint, month string, first_at timestamp_ntz, last_at timestamp_ntz, events bigint"


def stream_monthly_performance(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally refresh the monthly sales report, recomputing only the months with incoming orders.

    An order's line items must be in the landing zone by the time the order arrives.
    """
    output_dir = output_folder(spark, output_dir)
    sales = MonthlySales(spark, output_dir, pace.most_pieces)

    def process_batch(orders: DataFrame, tag: str) -> None:
        sales.add(
            orders,
            prune_by_ids(Landing(spark, source)["orderitems"], orders, "order_id"),
            tag,
        )

    run_batches(
        Landing(spark, source).stream("customer_orders", pace.max_files),
        process_batch,
        output_dir,
        pace,
    )
    columns = [
        "sales_month",
        "total_orders",
        "monthly_revenue",
        "unique_customers_served",
    ]
    return sales.read().select(*columns, avg_order_value()).orderBy(desc("sales_month"))


def stream_order_sessions(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Sessionize each customer's active orders by inactivity ``gap``, so orders in a session can ship together.

    A late order can merge two sessions. Each micro-batch writes only its own sessions, without waiting for them to end.
    """
    output_dir = output_folder(spark, output_dir)
    monthly_sessions = _open_monthly_sessions(spark, output_dir, gap, pace)

    def process_batch(orders: DataFrame, tag: str) -> None:
        active_orders = orders.filter(facts.is_active_order()).withColumn(
            "month", month_of("created_at")
        )
        monthly_sessions.merge(
            aggregate_slot_spans(active_orders, _CUSTOMER_MONTH_KEY, "created_at", gap),
            tag,
        )

    run_batches(
        Landing(spark, source).stream("customer_orders", pace.max_files),
        process_batch,
        output_dir,
        pace,
    )
    return read_order_sessions(spark, output_dir, gap)


def read_order_sessions(
    spark: SparkSession, output_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Read the current sessions, merging those that were split across monthly partitions."""
    padded_bounds = {"earliest": col("first_at") - gap, "latest": col("last_at") + gap}
    sessions = (
        _open_monthly_sessions(spark, output_dir, gap).read().withColumns(padded_bounds)
    )
    near_month_boundary = month_of("earliest") != month_of("latest")
    merged_sessions = merge_spans(
        sessions.filter(near_month_boundary), ["customer_id"], gap
    )
    interior_sessions = sessions.filter(~near_month_boundary).select(
        merged_sessions.columns
    )
    return merged_sessions.union(interior_sessions).toDF(
        "customer_id", "first_order_at", "last_order_at", "order_count"
    )


def _open_monthly_sessions(
    spark: SparkSession,
    output_dir: str,
    gap: timedelta,
    pace: StreamOptions = StreamOptions(),
) -> MergedTable:
    table = StoredTable(
        spark, f"{output_dir}/sessions", _MONTHLY_SESSIONS_SCHEMA, partition_by="month"
    )
    return MergedTable(
        table,
        lambda spans: merge_spans(spans, _CUSTOMER_MONTH_KEY, gap),
        pace.most_pieces,
    )
