"""Refresh the monthly sales report incrementally, without rescanning processed orders.

Each increment of orders is aggregated to one row per month and customer and appended to ``activity``. That write
is the increment's commit point. The affected months of ``report`` are then recomputed from ``activity``. If a run
is interrupted between the two writes, the next run brings the report up to date.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, count_if, desc, when

from orderloom import facts
from orderloom.functions.money import TOTAL_TYPE
from orderloom.functions.times import month_of
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.merged import MAX_SEGMENTS, MergedTable
from orderloom.sources.scratch import output_folder
from orderloom.sources.stored import StoredTable

_MEASURES_SCHEMA = f"total_orders bigint, monthly_revenue {TOTAL_TYPE}, late_orders bigint, first_order_id bigint"


class MonthlySales:
    """The stored monthly report and the per-customer activity table used for exact distinct counts."""

    def __init__(
        self, spark: SparkSession, output_dir: str, most_pieces: int = MAX_SEGMENTS
    ):
        self._most_pieces = most_pieces
        self.activity = StoredTable(
            spark,
            f"{output_dir}/activity",
            f"sales_month string, customer_id bigint, {_MEASURES_SCHEMA}",
            "sales_month",
        )
        self.report = StoredTable(
            spark,
            f"{output_dir}/report",
            f"sales_month string, unique_customers_served bigint, {_MEASURES_SCHEMA}",
        )

    def position(self) -> str | None:
        """Return the tag of the last committed increment, or ``None`` if there is none."""
        latest_version = self.activity.versions.newest()
        return latest_version and latest_version.tag

    def add(self, orders: DataFrame, lines: DataFrame, tag: str) -> None:
        """Add new ``orders`` and their ``lines`` to the report, unless this ``tag`` is already committed."""
        self.catch_up()
        activity = self._activity_of(
            orders.withColumn("sales_month", month_of("created_at")), lines
        )
        MergedTable(self.activity, _aggregate_activity, self._most_pieces).merge(
            activity, tag
        )
        self.catch_up()

    def catch_up(self) -> None:
        """Recompute the months affected by increments not yet applied to the report."""
        applied = self.report.versions.newest()
        pending = list(
            takewhile(
                lambda v: not applied or v.tag != applied.tag,
                self.activity.versions.finished(),
            )
        )
        if not pending:
            return
        months = {
            month for version in pending for month in self.activity.folders(version)
        }
        recomputed = (
            self.activity.read(months)
            .groupBy("sales_month")
            .agg(
                count_distinct(when(col("total_orders") > 0, col("customer_id"))).alias(
                    "unique_customers_served"
                ),
                *_measure_aggregates(),
            )
        )
        unchanged = self.report.read().filter(~col("sales_month").isin(*months))
        self.report.replace(
            unchanged.unionByName(recomputed).hint("rebalance"), pending[0].tag
        )

    def read(self) -> DataFrame:
        """Return the report rows for months that have active orders with lines."""
        return self.report.read().filter(col("total_orders") > 0)

    def _activity_of(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        # An order is late if a later month has a lower order id. The window needs only one row per month.
        order_ids = orders.select(
            "sales_month", col("order_id").alias("first_order_id")
        )
        order_ids = order_ids.unionByName(self.report.read().select(order_ids.columns))
        later_months = Window.orderBy(desc("sales_month")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        month_cutoffs = (
            order_ids.groupBy("sales_month")
            .agg(F.min("first_order_id").alias("first_order_id"))
            .select(
                "sales_month",
                F.min("first_order_id").over(later_months).alias("closed_by"),
            )
        )
        is_eligible = facts.is_active_order() & col("order_value").isNotNull()
        return (
            orders.join(facts.compute_order_totals(lines), "order_id", "left")
            .join(broadcast(month_cutoffs), "sales_month")
            .groupBy("sales_month", "customer_id")
            .agg(
                count_if(is_eligible).alias("total_orders"),
                F.sum(when(is_eligible, col("order_value"))).alias("monthly_revenue"),
                count_if(is_eligible & (col("order_id") > col("closed_by"))).alias(
                    "late_orders"
                ),
                F.min("order_id").alias("first_order_id"),
            )
        )


def refresh_monthly_performance(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Add orders above the ``order_id`` high-water mark to the stored monthly report, and return the report.

    Orders must arrive with their lines, in ascending ``order_id``. The backlog is split into up to ``increments``
    id ranges, each committed as a resume point. A backdated order updates its own month and is counted as late.
    """
    tables = open_tables(spark, source)
    sales = MonthlySales(spark, output_folder(spark, output_dir))
    backlog = tables["customer_orders"]
    if high_water_mark := sales.position():
        backlog = backlog.filter(col("order_id") > int(high_water_mark))

    for low, high in _id_ranges(backlog, increments):
        in_range = col("order_id").between(low, high)
        sales.add(
            backlog.filter(in_range),
            tables["orderitems"].filter(in_range),
            tag=str(high),
        )
    sales.catch_up()
    columns = [
        "sales_month",
        "total_orders",
        "monthly_revenue",
        "unique_customers_served",
        "late_orders",
    ]
    return sales.read().select(columns)


def _measure_aggregates() -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in ("total_orders", "monthly_revenue", "late_orders")
    ]
    return [*sums, F.min("first_order_id").alias("first_order_id")]


def _aggregate_activity(activity: DataFrame) -> DataFrame:
    return activity.groupBy("sales_month", "customer_id").agg(*_measure_aggregates())


def _id_ranges(orders: DataFrame, max_ranges: int) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` contiguous, inclusive ranges that cover all order ids."""
    min_id, max_id = orders.agg(F.min("order_id"), F.max("order_id")).first()
    if min_id is None:
        return []
    range_size = (max_id - min_id) // max_ranges + 1
    return [
        (low, min(low + range_size - 1, max_id))
        for low in range(min_id, max_id + 1, range_size)
    ]
