"""Revenue analytics beyond the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lag,
    lit,
    row_number,
    when,
)

from orderloom import facts
from orderloom.functions.money import TOTAL_TYPE, line_amount, coalesce_zero
from orderloom.functions.text import coalesce_unknown
from orderloom.functions.times import day_of, month_of
from orderloom.operators.calendar import fill_calendar
from orderloom.operators.combine import totals_by
from orderloom.operators.sizing import spread, task_count
from orderloom.reports.staff import SALES_TEAM
from orderloom.sources.landing import Source, Tables, open_tables
from orderloom.sources.scratch import materialize

# Approximate bytes per order line in a task that sorts it together with its order.
_LINE_BYTES = 128


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the revenue reports by assigning each order line to the first matching bucket.

    The last three buckets sum to the monthly report total, and 'sales_team' matches the team leaderboard total.
    """
    tables = open_tables(spark, source)
    bucket_conditions = {
        "unknown_order": col("current_status").isNull(),
        "cancelled": ~facts.is_active_order(),
        "no_team": col("has_team").isNull(),
        "sales_team": col("team_type") == SALES_TEAM,
        "other_team": lit(True),
    }
    bucket = coalesce(
        *[when(condition, name) for name, condition in bucket_conditions.items()]
    )
    orders = (
        tables["orderitems"]
        .groupBy("order_id")
        .agg(count("*").alias("line_count"), F.sum(line_amount()).alias("revenue"))
        .join(tables["customer_orders"], "order_id", "left")
        .transform(facts.with_seller_and_team, tables, how="left")
    )
    return totals_by(
        orders.select(bucket.alias("bucket"), "line_count", "revenue"),
        "bucket",
        list(bucket_conditions),
    )


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue, order and customer counts for active orders by customer state, department and month.

    ``depth`` is the number of columns a row is grouped by; the others show 'all'. Distinct counts are exact.
    """
    rollup_columns = ["state", "department_name", "sales_month"]
    depth = len(rollup_columns) - bit_count(grouping_id())
    order_count = when(depth >= 2, F.sum("orders")).otherwise(F.sum("first_of_order"))
    customer_count = (
        when(depth == 3, F.sum("customers"))
        .when(depth == 2, F.sum("first_in_department"))
        .otherwise(F.sum("first_of_customer"))
    )
    return (
        _pre_aggregate_for_rollup(open_tables(spark, source))
        .rollup(*rollup_columns)
        .agg(
            depth.alias("depth"),
            F.sum("revenue").alias("revenue"),
            order_count.alias("order_count"),
            customer_count.alias("customer_count"),
        )
        .select("depth", *rollup_columns, "revenue", "order_count", "customer_count")
        .fillna("all")
    )


def daily_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute active-order revenue per department for every calendar day, with 7-day and month-to-date totals."""
    lines = facts.get_active_lines_with_department(open_tables(spark, source))
    lines_by_day = lines.groupBy(
        "department_id", day_of("created_at").alias("sales_date")
    )
    daily_revenue = materialize(lines_by_day.agg(F.sum(line_amount()).alias("revenue")))
    week_window = (
        Window.partitionBy("department_id").orderBy("sales_date").rowsBetween(-6, 0)
    )
    month_window = Window.partitionBy("department_id", month_of("sales_date")).orderBy(
        "sales_date"
    )
    return fill_calendar(daily_revenue, ["department_id"], "sales_date").withColumns(
        {
            "revenue_7d": F.sum("revenue").over(week_window),
            "month_to_date": F.sum("revenue").over(month_window),
        }
    )


def monthly_net_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly active-order revenue net of refunds, which count in the return month, not the order month."""
    tables = open_tables(spark, source)
    sales = facts.get_orders_with_totals(tables).select("created_at", "order_value")
    refunds = (
        tables["order_returns"]
        .filter(
            (col("return_status") == facts.REFUNDED) & col("refund_amount").isNotNull()
        )
        .join(facts.get_active_orders(tables), "order_id", "left_semi")
        .select("created_at", "refund_amount")
    )
    return (
        sales.unionByName(refunds, allowMissingColumns=True)
        .groupBy(month_of("created_at").alias("sales_month"))
        .agg(
            coalesce_zero(F.sum("order_value")).alias("gross_revenue"),
            coalesce_zero(F.sum("refund_amount")).alias("refunds"),
        )
        .withColumn("refunds", col("refunds").cast(TOTAL_TYPE))
        .withColumn("net_revenue", col("gross_revenue") - col("refunds"))
    )


def _pre_aggregate_for_rollup(tables: Tables) -> DataFrame:
    """Pre-aggregate order lines into additive measures per state, department and month.

    Distinct counts aren't additive, and computing them in a rollup would expand each line into twelve rows. Instead,
    flag one row per order, per customer and per customer-department pair, then count the flags. Each window partition
    has at most one row per department and month, regardless of order or customer skew. The task count scales with the
    number of lines, so task size stays bounded.
    """
    num_partitions = task_count(
        tables["orderitems"].sparkSession, tables["orderitems"].count(), _LINE_BYTES
    )
    order_window = Window.partitionBy("order_id").orderBy("department_name")
    customer_window = Window.partitionBy("customer_id").orderBy(
        "department_name", "sales_month"
    )
    is_first_in_department = (
        ~lag("department_name").over(customer_window).eqNullSafe(col("department_name"))
    )
    return (
        tables["orderitems"]
        .transform(facts.with_department_name, tables, how="left")
        .groupBy("order_id", coalesce_unknown("department_name"))
        .agg(F.sum(line_amount()).alias("revenue"))
        .transform(spread, num_partitions, "order_id")
        .join(
            spread(facts.get_active_orders(tables), num_partitions, "order_id"),
            "order_id",
        )
        .withColumn("part", row_number().over(order_window))
        .groupBy(
            "customer_id",
            "department_name",
            month_of("created_at").alias("sales_month"),
        )
        .agg(
            F.sum("revenue").alias("revenue"),
            count("*").alias("orders"),
            count_if(col("part") == 1).alias("first_of_order"),
        )
        .transform(spread, num_partitions, "customer_id")
        .withColumns(
            {
                "part": row_number().over(customer_window),
                "opens_department": is_first_in_department,
            }
        )
        .join(facts.get_customer_states(tables), "customer_id", "left")
        .groupBy(coalesce_unknown("state"), "department_name", "sales_month")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("revenue", "orders", "first_of_order")
            ],
            count("*").alias("customers"),
            count_if("opens_department").alias("first_in_department"),
            count_if(col("part") == 1).alias("first_of_customer"),
        )
    )
