"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group instead of raw rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    percentile_approx,
    sequence,
    spark_partition_id,
    substring_index,
)

from orderloom import facts
from orderloom.functions.times import day_of, month_of
from orderloom.operators.calendar import date_span
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import materialize, output_folder
from orderloom.sources.stored import StoredTable

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A frequent item's count error is below _ERROR_PER_COUNTER * rows / counters. Spark caps the number of counters.
_ERROR_PER_COUNTER, _MOST_COUNTERS = 4, 1_000_000
# Pre-merge frequent-item sketches in this many groups, so no single task has to merge a sketch from every partition.
_MERGE_GROUPS = 256

_MONTHLY_REACH_SCHEMA = (
    "department_id bigint, sales_month string, line_count bigint, customers binary"
)


def approx_customer_reach(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate each department's distinct customers per month, per year and overall (period 'all').

    Monthly sketches are stored in ``monthly_reach`` and merged for the longer periods without rescanning the orders.
    """
    lines = facts.get_active_lines_with_department(open_tables(spark, source))
    by_month = lines.groupBy(
        "department_id", month_of("created_at").alias("sales_month")
    )
    sketch_table = StoredTable(
        spark,
        f"{output_folder(spark, output_dir)}/monthly_reach",
        _MONTHLY_REACH_SCHEMA,
    )
    sketch_table.replace(
        by_month.agg(count("*").alias("line_count"), _customer_sketch())
    )

    periods = array("sales_month", substring_index("sales_month", "-", 1), lit("all"))
    return (
        sketch_table.read()
        .withColumn("sales_period", explode(periods))
        .groupBy("department_id", "sales_period")
        .agg(F.sum("line_count").alias("line_count"), _estimate_distinct_customers())
    )


def approx_rolling_customers(
    spark: SparkSession, source: Source, window_days: int = 30
) -> DataFrame:
    """For each day, count active orders and estimate distinct customers over the trailing ``window_days`` days.

    Orders are scanned once to build daily sketches. Only the sketches are replicated across windows.
    """
    orders = facts.get_active_orders(open_tables(spark, source))
    by_day = orders.groupBy(day_of("created_at").alias("day"))
    daily_sketches = materialize(
        by_day.agg(count("*").alias("orders"), _customer_sketch())
    )
    windows = (
        daily_sketches.withColumn(
            "sales_date", explode(sequence("day", date_add("day", window_days - 1)))
        )
        .groupBy("sales_date")
        .agg(F.sum("orders").alias("order_count"), _estimate_distinct_customers())
    )
    calendar = date_span(daily_sketches, "day").select(
        explode("days").alias("sales_date")
    )
    return calendar.join(windows, "sales_date", "left").fillna(0)


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of active order values per month.

    Each estimate is an actual order value from that month.
    """
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "order_value", list(percentiles.values()), QUANTILE_ACCURACY
    )
    orders = facts.get_orders_with_totals(open_tables(spark, source)).withColumn(
        "sales_month", month_of("created_at")
    )
    orders = materialize(orders.select("sales_month", "order_value"))
    estimates = [quantiles[i].alias(name) for i, name in enumerate(percentiles)]
    monthly_stats = materialize(
        orders.groupBy("sales_month").agg(count("*").alias("order_count"), *estimates)
    )
    # The sketch stores doubles, which can lose cent precision, so use the nearest actual order value.
    nearest_values = [
        min_by("order_value", F.abs(col("order_value") - col(name))).alias(name)
        for name in percentiles
    ]
    return (
        orders.join(monthly_stats, "sales_month")
        .groupBy("sales_month", "order_count")
        .agg(*nearest_values)
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find products that appear on at least ``min_share`` of all order lines, with estimated line counts.

    The threshold is lowered by 25% so that sketch error can't cause false negatives. Smaller shares need more
    counters, and Spark's counter limit supports shares down to 16 per million.
    """
    threshold = 0.75 * min_share
    num_counters = min(math.ceil(50 / min_share), _MOST_COUNTERS)
    if _ERROR_PER_COUNTER / num_counters > min_share - threshold:
        raise ValueError(
            f"no sketch resolves a share of {min_share}; count the products' lines instead"
        )
    lines = open_tables(spark, source)["orderitems"]
    sketches = (
        lines.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("lines"),
            expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS sketch"),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {math.ceil(1 / threshold)})"
    )
    # Spark can't combine zero sketches. Group by a constant so that empty input produces no rows.
    merged = sketches.groupBy(lit("all")).agg(
        top_k.alias("leaders"), F.sum("lines").alias("total_lines")
    )
    estimates = merged.select(inline("leaders"), "total_lines").toDF(
        "product_id", "approx_lines", "total_lines"
    )
    return estimates.filter(col("approx_lines") >= threshold * col("total_lines"))


def _customer_sketch() -> Column:
    return hll_sketch_agg("customer_id", HLL_LOG_REGISTERS).alias("customers")


def _estimate_distinct_customers() -> Column:
    return hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers")
