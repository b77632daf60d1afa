"""Inventory coverage, allocation and valuation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from orderloom import facts
from orderloom.functions.money import coalesce_zero
from orderloom.functions.times import day_of, start_of_day, month_of, parse_time
from orderloom.operators.combine import join_summary
from orderloom.operators.ordered import with_preceding_sum
from orderloom.reports.stock import shortage
from orderloom.sources.landing import Source, Tables, open_tables
from orderloom.sources.scratch import materialize

RECENT_DAYS = 90


def stock_cover(
    spark: SparkSession, source: Source, as_of: date = facts.AS_OF
) -> DataFrame:
    """Compute days of stock cover per product from its sales rate over the 90 days ending on ``as_of``."""
    tables = open_tables(spark, source)
    end = as_of + timedelta(days=1)
    is_recent = (col("created_at") >= start_of_day(end - timedelta(RECENT_DAYS))) & (
        col("created_at") < start_of_day(end)
    )
    recent_lines = facts.get_active_order_lines(tables).filter(is_recent)
    units_sold = recent_lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold_90d")
    )
    days_of_cover = when(
        col("units_sold_90d") > 0,
        RECENT_DAYS * col("units_on_hand") / col("units_sold_90d"),
    )
    return (
        tables["products"]
        .select("product_id")
        .join(_units_on_hand(tables), "product_id", "left")
        .join(units_sold, "product_id", "left")
        .fillna(0)
        .withColumn("days_of_cover", days_of_cover)
    )


def pending_order_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each product's stock to pending order lines in FIFO order and report backordered quantities.

    Lines can be partially allocated. The running total is computed in ranges so that a best-selling product isn't
    processed in a single task.
    """
    tables = open_tables(spark, source)
    pending_orders = tables["customer_orders"].filter(facts.has_status(facts.PENDING))
    lines = (
        tables["orderitems"]
        .filter(col("quantity") > 0)
        .join(pending_orders, "order_id")
    )
    lines = materialize(
        lines.select("orderitem_id", "order_id", "product_id", "quantity", "created_at")
    )
    queued_lines = with_preceding_sum(
        lines, "ahead", col("quantity"), ["created_at", "orderitem_id"], ["product_id"]
    )
    remaining_units = greatest(coalesce_zero("units_on_hand") - col("ahead"), lit(0))
    return (
        join_summary(queued_lines, _units_on_hand(tables), "product_id", "left")
        .select(
            "orderitem_id",
            "order_id",
            "product_id",
            "quantity",
            least("quantity", remaining_units).alias("allocated"),
        )
        .withColumn("backordered", col("quantity") - col("allocated"))
    )


def stock_transfer_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Plan transfers that cover shortages with stock that other known warehouses hold above their own threshold.

    Each product's surpluses and shortages are converted to cumulative intervals, largest first, and matched where they
    overlap. A single sweep over the interval endpoints finds the transfers without cross joining warehouses.
    """
    tables = open_tables(spark, source)
    positions = facts.get_latest_records(tables, "inventory").join(
        facts.get_warehouses(tables), "warehouse_id", "left_semi"
    )
    has_shortage = shortage() > 0
    units = when(has_shortage, shortage()).otherwise(
        least(-shortage(), col("quantity_on_hand"))
    )
    cumulative_window = Window.partitionBy("product_id", has_shortage).orderBy(
        desc(units), "warehouse_id"
    )
    # A product has at most one row per known warehouse, so these window partitions stay small.
    sweep_window = Window.partitionBy("product_id").orderBy(desc("end"))

    def get_interval_warehouse(condition: Column) -> Column:
        return last(when(condition, col("warehouse_id")), ignorenulls=True).over(
            sweep_window
        )

    return (
        positions.filter(shortage().isNotNull() & (units > 0))
        .withColumn("end", F.sum(units).over(cumulative_window))
        .select(
            "product_id",
            get_interval_warehouse(~has_shortage).alias("from_warehouse_id"),
            get_interval_warehouse(has_shortage).alias("to_warehouse_id"),
            (col("end") - lead("end", 1, 0).over(sweep_window)).alias("units"),
        )
        .dropna()
        .filter(col("units") > 0)
    )


def shortage_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of consecutive below-threshold stock counts per product and warehouse.

    Each run includes the write that ended it, if any. Reads the full feed history and skips counts with null values.
    """
    position_keys = ["product_id", "warehouse_id"]
    history = open_tables(spark, source)["inventory"].select(
        *position_keys, "write_id", shortage().alias("shortage")
    )
    has_shortage = col("shortage") > 0
    # Gaps and islands: a run's rows and the row that ends it all have the same number of preceding non-shortage rows.
    stock_counts = with_preceding_sum(
        history.dropna().distinct(),
        "spell",
        (~has_shortage).cast("int"),
        ["write_id"],
        position_keys,
    )
    return (
        stock_counts.groupBy(*position_keys, "spell")
        .agg(
            F.min("write_id").alias("first_write_id"),
            count_if(has_shortage).alias("short_counts"),
            F.max("shortage").alias("deepest_shortage"),
            F.max(when(~has_shortage, col("write_id"))).alias("ended_by_write_id"),
        )
        .filter(col("short_counts") > 0)
        .drop("spell")
    )


def _units_on_hand(tables: Tables) -> DataFrame:
    """Sum each product's stock across all warehouses, treating null and negative quantities as zero."""
    positions = facts.get_latest_records(tables, "inventory")
    return positions.groupBy("product_id").agg(
        F.sum(greatest("quantity_on_hand", lit(0))).alias("units_on_hand")
    )


def month_end_stock_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute month-end stock value at catalogue prices per warehouse and department.

    The latest dated count per product and warehouse is forward-filled, and negative counts are treated as zero. Totals
    are cumulative sums of monthly deltas, which avoids a row per position for the months in which it wasn't counted.
    """
    tables = open_tables(spark, source)
    position_keys = ["product_id", "warehouse_id"]
    group_keys = ["warehouse_id", "department_id"]
    stock_counts = tables["inventory"].withColumn(
        "time", parse_time(col("updated_at").cast("string"))
    )
    latest_quantity = F.max(
        struct("time", *{"write_id"} & set(stock_counts.columns), "quantity_on_hand")
    )["quantity_on_hand"]
    monthly_positions = (
        stock_counts.dropna(subset=["time", "quantity_on_hand"])
        .join(facts.get_warehouses(tables), "warehouse_id", "left_semi")
        .groupBy(*position_keys, trunc(day_of("time"), "month").alias("month"))
        .agg(greatest(latest_quantity, lit(0)).alias("units"))
        .withColumn(
            "before",
            lag("units").over(Window.partitionBy(position_keys).orderBy("month")),
        )
        .join(tables["products"], "product_id")
    )
    units_delta = col("units") - coalesce_zero("before")
    monthly_deltas = materialize(
        monthly_positions.groupBy(*group_keys, "month").agg(
            count("*").alias("counted"),
            count_if(isnull("before")).alias("position_count"),
            F.sum(units_delta).alias("units"),
            F.sum(units_delta * col("unit_price")).alias("stock_value"),
        )
    )
    month_ranges = monthly_deltas.groupBy(group_keys).agg(F.min("month").alias("first"))
    month_ranges = month_ranges.withColumn(
        "last", monthly_deltas.agg(F.max("month")).scalar()
    )
    month_spine = month_ranges.select(
        *group_keys,
        explode(sequence("first", "last", expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    cumulative_window = Window.partitionBy(group_keys).orderBy("month")
    running_totals = {
        name: F.sum(name).over(cumulative_window)
        for name in ("position_count", "units", "stock_value")
    }
    carried_positions = (col("position_count") - coalesce_zero("counted")).alias(
        "carried_positions"
    )
    stock = month_spine.join(
        monthly_deltas, [*group_keys, "month"], "left"
    ).withColumns(running_totals | {"stock_month": month_of("month")})
    return stock.select(
        "stock_month",
        *group_keys,
        "position_count",
        carried_positions,
        "units",
        "stock_value",
    )
