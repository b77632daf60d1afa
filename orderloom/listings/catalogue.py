"""Product, department and inventory listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderloom import facts
from orderloom.functions.money import line_amount, mean_amount
from orderloom.model import MONEY, TABLES
from orderloom.operators.combine import join_children
from orderloom.operators.ordered import Ranking, rank
from orderloom.reports.stock import short_positions, shortage
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import materialize


def product_catalogue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full product catalogue with its declared schema."""
    return open_tables(spark, source)["products"].select(TABLES["products"].columns)


def products_per_department(spark: SparkSession, source: Source) -> DataFrame:
    """Count products per department, with zero for empty departments."""
    tables = open_tables(spark, source)
    counts = (
        tables["products"]
        .groupBy("department_id")
        .agg(count("product_id").alias("product_count"))
    )
    return (
        facts.get_departments(tables)
        .join(counts, "department_id", "left")
        .fillna(0, "product_count")
    )


def department_assortment(spark: SparkSession, source: Source) -> DataFrame:
    """Join departments to their products and order lines, with nulls for empty departments and unsold products."""
    tables = open_tables(spark, source)
    product_lines = join_children(
        facts.get_product_departments(tables), tables["orderitems"], "product_id"
    )
    department_lines = facts.get_departments(tables).join(
        product_lines, "department_id"
    )
    referenced_ids = tables["products"].select("department_id").distinct()
    empty_departments = facts.get_departments(tables).join(
        referenced_ids, "department_id", "left_anti"
    )
    assortment = department_lines.unionByName(
        empty_departments, allowMissingColumns=True
    )
    return assortment.select(
        "department_id", "department_name", "product_id", "orderitem_id", "quantity"
    )


def product_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Sum units and revenue per catalogue product over all order lines, with nulls for unsold products."""
    tables = open_tables(spark, source)
    agg_exprs = [
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("revenue"),
    ]
    sales = tables["orderitems"].groupBy("product_id").agg(*agg_exprs)
    return (
        tables["products"]
        .select("product_id", "product_name")
        .join(sales, "product_id", "left")
    )


def mean_line_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the unweighted mean price charged per product, rounded to cents (half away from zero)."""
    mean_price = F.round(mean_amount(F.sum("unit_price"), count("*")), 2).cast(MONEY)
    return (
        open_tables(spark, source)["orderitems"]
        .groupBy("product_id")
        .agg(mean_price.alias("mean_price"))
    )


def product_unit_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank sold products by units within each department, over all order lines."""
    tables = open_tables(spark, source)
    units = (
        tables["orderitems"].groupBy("product_id").agg(F.sum("quantity").alias("units"))
    )
    sold_products = materialize(
        facts.get_product_departments(tables).join(units, "product_id")
    )
    return rank(sold_products, department_rank=Ranking("units", ["department_id"]))


def stock_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stock position's gap to its reorder threshold. A positive gap indicates a shortage."""
    positions = facts.get_latest_records(open_tables(spark, source), "inventory")
    stock = col("quantity_on_hand").alias("stock")
    gap = shortage().alias("gap")
    return positions.select("product_id", "warehouse_id", stock, gap)


def positions_below_threshold(spark: SparkSession, source: Source) -> DataFrame:
    """Return low-stock positions by ID, including those with unknown products or warehouses."""
    low_stock = short_positions(
        facts.get_latest_records(open_tables(spark, source), "inventory")
    )
    return low_stock.select(
        "product_id", "warehouse_id", "quantity_on_hand", "reorder_threshold"
    )
