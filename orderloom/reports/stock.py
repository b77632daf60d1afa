"""Report on inventory below its reorder threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from orderloom import facts
from orderloom.sources.landing import Source, open_tables


def shortage() -> Column:
    """Return the reorder threshold minus the quantity on hand; negative when stock exceeds the threshold."""
    return col("reorder_threshold").cast("bigint") - col("quantity_on_hand")


def short_positions(positions: DataFrame) -> DataFrame:
    """Return positions strictly below their threshold, with ``shortage_amount``. Null quantities are excluded."""
    is_low_stock = col("quantity_on_hand") < col("reorder_threshold")
    return positions.filter(is_low_stock).withColumn("shortage_amount", shortage())


def low_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return positions below their reorder threshold, with product and warehouse names, largest shortage first."""
    tables = open_tables(spark, source)
    return (
        short_positions(facts.get_latest_records(tables, "inventory"))
        .join(facts.get_warehouses(tables), "warehouse_id")
        .join(tables["products"], "product_id")
        .orderBy(desc("shortage_amount"), "product_id", "warehouse_id")
        .select("product_name", "warehouse_name", "quantity_on_hand", "shortage_amount")
    )
