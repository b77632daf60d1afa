"""Conform incoming rows to their target table's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from orderloom.functions.times import parse_time
from orderloom.model import Table
from orderloom.operators.combine import union_all
from orderloom.sources.landing import FEED_SEQUENCE_COLUMNS, Source, open_tables

# Maps each feed that delivers timestamps as strings to the column that holds them.
TIME_TEXT_COLUMNS = {"inventory": "updated_at", "shipment_updates": "delivered_at"}


def fill_defaults(batch: DataFrame, table: Table) -> DataFrame:
    """Add the columns missing from ``batch``, using their declared default or null. Explicit nulls are preserved."""
    missing_fields = [
        field for field in table.fields if field.name not in batch.columns
    ]
    extra_columns = [name for name in batch.columns if name not in table.columns]
    filled = batch.withColumns(
        {field.name: lit(field.default).cast(field.dtype) for field in missing_fields}
    )
    return filled.select(*extra_columns, *table.columns)


def convert_time_text(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the feeds' timestamp strings and return each write's outcome: 'converted', 'missing' or 'failed'."""
    tables = open_tables(spark, source)

    def convert(name: str, column: str) -> DataFrame:
        outcome = (
            when(col("converted_at").isNotNull(), "converted")
            .when(col(column).isNull(), "missing")
            .otherwise("failed")
        )
        writes = (
            tables[name]
            .select(col(FEED_SEQUENCE_COLUMNS[name]).alias("row_id"), column)
            .distinct()
        )
        return writes.withColumn("converted_at", parse_time(col(column))).select(
            lit(name).alias("table_name"),
            "row_id",
            "converted_at",
            outcome.alias("outcome"),
        )

    return union_all(
        convert(name, column) for name, column in TIME_TEXT_COLUMNS.items()
    )
