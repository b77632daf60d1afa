"""Exact decimal arithmetic. Monetary values are never converted to floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide

TOTAL_TYPE = "decimal(38,2)"


def line_amount() -> Column:
    """Return the order line amount: quantity times the price charged, not the catalogue price."""
    return col("quantity") * col("unit_price")


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with a zero of the same type."""
    return coalesce(value, lit(0))


def mean_amount(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half away from zero to six decimal places, or null if ``count`` is zero or null.

    Casting the dividend to maximum precision makes Spark divide at scale 6, which avoids double rounding.
    """
    return try_divide(total.cast(TOTAL_TYPE), count).cast("decimal(38,6)")
