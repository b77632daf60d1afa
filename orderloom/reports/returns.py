"""Report on high-value returns, classified by impact."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from orderloom import facts
from orderloom.functions.money import mean_amount
from orderloom.sources.landing import Source, Tables, open_tables


class ImpactThresholds(NamedTuple):
    """Thresholds for an impact level: a refund above ``refund``, or at least ``units`` returned units."""

    refund: int
    units: int


# Default thresholds for the two highest impact levels.
CRITICAL = ImpactThresholds(refund=350, units=10)
SIGNIFICANT = ImpactThresholds(refund=50, units=5)


def impact_level(
    critical: ImpactThresholds = CRITICAL, significant: ImpactThresholds = SIGNIFICANT
) -> Column:
    def meets(thresholds: ImpactThresholds) -> Column:
        return (col("refund_amount") > thresholds.refund) | (
            col("total_items_returned") >= thresholds.units
        )

    level = (
        when(meets(critical), "Critical Loss")
        .when(meets(significant), "Significant")
        .otherwise("Minor")
    )
    return level.alias("impact_level")


def returned_units(tables: Tables) -> DataFrame:
    """Compute ``(return_id, total_items_returned)`` for each return that has items."""
    items = facts.get_latest_records(tables, "returnitems")
    return items.groupBy("return_id").agg(
        F.sum("quantity").alias("total_items_returned")
    )


def above_mean_refund(returns: DataFrame) -> DataFrame:
    """Filter to returns whose refund is strictly above the mean of all non-null refunds."""
    mean_refund = returns.agg(
        mean_amount(F.sum("refund_amount"), count("refund_amount"))
    )
    return returns.filter(col("refund_amount") > mean_refund.scalar())


def high_value_returns(
    spark: SparkSession,
    source: Source,
    critical: ImpactThresholds = CRITICAL,
    significant: ImpactThresholds = SIGNIFICANT,
) -> DataFrame:
    """List returns that have items and a refund above the mean, classified by impact, largest refund first.

    The mean is computed over all returns, including rejected returns and those without items.
    """
    tables = open_tables(spark, source)
    return (
        above_mean_refund(tables["order_returns"])
        .join(returned_units(tables), "return_id")
        .select(
            "return_id",
            "order_id",
            "total_items_returned",
            "refund_amount",
            impact_level(critical, significant),
        )
        .orderBy(desc("refund_amount"), "return_id")
    )
