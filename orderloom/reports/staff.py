"""Reports on team and seller performance. Each order is attributed to the employee who sold it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank

from orderloom import facts
from orderloom.sources.landing import Source, open_tables

SALES_TEAM = "Sales"


def team_leaderboard(
    spark: SparkSession, source: Source, team_type: str = SALES_TEAM
) -> DataFrame:
    """Return active order count and revenue for each team of the given type, highest revenue first."""
    tables = open_tables(spark, source)
    return (
        facts.with_seller_and_team(
            facts.aggregate_sales_by(tables, "employee_id"), tables
        )
        .filter(col("team_type") == team_type)
        .groupBy("team_name")
        .agg(
            F.sum("order_count").alias("total_orders"),
            F.sum("revenue").alias("total_revenue"),
        )
        .orderBy(desc("total_revenue"), "team_name")
    )


def employee_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank sellers from all teams by revenue from active orders, overall and within their team.

    Sellers are grouped by name, so teammates with the same name share a row. Ties share a rank and leave a gap.
    """
    tables = open_tables(spark, source)
    seller_revenue = (
        facts.with_seller_and_team(
            facts.aggregate_sales_by(tables, "employee_id"), tables
        )
        .groupBy("team_name", "employee_name")
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    # An unpartitioned window is safe here: there is at most one row per employee, regardless of order volume.
    revenue_window = Window.orderBy(desc("total_revenue"))
    return seller_revenue.select(
        rank().over(revenue_window).cast("bigint").alias("overall_rank"),
        "team_name",
        "employee_name",
        "total_revenue",
        rank()
        .over(revenue_window.partitionBy("team_name"))
        .cast("bigint")
        .alias("team_rank"),
    ).orderBy("overall_rank", "team_name", "employee_name")
