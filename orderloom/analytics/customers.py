"""Customer revenue ranking, RFM scoring, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    month,
    regexp_replace,
    trim,
    trunc,
    when,
    year,
)

from orderloom import facts
from orderloom.functions.text import fold
from orderloom.functions.times import day_of, days_between, month_of
from orderloom.operators.combine import join_summary
from orderloom.operators.components import connected_components
from orderloom.operators.ordered import Ranking, rank
from orderloom.sources.landing import Source, Tables, open_tables
from orderloom.sources.scratch import materialize

# Telephone numbers with fewer digits are treated as placeholders.
MIN_TELEPHONE_DIGITS = 7


def customer_revenue_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank known customers with purchases by their spending on active orders, overall and within each postal code."""
    tables = open_tables(spark, source)
    spending = facts.aggregate_sales_by(tables, "customer_id").join(
        tables["customers"], "customer_id"
    )
    spending = materialize(
        spending.select(
            "customer_id", "postal_code", col("revenue").alias("total_spending")
        )
    )
    return rank(
        spending,
        overall_rank=Ranking("total_spending"),
        local_rank=Ranking("total_spending", ["postal_code"]),
    )


def build_rfm_profiles(tables: Tables) -> DataFrame:
    """Return ``recency_days``, ``order_count`` and ``total_spending`` per customer id, over orders that have a total.

    Recency is relative to the latest such order across all customers.
    """
    sales = materialize(facts.aggregate_sales_by(tables, "customer_id"))
    return sales.withColumn("today", sales.agg(F.max("last_order_at")).scalar()).select(
        "customer_id",
        days_between("last_order_at", "today").alias("recency_days"),
        "order_count",
        col("revenue").alias("total_spending"),
    )


def customer_rfm_scores(
    spark: SparkSession, source: Source, levels: int = 5
) -> DataFrame:
    """Score each customer with purchases from 1 to ``levels`` on recency, frequency and spending.

    Scores are based on the fraction of customers who rank strictly worse, so ties get the same score.
    """
    profiles = build_rfm_profiles(open_tables(spark, source))
    rankings = {
        "recency_score": Ranking("recency_days"),
        "frequency_score": Ranking("order_count", ascending=True),
        "spending_score": Ranking("total_spending", ascending=True),
    }
    ranked = rank(profiles, **rankings).withColumn(
        "customers", profiles.agg(count("*")).scalar()
    )
    scores = {
        name: expr(f"int(1 + {levels:d} * ({name} - 1) div customers)")
        for name in rankings
    }
    return ranked.withColumns(scores).drop("customers")


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute active customers and revenue by monthly acquisition cohort and months since first order."""
    orders = facts.get_orders_with_totals(open_tables(spark, source))
    # Pre-aggregate to one row per customer and month so window partitions stay small, even for high-volume customers.
    activity = orders.groupBy(
        "customer_id", trunc(day_of("created_at"), "month").alias("month")
    )
    activity = activity.agg(F.sum("order_value").alias("revenue"))
    months_since = (
        (year("month") - year("cohort")) * 12 + month("month") - month("cohort")
    )
    return (
        activity.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            month_of("cohort").alias("cohort_month"), months_since.alias("months_since")
        )
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .select(
            "cohort_month", "months_since", "cohort_size", "active_customers", "revenue"
        )
    )


def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customer records that are transitively linked by a shared email or telephone number.

    Email matching ignores case, accents and surrounding spaces; telephone matching uses digits only. Each record links
    only to the lowest customer id with the same contact, so the edge count is linear rather than quadratic.
    """
    customers = open_tables(spark, source)["customers"]
    email = fold(trim("email"))
    digits = regexp_replace("telephone", "[^0-9]+", "")
    contact_cols = ["kind", "contact"]
    contacts = (
        customers.withColumns({"email": email, "telephone": digits})
        .unpivot("customer_id", ["email", "telephone"], *contact_cols)
        .filter(
            length("contact")
            >= when(col("kind") == "telephone", MIN_TELEPHONE_DIGITS).otherwise(1)
        )
    )
    contact_stats = contacts.groupBy(contact_cols).agg(
        F.min("customer_id").alias("first_holder"), count("*").alias("holders")
    )
    edges = join_summary(
        contacts, contact_stats.filter(col("holders") > 1), contact_cols
    ).select("customer_id", "first_holder")
    clusters = connected_components(customers.select("customer_id"), edges)
    return clusters.toDF("customer_id", "cluster_id", "cluster_size")
