"""Customer, payment and review listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from orderloom import facts
from orderloom.sources.landing import Source, open_tables


def customer_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return every customer's full name."""
    return facts.get_customer_names(open_tables(spark, source))


def orders_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders for each known customer who has any. Customers with the same name are counted separately."""
    tables = open_tables(spark, source)
    counts = (
        tables["customer_orders"]
        .groupBy("customer_id")
        .agg(count("*").alias("order_count"))
    )
    return facts.get_customer_names(tables).join(counts, "customer_id")


def paid_without_bank(
    spark: SparkSession, source: Source, bank_method: str = "transfer"
) -> DataFrame:
    """Return paid payments with a non-null method other than bank transfer, for payment provider settlement."""
    payments = open_tables(spark, source)["payments"]
    paid = payments.filter(
        (col("current_status") == facts.PAID) & (col("payment_method") != bank_method)
    )
    return paid.select("payment_id", "order_id", "payment_method", "amount").distinct()


def middling_reviews(
    spark: SparkSession, source: Source, low: int = 2, high: int = 4
) -> DataFrame:
    """Return the latest reviews rated between ``low`` and ``high``, inclusive."""
    reviews = facts.get_latest_reviews(open_tables(spark, source)).filter(
        col("rating").between(low, high)
    )
    return reviews.select("review_id", "customer_id", "product_id", "rating")
