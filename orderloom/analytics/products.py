"""Product sales rankings, ABC classification, price deviation and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, rank, when

from orderloom import facts
from orderloom.functions.money import line_amount
from orderloom.functions.times import month_of
from orderloom.operators.ordered import with_preceding_sum
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import materialize


def top_products_by_department(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by units sold on active orders per department and month, including ties.

    Spark applies the rank limit within each task before the shuffle, so no single task sorts an entire large department.
    """
    tables = open_tables(spark, source)
    rank_window = Window.partitionBy("sales_month", "department_id").orderBy(
        desc("units")
    )
    return (
        facts.get_active_order_lines(tables)
        .groupBy(month_of("created_at").alias("sales_month"), "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue"))
        .join(facts.get_product_departments(tables), "product_id")
        .withColumn("rank", rank().over(rank_window))
        .filter(col("rank") <= top_n)
        .withColumn("units_rank", col("rank").cast("bigint"))
        .select(
            "sales_month",
            "department_id",
            "product_id",
            "units",
            "revenue",
            "units_rank",
        )
    )


def product_abc_classes(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes based on the cumulative revenue share of higher-ranked products.

    Only products with positive revenue from active orders are included.
    """
    lines = facts.get_active_order_lines(open_tables(spark, source))
    revenues = lines.groupBy("product_id").agg(F.sum(line_amount()).alias("revenue"))
    revenues = materialize(revenues.filter(col("revenue") > 0))
    preceding_sum = col("before")
    total = col("total")
    abc_class = (
        when(preceding_sum * 100 < total * a_percent, "A")
        .when(preceding_sum * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return (
        with_preceding_sum(
            revenues, "before", col("revenue"), [desc("revenue"), "product_id"]
        )
        .withColumn("total", revenues.agg(F.sum("revenue")).scalar())
        .withColumns(
            {
                "cumulative_revenue": preceding_sum + col("revenue"),
                "abc_class": abc_class,
            }
        )
        .drop("before", "total")
    )


def price_deviation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare unit prices on active order lines with list prices to find discounts and pricing errors."""
    tables = open_tables(spark, source)
    unit_price = col("unit_price")
    list_price = col("list_price")
    line_count = col("lines")
    # Products have few distinct prices, so pre-aggregating by price reduces join skew from best-sellers.
    by_price = facts.get_active_order_lines(tables).groupBy("product_id", "unit_price")
    by_price = by_price.agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
    return (
        by_price.join(
            tables["products"].select(
                "product_id", col("unit_price").alias("list_price")
            ),
            "product_id",
        )
        .groupBy("product_id", "list_price")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(when(unit_price < list_price, line_count).otherwise(0)).alias(
                "lines_below"
            ),
            F.sum(when(unit_price > list_price, line_count).otherwise(0)).alias(
                "lines_above"
            ),
            F.min(unit_price).alias("lowest_price"),
            F.sum(col("units") * (list_price - unit_price)).alias("discount_given"),
        )
    )


def product_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ratings for every product, overall and from verified buyers.

    A review is verified if the customer has a delivered order for the product, placed at or before the review time.
    """
    tables = open_tables(spark, source)
    first_purchases = (
        tables["orderitems"]
        .join(
            tables["customer_orders"].filter(facts.has_status(facts.DELIVERED)),
            "order_id",
        )
        .groupBy("customer_id", "product_id")
        .agg(F.min("created_at").alias("bought_at"))
    )
    verified_rating = when(col("bought_at") <= col("created_at"), col("rating"))
    ratings = (
        facts.get_latest_reviews(tables)
        .join(first_purchases, ["customer_id", "product_id"], "left")
        .groupBy("product_id")
        .agg(
            count("*").alias("review_count"),
            count_if(facts.is_low_rating()).alias("low_count"),
            avg("rating").alias("mean_rating"),
            count(verified_rating).alias("verified_count"),
            avg(verified_rating).alias("verified_mean_rating"),
        )
    )
    catalogue = tables["products"].select("product_id")
    return catalogue.join(ratings, "product_id", "left").fillna(
        0, ["review_count", "low_count", "verified_count"]
    )
