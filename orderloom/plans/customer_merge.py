"""Merge duplicate customer records into one surviving record per person."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull

from orderloom.analytics.customers import customer_identity_clusters
from orderloom.facts import without_copies
from orderloom.functions.money import coalesce_zero
from orderloom.operators.combine import join_summary
from orderloom.session import Step, run_concurrently
from orderloom.sources.folders import VersionedFolder
from orderloom.sources.landing import Source, Tables, open_tables
from orderloom.sources.scratch import materialize, output_folder

_METRIC_COLUMNS = (
    "records_removed",
    "order_count",
    "orders_moved",
    "review_count",
    "reviews_dropped",
    "rating_total",
)


def merge_customers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Keep each person's first customer record and reassign the orders and reviews of its duplicates to it.

    Only the latest review per customer and product is kept. Returns merge metrics for each surviving customer.
    All tables are published atomically in one new folder (see ``merged_folder``), even if the run is interrupted.
    """
    tables = open_tables(spark, source)
    output_dir = output_folder(spark, output_dir)
    duplicates = customer_identity_clusters(spark, tables).filter(
        col("customer_id") != col("cluster_id")
    )
    survivor_mapping = materialize(
        duplicates.select("customer_id", col("cluster_id").alias("survivor_id"))
    )
    merged = _merged_tables(tables, survivor_mapping)

    def write_tables(path: str) -> None:
        writers = {
            name: partial(df.write.parquet, f"{path}/{name}.parquet")
            for name, df in merged.items()
        }
        run_concurrently(
            spark, {name: Step(writer) for name, writer in writers.items()}
        )

    VersionedFolder(spark, f"{output_dir}/merged").publish(write_tables, "merge")
    folder = merged_folder(spark, output_dir)
    outputs = {
        name: spark.read.schema(merged[name].schema).parquet(f"{folder}/{name}.parquet")
        for name in merged
    }
    return _merge_metrics(
        outputs, tables["customer_orders"].join(survivor_mapping, "customer_id")
    )


def merged_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the landing folder with the latest merge's ``customers``, ``customer_orders`` and ``reviews``.

    The folder also contains ``removed_customers``, ``dropped_reviews`` and ``incomplete_reviews``.
    """
    versions = VersionedFolder(spark, f"{output_dir}/merged")
    if not (latest_version := versions.newest()):
        raise FileNotFoundError(f"no merge has been finished in {output_dir}")
    return versions.path_of(latest_version)


def _merged_tables(tables: Tables, survivor_mapping: DataFrame) -> Tables:
    def remap_customer_ids(df: DataFrame) -> DataFrame:
        joined = df.join(survivor_mapping, "customer_id", "left")
        return joined.withColumn(
            "customer_id", coalesce("survivor_id", "customer_id")
        ).select(df.columns)

    # Select the latest writes using only the id columns, so the review comments are shuffled only once.
    review_key = ["customer_id", "product_id"]
    latest = (
        tables["reviews"]
        .dropna(subset=review_key)
        .groupBy(review_key)
        .agg(F.max("write_id").alias("write_id"))
    )
    latest = materialize(remap_customer_ids(latest))
    write_ids = join_summary(
        latest,
        latest.groupBy(review_key).agg(F.max("write_id").alias("last_id")),
        review_key,
    )
    review_writes = without_copies(tables["reviews"], "reviews")
    reviews = materialize(review_writes.drop(*review_key).join(write_ids, "write_id"))
    is_latest = col("write_id") == col("last_id")
    incomplete_reviews = tables["reviews"].filter(
        isnull("customer_id") | isnull("product_id")
    )
    return {
        "customers": tables["customers"].join(
            survivor_mapping, "customer_id", "left_anti"
        ),
        "customer_orders": remap_customer_ids(tables["customer_orders"]),
        "reviews": reviews.filter(is_latest).select(review_writes.columns),
        "removed_customers": survivor_mapping,
        "dropped_reviews": reviews.filter(~is_latest).select(review_writes.columns),
        "incomplete_reviews": without_copies(incomplete_reviews, "reviews"),
    }


def _merge_metrics(outputs: Tables, reassigned_orders: DataFrame) -> DataFrame:
    metrics = outputs["customers"].selectExpr("customer_id", "true AS is_known")
    for metric_df in (
        outputs["removed_customers"].selectExpr(
            "survivor_id AS customer_id", "1 AS records_removed"
        ),
        outputs["customer_orders"].selectExpr("customer_id", "1 AS order_count"),
        reassigned_orders.selectExpr("survivor_id AS customer_id", "1 AS orders_moved"),
        outputs["reviews"].selectExpr(
            "customer_id", "1 AS review_count", "rating AS rating_total"
        ),
        outputs["dropped_reviews"].selectExpr("customer_id", "1 AS reviews_dropped"),
    ):
        metrics = metrics.unionByName(metric_df, allowMissingColumns=True)
    sums = [coalesce_zero(F.sum(name)).alias(name) for name in _METRIC_COLUMNS]
    totals = metrics.groupBy("customer_id").agg(
        *sums, F.max("is_known").alias("is_known")
    )
    return totals.filter("is_known").drop("is_known")
