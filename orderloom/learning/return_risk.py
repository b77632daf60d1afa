"""Predict the return risk of delivered orders.

Features are the order's size and the excess historical return rates of its departments, products and customer.
These statistics are joined from lookup tables, and a small logistic regression is trained on the features.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, log, log1p

from orderloom import facts
from orderloom.functions.money import line_amount, coalesce_zero
from orderloom.learning.training import (
    CUTOFF,
    get_model_path,
    save_model,
    split_by_cutoff,
    ensure_both_classes,
)
from orderloom.sources.landing import Source, Tables, open_tables
from orderloom.sources.scratch import materialize, output_folder

# Smoothing constants: the line or order count at which a department, product or customer rate gets 50% weight.
_DEPARTMENT_LINES = 50
_PRODUCT_LINES = 250
_CUSTOMER_ORDERS = 40
_FEATURES = [
    "log_lines",
    "log_value",
    "department_mean",
    "department_max",
    "product_mean",
    "customer",
]


def return_risk_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train on delivered orders created before ``cutoff``, save the model, and score those created on or after it."""
    tables = open_tables(spark, source)
    output_dir = output_folder(spark, output_dir)
    returned = (
        tables["order_returns"].groupBy("order_id").agg(lit(True).alias("was_returned"))
    )
    delivered = tables["customer_orders"].filter(facts.has_status(facts.DELIVERED))
    train_df, test_df = split_by_cutoff(
        delivered.join(returned, "order_id", "left").fillna(False, "was_returned"),
        cutoff,
    )

    labeled_df = train_df.select(
        "order_id", "customer_id", col("was_returned").cast("double").alias("label")
    )
    save_model(
        spark, output_dir, lambda path: _fit(materialize(labeled_df), tables, path)
    )
    scored_df = score_return_risk(
        test_df.select("order_id", "customer_id", "was_returned"), tables, output_dir
    )
    return scored_df.drop("customer_id")


def score_return_risk(orders: DataFrame, tables: Tables, output_dir: str) -> DataFrame:
    """Add ``risk`` to the ``orders`` that have lines in ``tables``, using the model saved in ``output_dir``."""
    path = get_model_path(orders.sparkSession, output_dir)
    features_df = _assemble_features(_with_features(orders, tables["orderitems"], path))
    scored_df = LogisticRegressionModel.load(f"{path}/weights").transform(features_df)
    return scored_df.select(
        *orders.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def _fit(orders: DataFrame, tables: Tables, path: str) -> None:
    """Fit and save the lookup tables and the model. An order's ``surplus`` is its label minus the base return rate."""
    (base_rate,) = orders.agg(coalesce_zero(avg("label"))).first()
    surplus = col("label") - base_rate
    customers = orders.groupBy("customer_id").agg(
        F.sum(surplus).alias("surplus"), count("*").alias("orders")
    )
    customers.write.parquet(f"{path}/customers")

    product_stats = tables["orderitems"].join(orders, "order_id").groupBy("product_id")
    product_stats = product_stats.agg(
        F.sum(surplus).alias("surplus"), count("*").alias("lines")
    )
    products = materialize(
        facts.get_product_departments(tables)
        .join(product_stats, "product_id", "left")
        .fillna(0)
    )
    excess_rate = F.sum("surplus") / (F.sum("lines") + _DEPARTMENT_LINES)
    departments = products.groupBy("department_id").agg(
        excess_rate.alias("department_excess")
    )
    products.join(materialize(departments), "department_id").write.parquet(
        f"{path}/products"
    )

    train_df = _with_features(
        orders, tables["orderitems"], path, own_surplus=surplus
    ).select("label", *_FEATURES)
    train_df = _assemble_features(ensure_both_classes(materialize(train_df), blank=0.0))
    LogisticRegression(family="binomial", regParam=0.01, maxIter=15, tol=1e-4).fit(
        train_df
    ).save(f"{path}/weights")


def _with_features(
    orders: DataFrame, lines: DataFrame, path: str, own_surplus: Column | int = 0
) -> DataFrame:
    """Add feature columns to each order, subtracting a training order's ``own_surplus`` to avoid target leakage."""
    read_parquet = orders.sparkSession.read.parquet
    smoothing_weight = 1 / (col("lines") + _PRODUCT_LINES)
    order_features = (
        lines.join(read_parquet(f"{path}/products"), "product_id", "left")
        .fillna(0, ["surplus", "lines", "department_excess"])
        .groupBy("order_id")
        .agg(
            log(count("*")).alias("log_lines"),
            log1p(greatest(F.sum(line_amount().cast("double")), lit(0))).alias(
                "log_value"
            ),
            avg("department_excess").alias("department_mean"),
            F.max("department_excess").alias("department_max"),
            avg(col("surplus") * smoothing_weight).alias("product_mean"),
            avg(smoothing_weight).alias("belief"),
        )
    )
    return (
        orders.join(order_features, "order_id")
        .join(read_parquet(f"{path}/customers"), "customer_id", "left")
        .withColumn("product_mean", col("product_mean") - own_surplus * col("belief"))
        .withColumn(
            "customer",
            coalesce_zero(
                (col("surplus") - own_surplus) / (col("orders") + _CUSTOMER_ORDERS)
            ),
        )
    )


def _assemble_features(features_df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        features_df
    )
