"""Predict customer churn, defined as placing no order within the prediction horizon.

Training examples are point-in-time customer snapshots, labelled by whether the customer ordered during the following
horizon. A logistic regression is fitted on recency, frequency and monetary (RFM) features.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from orderloom import facts
from orderloom.functions.times import day_of
from orderloom.learning.training import get_model_path, save_model, ensure_both_classes
from orderloom.sources.landing import Source, Tables, open_tables
from orderloom.sources.scratch import materialize, output_folder

# Number of training snapshots, spaced one horizon apart. Four quarters average out seasonality.
_SNAPSHOTS = 4
_RECENT_DAYS = (30, 90, 180, 365)


def customer_churn_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = date(2025, 10, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Train on orders before ``cutoff``, save the model, and score churn risk for the next ``horizon_days``."""
    output_dir = output_folder(spark, output_dir)
    daily_orders = materialize(aggregate_daily_orders(open_tables(spark, source)))

    def fit_and_save(path: str) -> None:
        snapshot_dates = [
            cutoff - timedelta(days=horizon_days * offset)
            for offset in range(1, _SNAPSHOTS + 1)
        ]
        history = daily_orders.filter(col("day") < cutoff).withColumn(
            "as_of", explode(lit(snapshot_dates))
        )
        label = col("churned").cast("double").alias("label")
        train_df = _build_customer_snapshots(history, horizon_days).select(
            label, *_feature_columns()
        )
        train_df = _assemble_features(
            ensure_both_classes(materialize(train_df), blank=0.0)
        )
        classifier = LogisticRegression(
            family="binomial", regParam=0.003, maxIter=25, tol=1e-4
        )
        classifier.fit(train_df).save(f"{path}/weights")

    save_model(spark, output_dir, fit_and_save)
    return score_churn(daily_orders, cutoff, output_dir, horizon_days)


def aggregate_daily_orders(tables: Tables) -> DataFrame:
    """Aggregate active orders with at least one line into ``(customer_id, day, orders, spending)``."""
    by_customer_day = facts.get_orders_with_totals(tables).groupBy(
        "customer_id", day_of("created_at").alias("day")
    )
    return by_customer_day.agg(
        count("*").alias("orders"),
        F.sum("order_value").cast("double").alias("spending"),
    )


def score_churn(
    daily_orders: DataFrame, as_of: date, output_dir: str, horizon_days: int = 90
) -> DataFrame:
    """Return the churn risk and actual ``churned`` label for each customer with ``daily_orders`` before ``as_of``."""
    snapshots = _build_customer_snapshots(
        daily_orders.withColumn("as_of", lit(as_of)), horizon_days
    )
    model = LogisticRegressionModel.load(
        f"{get_model_path(daily_orders.sparkSession, output_dir)}/weights"
    )
    predictions = model.transform(
        _assemble_features(
            snapshots.select("customer_id", "churned", *_feature_columns())
        )
    )
    return predictions.select(
        "customer_id",
        "churned",
        vector_to_array(col("probability"))[1].alias("churn_risk"),
    )


def _build_customer_snapshots(daily_orders: DataFrame, horizon_days: int) -> DataFrame:
    """Build a snapshot per customer and ``as_of`` date. Only the ``churned`` label uses data on or after that date."""
    days_ago = datediff("as_of", "day")

    def before_snapshot(value: Column) -> Column:
        return when(days_ago > 0, value)

    snapshots = daily_orders.groupBy("customer_id", "as_of").agg(
        (~bool_or(days_ago.between(1 - horizon_days, 0))).alias("churned"),
        F.min(before_snapshot(days_ago)).alias("recency"),
        F.max(before_snapshot(days_ago)).alias("tenure"),
        count(before_snapshot(days_ago)).alias("visits"),
        F.sum(before_snapshot(col("orders"))).alias("orders"),
        F.sum(before_snapshot(col("spending"))).alias("spending"),
        *[
            count_if(days_ago.between(1, lookback)).alias(f"visits_{lookback}")
            for lookback in _RECENT_DAYS
        ],
    )
    return snapshots.filter(col("visits") > 0)


def _feature_columns() -> list[Column]:
    log_recency = log("recency")
    log_tenure = log("tenure")
    log_visits = log("visits")
    # Expected number of visits since the customer's last one, based on their visit rate up to that point.
    missed_visits = (
        col("recency") * (col("visits") - 1) / (col("tenure") - col("recency") + 30)
    )
    features = [
        log_recency,
        log_tenure,
        log_visits,
        log_recency**2,
        log_recency * log_visits,
        log1p(missed_visits),
        log("orders"),
    ]
    features += [log1p(greatest(col("spending") / col("orders"), lit(0)))]
    features += [log1p(f"visits_{lookback}") for lookback in _RECENT_DAYS]
    return [feature.alias(f"feature_{index}") for index, feature in enumerate(features)]


def _assemble_features(df: DataFrame) -> DataFrame:
    feature_cols = [name for name in df.columns if name.startswith("feature_")]
    return VectorAssembler(inputCols=feature_cols, outputCol="features").transform(df)
