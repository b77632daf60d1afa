"""Segment customers by recency, frequency and monetary value (RFM) using k-means."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, lit, log, log1p

from orderloom.analytics.customers import build_rfm_profiles
from orderloom.learning.training import get_model_path, save_model
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import output_folder


def customer_segments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Assign a ``segment`` to every customer with purchases, and save the fitted scaler and k-means model."""
    profiles = build_rfm_profiles(open_tables(spark, source))
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    scaler = StandardScaler(
        inputCol="point", outputCol="features", withMean=True, withStd=True
    )
    # Only the row solver handles having fewer distinct customers than segments.
    kmeans = KMeans(
        k=segments,
        predictionCol="segment",
        maxIter=60,
        tol=0.005,
        seed=seed,
        solver="row",
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(_with_feature_vector(profiles))
    save_model(spark, output_folder(spark, output_dir), model.save)
    return model.transform(_with_feature_vector(profiles)).select(
        *profiles.columns, "segment"
    )


def assign_segments(profiles: DataFrame, output_dir: str) -> DataFrame:
    """Assign each profile the ``segment`` with the nearest centroid, using the model saved in ``output_dir``."""
    model = PipelineModel.load(get_model_path(profiles.sparkSession, output_dir))
    return model.transform(_with_feature_vector(profiles)).select(
        *profiles.columns, "segment"
    )


def _with_feature_vector(profiles: DataFrame) -> DataFrame:
    """Add the RFM feature vector. Order count and spending are log-scaled so outliers don't dominate the clusters."""
    spending = greatest(col("total_spending").cast("double"), lit(0.0))
    features = array(
        col("recency_days").cast("double"), log("order_count"), log1p(spending)
    )
    return profiles.withColumn("point", array_to_vector(features))
