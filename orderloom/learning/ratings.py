"""Predict ratings from the global mean plus product and customer biases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, least, lit

from orderloom import facts
from orderloom.learning.effects import AdditiveModel
from orderloom.learning.training import (
    CUTOFF,
    get_model_path,
    save_model,
    split_by_cutoff,
)
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import output_folder

_SHRINKAGE = {"product_id": 4, "customer_id": 8}


def rating_prediction(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train on reviews created before ``cutoff``, save the model, and predict the ratings given on or after it."""
    output_dir = output_folder(spark, output_dir)
    train_df, test_df = split_by_cutoff(
        facts.get_latest_reviews(open_tables(spark, source), "created_at"), cutoff
    )
    model = AdditiveModel.fit(train_df, "rating", _SHRINKAGE, fallback=3.0, sweeps=2)
    save_model(spark, output_dir, lambda path: model.save(spark, path))
    return predict_ratings(
        test_df.select("customer_id", "product_id", "rating"), output_dir
    )


def predict_ratings(pairs: DataFrame, output_dir: str) -> DataFrame:
    """Add ``predicted_rating``, clipped to [1, 5], to rows with ``customer_id`` and ``product_id``."""
    spark = pairs.sparkSession
    model = AdditiveModel.load(
        spark, get_model_path(spark, output_dir), list(_SHRINKAGE)
    )
    clipped_rating = least(greatest("predicted_rating", lit(1.0)), lit(5.0))
    return model.predict(pairs, "predicted_rating").withColumn(
        "predicted_rating", clipped_rating
    )
