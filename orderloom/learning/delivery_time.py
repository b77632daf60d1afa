"""Predict a shipment's transit days from the features available at creation: its warehouse and creation time.

The target is the inverse hyperbolic sine of the transit days. This approximates a log transform but is defined for zero
and negative values, so no shipment is dropped and outliers such as lost parcels don't skew a warehouse's estimate.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asinh, col, floor, hour, month, sinh, weekday

from orderloom.functions.times import day_of, start_of_day, transit_days
from orderloom.learning.effects import AdditiveModel
from orderloom.learning.training import (
    CUTOFF,
    get_model_path,
    save_model,
    split_by_cutoff,
)
from orderloom.reports.deliveries import HIGH_DAYS, LOW_DAYS
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import output_folder

_SHRINKAGE = {"warehouse_id": 3, "weekday": 10, "month": 30, "day_quarter": 30}


def delivery_time_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train on shipments delivered before ``cutoff``, save the model, and score those created on or after it."""
    output_dir = output_folder(spark, output_dir)
    delivered_df = open_tables(spark, source)["shipments"].dropna(subset="delivered_at")
    pre_cutoff_df, test_df = split_by_cutoff(
        delivered_df.withColumn("actual_days", transit_days()), cutoff
    )
    train_df = _with_time_features(
        pre_cutoff_df.filter(col("delivered_at") < start_of_day(cutoff))
    )

    default_mean = math.asinh((LOW_DAYS + HIGH_DAYS) / 2)
    model = AdditiveModel.fit(
        train_df.withColumn("level", asinh("actual_days")),
        "level",
        _SHRINKAGE,
        fallback=default_mean,
    )
    save_model(spark, output_dir, lambda path: model.save(spark, path))
    return predict_transit_days(test_df, output_dir).select(
        "shipment_id", "actual_days", "predicted_days"
    )


def predict_transit_days(shipments: DataFrame, output_dir: str) -> DataFrame:
    """Add ``predicted_days`` to rows with ``warehouse_id`` and ``created_at``, using the model in ``output_dir``."""
    spark = shipments.sparkSession
    model = AdditiveModel.load(
        spark, get_model_path(spark, output_dir), list(_SHRINKAGE)
    )
    predictions = model.predict(_with_time_features(shipments), "level")
    return predictions.select(*shipments.columns, sinh("level").alias("predicted_days"))


def _with_time_features(shipments: DataFrame) -> DataFrame:
    day = day_of("created_at")
    return shipments.withColumns(
        {
            "weekday": weekday(day),
            "month": month(day),
            "day_quarter": floor(hour("created_at") / 6),
        }
    )
