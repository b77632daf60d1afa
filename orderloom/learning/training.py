"""Shared helpers for model jobs: time-based train/test splits and model persistence."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderloom.functions.times import start_of_day
from orderloom.sources.folders import VersionedFolder

# Default train/test cutoff: the first day that is scored and excluded from training.
CUTOFF = date(2025, 7, 1)


def split_by_cutoff(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows created before ``cutoff`` and rows created on or after it."""
    return df.filter(col("created_at") < start_of_day(cutoff)), df.filter(
        col("created_at") >= start_of_day(cutoff)
    )


def save_model(
    spark: SparkSession, output_dir: str, write: Callable[[str], object]
) -> None:
    """Call ``write`` to save a new model version, which replaces the previous one only after the write completes."""
    VersionedFolder(spark, f"{output_dir}/model").publish(write, "fit")


def get_model_path(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the latest model version saved in ``output_dir``."""
    models = VersionedFolder(spark, f"{output_dir}/model")
    if not (latest_version := models.newest()):
        raise FileNotFoundError(f"no model has been saved in {output_dir}")
    return models.path_of(latest_version)


def ensure_both_classes(train_df: DataFrame, blank: float | str) -> DataFrame:
    """Add one row per ``label`` with features set to ``blank``, so fitting works on single-class or empty data."""
    features = [lit(blank).alias(name) for name in train_df.columns if name != "label"]
    labels = train_df.sparkSession.range(2, numPartitions=1)
    placeholder_df = labels.select(col("id").cast("double").alias("label"), *features)
    return train_df.unionByName(placeholder_df)
