"""Scratch space on shared cluster storage, so intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.folders import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The directory created by ``materialize`` for each DataFrame. ``release`` can only delete these.
_materialized: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted on application exit, and return its path."""
    path = f"{shared_folder(spark).rstrip('/')}/orderloom-{uuid.uuid4().hex}"
    Folder(spark, path).create_temporary()
    return path


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch directory for a trial run if it is None."""
    return scratch_folder(spark) if output_dir is None else str(output_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark)
    df.write.parquet(f"{scratch_dir}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _materialized[materialized_df] = Folder(spark, scratch_dir)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of materialized DataFrames, which must not be read again. Others are ignored."""
    for df in dfs:
        if folder := _materialized.pop(df, None):
            folder.remove_temporary()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
