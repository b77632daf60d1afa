"""Size broadcasts and partitions using the session's broadcast threshold and advisory partition size."""

from __future__ import annotations

import math
import re
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.folders import Folder


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if disabled."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def exceeds_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether the total input file size of ``rows`` exceeds the broadcast threshold, without running a job."""
    spark = rows.sparkSession
    files = [] if rows.isStreaming else rows.inputFiles()
    threshold = broadcast_threshold_bytes(spark)
    return any(
        total > threshold
        for total in accumulate(Folder(spark, unquote(file)).size() for file in files)
    )


def rows_per_task(spark: SparkSession, row_bytes: int) -> int:
    """Return the target rows per partition. Spark sizes by compressed bytes and can give a task ten times as many."""
    return max(
        _get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
        // row_bytes,
        1,
    )


def task_count(spark: SparkSession, rows: int, row_bytes: int) -> int:
    """Return 1 if the rows fit in a single task; otherwise the required task count, with at least one per core."""
    required_tasks = math.ceil(rows / rows_per_task(spark, row_bytes))
    return (
        max(required_tasks, spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else 1
    )


def spread(rows: DataFrame, tasks: int, *key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` into ``tasks`` partitions that Spark won't coalesce. No-op for a single task."""
    return rows.repartition(tasks, *key) if tasks > 1 else rows


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(conf_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
