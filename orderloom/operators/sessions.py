"""Sessionization using mergeable spans of ``(keys..., first_at, last_at, events)``.

Events are pre-aggregated to one span per key and tumbling window, sized to the session gap. The rows to sort per key
are therefore bounded by the time range, regardless of event count. Spans from any number of runs merge into the same
sessions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window


def aggregate_slot_spans(
    events: DataFrame, keys: Sequence[str], time_column: str, gap: timedelta
) -> DataFrame:
    """Return one span per key and tumbling window. A window's events are under ``gap`` apart, so share a session."""
    time_window = window(
        time_column, f"{gap // timedelta(microseconds=1)} microseconds"
    )
    return (
        events.groupBy(*keys, time_window)
        .agg(
            F.min(time_column).alias("first_at"),
            F.max(time_column).alias("last_at"),
            count("*").alias("events"),
        )
        .drop("window")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart."""
    key_window = Window.partitionBy(*keys).orderBy("first_at")
    session_expiry = (
        F.max("last_at").over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    return (
        spans.withColumn("opens", col("first_at") > session_expiry)
        .withColumn("session", count_if("opens").over(key_window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )
