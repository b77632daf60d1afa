"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence

from orderloom.functions.money import coalesce_zero


def date_span(df: DataFrame, date_col: str) -> DataFrame:
    """Return a single row with an array of every date from the minimum to the maximum of ``date_col``."""
    return df.agg(sequence(F.min(date_col), F.max(date_col)).alias("days"))


def fill_calendar(
    daily: DataFrame, keys: Sequence[str], date_col: str, span: DataFrame | None = None
) -> DataFrame:
    """Return a row for every key of ``daily`` and every date, filling missing measures with zero.

    Dates come from ``span``, which defaults to ``date_span(daily, date_col)``; rows outside it are dropped.
    ``daily`` must have one row per key and date. It is read several times, so materialize it if it is expensive.
    """
    span = date_span(daily, date_col) if span is None else span
    keys_with_dates = daily.select(*keys).distinct().withColumn("_days", span.scalar())
    date_spine = keys_with_dates.select(*keys, explode("_days").alias(date_col))
    measures = {
        name: coalesce_zero(name)
        for name in daily.columns
        if name not in (*keys, date_col)
    }
    return date_spine.join(daily, [*keys, date_col], "left").withColumns(measures)
