"""Forecast daily units per department as the product of its recent level, a weekday factor and a seasonal factor.

Both factors are pooled across departments, because a small department's daily sales are too noisy on their own.
The level is averaged on a square-root scale, so it reflects a typical day and is robust to occasional bulk orders.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from orderloom import facts
from orderloom.functions.money import coalesce_zero
from orderloom.functions.times import day_of, start_of_day
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import materialize

# Both windows are whole weeks, so weekdays are weighted equally and align year over year.
LEVEL_DAYS = 112
YEAR_DAYS = 364
# Additive smoothing, in units per day, for a ratio's numerator and denominator. Shrinks it towards 1 for sparse sales.
_PRIOR_UNITS = 5.0


def demand_forecast(
    spark: SparkSession, source: Source, start: date = date(2025, 10, 1), days: int = 28
) -> DataFrame:
    """Forecast active order units for ``days`` days from ``start`` using only earlier data, and include the actuals."""
    end = start + timedelta(days)
    order_lines = facts.get_active_lines_with_department(
        open_tables(spark, source)
    ).filter(col("created_at") < start_of_day(end))
    by_day = order_lines.groupBy("department_id", day_of("created_at").alias("day"))
    daily_units = materialize(by_day.agg(F.sum("quantity").alias("units")))
    history = daily_units.withColumn("age", datediff(lit(start), "day")).filter(
        col("age") > 0
    )

    seasonality = _shape(history, days)
    weekday_factor = lit(seasonality.weekdays)[F.weekday("day")]
    sqrt_units = when(
        (col("age") <= LEVEL_DAYS) & (col("units") > 0),
        sqrt(col("units") / weekday_factor),
    )
    return (
        history.groupBy("department_id")
        .agg(
            F.pow(
                coalesce_zero(F.sum(sqrt_units))
                / min(seasonality.known_days, LEVEL_DAYS),
                2,
            ).alias("level")
        )
        .withColumn("day", explode(sequence(lit(start), lit(end - timedelta(1)))))
        .join(daily_units, ["department_id", "day"], "left")
        .select(
            "department_id",
            col("day").alias("forecast_date"),
            coalesce_zero("units").alias("actual_units"),
            (col("level") * weekday_factor * seasonality.step).alias("forecast_units"),
        )
    )


def _shape(history: DataFrame, horizon_days: int) -> Row:
    """Return the history length, the weekday factors, and the seasonal factor from the level window to the horizon."""
    days_ago = col("age")
    history_days = coalesce(F.max("age"), lit(1))

    def daily_mean(condition: Column, num_days: Column | int) -> Column:
        return (
            greatest(F.sum(when(condition, col("units"))), lit(0)) / num_days
            + _PRIOR_UNITS
        )

    in_last_year = days_ago <= YEAR_DAYS
    weeks = least(history_days, lit(YEAR_DAYS)) / 7
    weekday_ratios = [
        daily_mean(in_last_year & (F.weekday("day") == weekday), weeks)
        / daily_mean(in_last_year, weeks * 7)
        for weekday in range(7)
    ]
    last_year_horizon_mean = daily_mean(
        days_ago.between(YEAR_DAYS - horizon_days + 1, YEAR_DAYS),
        min(horizon_days, YEAR_DAYS),
    )
    last_year_level = daily_mean(
        days_ago.between(YEAR_DAYS + 1, YEAR_DAYS + LEVEL_DAYS), LEVEL_DAYS
    )
    # Last year's ratio is a single noisy observation, so damp it with a square root (half weight on a log scale).
    seasonal_factor = when(
        history_days >= YEAR_DAYS + LEVEL_DAYS,
        sqrt(last_year_horizon_mean / last_year_level),
    ).otherwise(1.0)
    weekday_factors = when(weeks >= 2, array(weekday_ratios)).otherwise(lit([1.0] * 7))
    return history.agg(
        history_days.alias("known_days"),
        weekday_factors.alias("weekdays"),
        seasonal_factor.alias("step"),
    ).first()
