"""Date arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr, lit, substring, when

# YYYY-MM-DD, optionally followed by HH:MM:SS. Year 0000 is not a valid calendar year.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp, returning null if it is malformed or invalid. Date-only values map to midnight."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a timestamp literal, so comparisons can be pushed down to the Parquet scan."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def day_of(timestamp_column: str) -> Column:
    return col(timestamp_column).cast("date")


def month_of(timestamp_column: str) -> Column:
    """Return the month formatted as 'YYYY-MM'."""
    return substring(day_of(timestamp_column).cast("string"), 1, len("YYYY-MM"))


def in_months(timestamp_column: str, months: Iterable[str]) -> Column:
    """Check whether a timestamp is in any of ``months`` ('YYYY-MM'), using ranges for Parquet predicate pushdown."""
    month_starts = [start_of_day(date.fromisoformat(f"{month}-01")) for month in months]
    one_month = expr("INTERVAL 1 MONTH")
    return reduce(
        or_,
        [
            (col(timestamp_column) >= start)
            & (col(timestamp_column) < start + one_month)
            for start in month_starts
        ],
    )


def days_between(start_column: str, end_column: str) -> Column:
    """Count calendar days from ``start_column`` to ``end_column``, ignoring time of day: 23:59 to 00:01 is one day."""
    return datediff(day_of(end_column), day_of(start_column))


def transit_days() -> Column:
    """Return the days from shipment creation to delivery, or null if not yet delivered."""
    return days_between("created_at", "delivered_at")
