"""Safe casts that return null for invalid values instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.types import DataType, StringType, TimestampNTZType

from orderloom.functions.times import parse_time


def cast_to_declared_type(
    value: Column, source_type: DataType, declared_type: DataType
) -> Column:
    """Cast ``value`` to ``declared_type``. Numbers cast to strings are not padded: 1067 becomes '1067'."""
    if isinstance(source_type, StringType) and isinstance(
        declared_type, TimestampNTZType
    ):
        return parse_time(value)
    return value.try_cast(declared_type)
