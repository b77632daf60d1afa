"""Spark jobs for retail order and fulfilment analytics.

Every job takes ``(spark, source)`` and returns a DataFrame. ``source`` is a landing directory
with one Parquet file or directory per table, or any mapping from table name to DataFrame.
"""

__version__ = "0.1.0"
