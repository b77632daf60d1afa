"""Compare a job's output with a reference SQL query run by DuckDB on the same landing folder."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from orderloom.plain_sql import load_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(folder) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_named_sql(folder, query_name: str) -> list[tuple]:
    """Run one of the library's named SQL queries in DuckDB and return its rows."""
    with connect(folder) as connection:
        return connection.sql(load_sql(query_name)).fetchall()


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows, optionally selecting only ``columns``, and sort them with nulls last."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected) -> None:
    def values_match(a, b) -> bool:
        return math.isclose(a, b) if isinstance(a, float) and b is not None else a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(values_match, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder) -> None:
    """Assert that the DataFrame and the query have the same column names, types and rows, ignoring row order."""
    with connect(folder) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df.collect(), expected.fetchall())
