"""Lossless, splittable delimited text dumps.

A dump is CSV with a header and doubled quotes. Null is ``\\N``. In strings, backslash, line feed,
carriage return and NUL are escaped as ``\\\\``, ``\\n``, ``\\r`` and ``\\0``. Each record is therefore
one line, so Spark can split large files and a corrupt record cannot affect subsequent records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, replace, split, when
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_RECORD_COLUMN = "unreadable_record"

_BACKSLASH = "\\"
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_dump(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write ``df`` as delimited text files. The output directory must not already exist."""
    writer = _map_string_columns(df, _escape).write.options(**_CSV_OPTIONS)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path, sep=delimiter
    )


def read_dump(
    spark: SparkSession, path: str, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Read a dump with ``schema``, keeping the raw line of each malformed record in ``CORRUPT_RECORD_COLUMN``.

    The read fails if the header does not match ``schema``. Spark parses only the columns a query
    selects, so materialize all columns before relying on ``CORRUPT_RECORD_COLUMN``.
    """
    reader = spark.read.schema(
        StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())])
    ).options(**_CSV_OPTIONS)
    records = reader.option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]").csv(
        path,
        sep=delimiter,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    return _map_string_columns(records, _unescape)


def _map_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name != CORRUPT_RECORD_COLUMN
    ]
    return df.withColumns({name: transform(col(name)) for name in string_columns})


def _escape(text: Column) -> Column:
    for char, escaped in {_BACKSLASH: _BACKSLASH * 2, **_ESCAPES}.items():
        text = replace(text, lit(char), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    def unescape_part(part: Column) -> Column:
        for char, escaped in _ESCAPES.items():
            part = replace(part, lit(escaped), lit(char))
        return part

    # Split on escaped backslashes first, so a literal backslash followed by 'n' is not decoded as a line feed.
    unescaped = array_join(F.transform(split(text, r"\\\\"), unescape_part), _BACKSLASH)
    return when(text.contains(_BACKSLASH), unescaped).otherwise(text)
