"""Bulk load delimited text files, the large-scale equivalent of ``INSERT ... VALUES``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderloom.session import Step, run_concurrently
from orderloom.sources.folders import Folder
from orderloom.sources.landing import DELIVERIES, Landing, delivery_schema
from orderloom.sources.scratch import materialize
from orderloom.sources.stored import StoredTable
from orderloom.sources.text import CORRUPT_RECORD_COLUMN, read_dump


def load_dump(
    spark: SparkSession,
    path: str,
    schema: StructType,
    output_dir: str,
    delimiter: str = ",",
) -> DataFrame:
    """Store a dump's records in ``rows`` and return them; lines that don't match ``schema`` go to ``unreadable``."""
    records = materialize(read_dump(spark, path, schema, delimiter))
    open_corrupt_records(spark, output_dir).replace(
        records.filter(col(CORRUPT_RECORD_COLUMN).isNotNull())
    )
    target = StoredTable(spark, f"{output_dir}/rows", schema)
    target.replace(records.filter(col(CORRUPT_RECORD_COLUMN).isNull()))
    return target.read()


def load_dumps(
    spark: SparkSession, landing_dir: str, output_dir: str, delimiter: str = ","
) -> Landing:
    """Open a landing directory whose inputs may be ``<name>.csv`` dumps. Any batch job accepts the result.

    Each dump is parsed once, into ``<output_dir>/<name>``. The other inputs are read from Parquet as usual.
    """

    def load(name: str) -> DataFrame:
        return load_dump(
            spark,
            f"{landing_dir}/{name}.csv",
            delivery_schema(name),
            f"{output_dir}/{name}",
            delimiter,
        )

    dump_names = [
        name
        for name in DELIVERIES
        if Folder(spark, str(landing_dir)).holds(f"{name}.csv")
    ]
    if not dump_names:
        raise FileNotFoundError(f"{landing_dir} holds no dumps")
    return Landing(
        spark,
        landing_dir,
        run_concurrently(
            spark, {name: Step(partial(load, name)) for name in dump_names}
        ),
    )


def open_corrupt_records(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/unreadable", f"{CORRUPT_RECORD_COLUMN} string"
    )
