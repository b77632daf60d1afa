"""The landing zone: raw, unvalidated tables delivered by the retailer's source systems.

Each delivery is ``<name>.parquet``, either a single file or a directory. The nine small tables arrive
unioned in ``master_data``. Five deliveries are change feeds with late-arriving and duplicate records.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from orderloom.model import ID, TABLES, TEXT, TIME
from orderloom.sources.folders import Folder

Tables = Mapping[str, DataFrame]
Source = str | PathLike | Tables

MASTER_TABLES = (
    "locations",
    "warehouses",
    "teams",
    "employees",
    "prod_department",
    "order_status",
    "payment_status",
    "shipment_status",
    "return_status",
)
DELIVERIES = (
    "master_data",
    *(name for name in TABLES if name not in MASTER_TABLES),
    "shipment_updates",
)

# The sequence column of each feed. Rows with the same sequence number are duplicates of one write.
FEED_SEQUENCE_COLUMNS = {
    "inventory": "write_id",
    "payments": "payment_id",
    "shipment_updates": "update_id",
    "reviews": "write_id",
    "returnitems": "write_id",
}

# Additional columns and type overrides for each delivery, relative to its model table.
_DELIVERED_COLUMNS = {
    "master_data": {"entry_id": ID, "entity": TEXT},
    "inventory": {"updated_at": TEXT, "write_id": ID},
    "shipment_updates": {
        "update_id": ID,
        "shipment_id": ID,
        "delivered_at": TEXT,
        "issued_at": TIME,
    },
    "reviews": {"batch_id": ID, "write_id": ID},
    "returnitems": {"batch_id": ID, "write_id": ID},
}


def delivery_schema(name: str) -> StructType:
    """Return the declared schema of ``<name>.parquet``. Schema inference is not used."""
    table_names = MASTER_TABLES if name == "master_data" else TABLES.keys() & {name}
    columns = {
        field.name: field.dtype
        for table in table_names
        for field in TABLES[table].fields
    }
    columns |= _DELIVERED_COLUMNS.get(name, {})
    return StructType([StructField(column, dtype) for column, dtype in columns.items()])


def row_schema(name: str) -> StructType:
    """Return the raw schema of one table. A master table has only its own columns plus ``entry_id``."""
    if name not in MASTER_TABLES:
        return delivery_schema(name)
    return StructType(
        [
            StructField("entry_id", ID),
            *(f for f in TABLES[name].schema if f.name != "entry_id"),
        ]
    )


def row_number_column(name: str) -> str:
    """Return the name of the column that identifies and orders a table's raw rows."""
    if name in MASTER_TABLES:
        return "entry_id"
    return FEED_SEQUENCE_COLUMNS.get(name) or TABLES[name].columns[0]


class Landing(Tables):
    """A mapping of the model tables and ``shipment_updates`` in a landing zone.

    Each delivery is loaded from Parquet on first access, unless the caller supplies it in ``preloaded``.
    """

    _NAMES = (*TABLES, "shipment_updates")

    def __init__(
        self, spark: SparkSession, path: str | PathLike, preloaded: Tables | None = None
    ):
        self.spark = spark
        self.path = str(path)
        self._opened = dict(preloaded or {})
        self._given = set(self._opened)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._NAMES:
            raise KeyError(name)
        if name not in MASTER_TABLES:
            return self._delivery(name)
        return (
            self._delivery("master_data")
            .filter(col("entity") == name)
            .select(row_schema(name).names)
        )

    def __contains__(self, name: object) -> bool:
        return name in self._NAMES

    def __iter__(self) -> Iterator[str]:
        return iter(self._NAMES)

    def __len__(self) -> int:
        return len(self._NAMES)

    def sql(self, name: str) -> str | None:
        """Return a query that refreshes the table's file listing on every run, or None for a preloaded table."""
        delivery = "master_data" if name in MASTER_TABLES else name
        if delivery in self._given:
            return None
        columns = ", ".join(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in row_schema(name)
        )
        query = f"SELECT {columns} FROM parquet.`{self.path.replace('`', '``')}/{delivery}.parquet`"
        return f"{query} WHERE entity = '{name}'" if name in MASTER_TABLES else query

    def stream(self, name: str, max_files: int) -> DataFrame:
        """Read a delivery as a stream, with at most ``max_files`` new files per micro-batch."""
        if not Folder(self.spark, self.path).holds(f"{name}.parquet"):
            raise FileNotFoundError(f"{self.path} has no {name}.parquet")
        reader = self.spark.readStream.schema(delivery_schema(name)).option(
            "maxFilesPerTrigger", max_files
        )
        # By default, Spark ignores late files that are more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        # The file source requires a directory or a glob. Using a glob also matches a single file.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")

    def _delivery(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(delivery_schema(name)).parquet(
                f"{self.path}/{name}.parquet"
            )
        return self._opened[name]


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the tables at a landing zone path. A mapping of names to DataFrames is returned unchanged."""
    return source if isinstance(source, Mapping) else Landing(spark, source)
