"""Versioned Parquet tables with atomic writes."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Mapping
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from orderloom.model import TABLES
from orderloom.sources.folders import Folder, Version, VersionedFolder

_PARTITION = "partition"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SEGMENT_MANIFEST = "_PIECES"

# Maps each partition value to its segments (Parquet directories). Rows without a partition value are under None.
PartitionSegments = dict[str | None, list[str]]

# Auto-refreshing views per session: view name -> (table URI, read schema).
_views: WeakKeyDictionary[SparkSession, dict[str, tuple[str, StructType]]] = (
    WeakKeyDictionary()
)


class StoredTable:
    """A table that commits each write atomically as a new directory of Parquet files.

    Writes with a ``tag`` are idempotent: retrying one after a restart is a no-op. With ``partition_by``, a string
    column or expression, each value gets a subdirectory that can be read or overwritten independently. Each commit
    includes a manifest of the table's current segments, so reads never need to replay earlier commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | Column | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = (
            col(partition_by) if isinstance(partition_by, str) else partition_by
        )
        self.versions = VersionedFolder(spark, path)

    def replace(self, df: DataFrame, tag: str | None = None) -> Version:
        """Overwrite the table with ``df``."""
        return self.versions.tagged(tag) or self._commit(
            "replace", tag, self._writer(df), {}
        )

    def replace_sifted(
        self, df: DataFrame, reject_column: str, tag: str | None = None
    ) -> DataFrame:
        """Overwrite the table with rows whose ``reject_column`` struct is null, and return its fields for the rest.

        Valid and rejected rows are stored in a single write.
        """

        def write(path: str) -> PartitionSegments:
            flagged = df.select(
                *self._conformed(df).columns,
                reject_column,
                isnull(reject_column).alias("kept"),
            )
            flagged.write.partitionBy("kept").parquet(path)
            for value in ("true", "false"):
                Folder(self.spark, f"{path}/kept={value}").create()
            return {None: [f"{path}/kept=true"]}

        version = self.versions.tagged(tag) or self._commit("replace", tag, write, {})
        reject_path = f"{self.versions.path_of(version)}/kept=false"
        return (
            self.spark.read.schema(df.select(reject_column).schema)
            .parquet(reject_path)
            .select(f"{reject_column}.*")
        )

    def append(self, df: DataFrame, tag: str | None = None) -> Version:
        """Append ``df``, matching columns by name."""
        return self.versions.tagged(tag) or self._commit(
            "append", tag, self._writer(df), self.pieces()
        )

    def restate(
        self, df: DataFrame, partitions: Collection[str | None], tag: str | None = None
    ) -> Version:
        """Overwrite ``partitions`` with ``df``. Rows that belong to other partitions are appended to those."""
        return self.versions.tagged(tag) or self._commit(
            "restate", tag, self._writer(df), self._without(partitions)
        )

    def compact(self) -> None:
        """Compact the table into a single version that no longer references earlier directories."""
        self._commit("compact", self._last_tag(), self._writer(self.read()), {})

    def rewrite(
        self,
        partitions: Collection[str | None],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``combine`` to the given partitions and rewrite each as a single segment."""
        combined = combine(self.read(partitions))
        self._commit(
            "restate",
            self._last_tag(),
            self._writer(combined),
            self._without(partitions),
        )

    def has(self, tag: str | None) -> bool:
        """Return whether a write with this tag has been committed."""
        return self.versions.tagged(tag) is not None

    def read(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the result."""
        selected = [
            paths
            for value, paths in self.pieces().items()
            if partitions is None or value in partitions
        ]
        return self.scan([path for paths in selected for path in paths])

    def read_version(self, version: Version) -> DataFrame:
        """Read only the rows written by ``version``."""
        return self.scan(list(self.folders(version).values()))

    def follow_as(self, view: str) -> None:
        """Register a temporary view that is refreshed whenever this application writes to the table."""
        _views.setdefault(self.spark, {})[view] = (
            Folder(self.spark, self.versions.path).uri(),
            self.schema,
        )
        self.read().createOrReplaceTempView(view)

    def pieces(self) -> PartitionSegments:
        """Return each partition's segment paths from the latest manifest."""
        if not (latest := self.versions.newest()):
            return {}
        manifest = json.loads(
            Folder(self.spark, self.versions.path_of(latest)).read(_SEGMENT_MANIFEST)
        )
        return {
            value: [f"{self.versions.path}/{name}" for name in names]
            for value, names in manifest
        }

    def live_versions(self) -> list[Version]:
        """Return the versions referenced by the latest manifest, newest first."""
        names = {
            self._relative(path).partition("/")[0]
            for paths in self.pieces().values()
            for path in paths
        }
        return sorted(map(Version.named, names), reverse=True)

    def folders(self, version: Version) -> dict[str | None, str]:
        """Return the segment paths written by ``version``, keyed by partition value."""
        return self._folders_in(self.versions.path_of(version))

    def scan(self, paths: list[str]) -> DataFrame:
        """Read the given segment paths with the table's schema."""
        if paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(null_columns).filter(lit(False))

    def _commit(
        self,
        action: str,
        tag: str | None,
        write: Callable[[str], PartitionSegments],
        retained: PartitionSegments,
    ) -> Version:
        def write_with_manifest(path: str) -> None:
            added = write(path)
            segments = {
                value: retained.get(value, []) + added.get(value, [])
                for value in retained | added
            }
            manifest = [
                (value, list(map(self._relative, paths)))
                for value, paths in segments.items()
            ]
            Folder(self.spark, path).write(
                _SEGMENT_MANIFEST, json.dumps(manifest).encode()
            )

        version = self.versions.add(write_with_manifest, action, tag)
        table_uri = Folder(self.spark, self.versions.path).uri()
        for session, views in list(_views.items()):
            for view, (uri, schema) in list(views.items()):
                if uri == table_uri:
                    StoredTable(session, self.versions.path, schema).follow_as(view)
        return version

    def _writer(self, df: DataFrame) -> Callable[[str], PartitionSegments]:
        df = self._conformed(df)

        def write(path: str) -> PartitionSegments:
            if self.partition_by is None:
                df.write.parquet(path)
            else:
                # Rebalance to avoid small files while still splitting skewed partitions across tasks.
                rebalanced = df.withColumn(_PARTITION, self.partition_by).hint(
                    "rebalance", _PARTITION
                )
                rebalanced.write.partitionBy(_PARTITION).parquet(path)
            return {value: [folder] for value, folder in self._folders_in(path).items()}

        return write

    def _conformed(self, df: DataFrame) -> DataFrame:
        df = df.select(self.schema.names)
        if df.schema.simpleString() != self.schema.simpleString():
            raise TypeError(
                f"expected {self.schema.simpleString()}, got {df.schema.simpleString()}"
            )
        return df

    def _folders_in(self, path: str) -> dict[str | None, str]:
        if self.partition_by is None:
            return {None: path}
        prefix = f"{_PARTITION}="
        values = [
            name.removeprefix(prefix)
            for name in Folder(self.spark, path).names()
            if name.startswith(prefix)
        ]
        return {
            (
                None if value == _NULL_PARTITION else unquote(value)
            ): f"{path}/{prefix}{value}"
            for value in values
        }

    def _without(self, partitions: Collection[str | None]) -> PartitionSegments:
        return {
            value: paths
            for value, paths in self.pieces().items()
            if value not in partitions
        }

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.versions.path}/")

    def _last_tag(self) -> str | None:
        """Return the latest committed tag. Rewrites inherit it so job progress survives deletion of old versions."""
        return next(
            (version.tag for version in self.versions.finished() if version.tag), None
        )


def stop_view_refresh(spark: SparkSession, view: str) -> None:
    """Stop refreshing ``view`` if ``StoredTable.follow_as`` registered it, so its name can be reused."""
    _views.get(spark, {}).pop(view, None)


class StoredDataset(Mapping[str, DataFrame]):
    """A mapping of the nineteen model tables, each stored in its own directory and read with its declared schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}", TABLES[name].schema)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)
