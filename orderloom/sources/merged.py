"""Merge-on-read tables, whose merge cost scales with the incoming rows rather than the table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.operators.keyed import IdBounds, id_block
from orderloom.sources.stored import StoredTable

MAX_SEGMENTS = 16

Combine = Callable[[DataFrame], DataFrame]


def keep_all(rows: DataFrame) -> DataFrame:
    return rows


class MergedTable:
    """A merge-on-read table containing the result of applying ``combine`` to all rows merged so far.

    ``combine`` reduces a partition's rows, e.g. to the latest record per key, and must be commutative and
    associative. Merges only append, and reads combine the partitions that have multiple segments.
    A partition with more than ``most_pieces`` segments is compacted into one.
    """

    def __init__(
        self,
        table: StoredTable,
        combine: Combine = keep_all,
        most_pieces: int = MAX_SEGMENTS,
    ):
        self.table = table
        self.combine = combine
        self.most_pieces = most_pieces

    def merge(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Merge ``rows`` and return the rows written by this call, or by an earlier merge with the same tag."""
        version = self.table.append(self.combine(rows), tag)
        if fragmented := {
            value
            for value, segments in self.table.pieces().items()
            if len(segments) > self.most_pieces
        }:
            self.table.rewrite(fragmented, self.combine)
        return self.table.read_version(version)

    def read(self) -> DataFrame:
        # StoredTable.compact consolidates segments without applying combine.
        is_compacted = any(
            version.action == "compact" for version in self.table.live_versions()
        )
        merged_paths, unmerged_paths = [], []
        for segments in self.table.pieces().values():
            (
                unmerged_paths if is_compacted or len(segments) > 1 else merged_paths
            ).extend(segments)
        return self.table.scan(merged_paths).unionByName(
            self.combine(self.table.scan(unmerged_paths))
        )


class History(MergedTable):
    """A merge-on-read table partitioned by ID block, so lookup cost is independent of table size."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        id_column: str,
        combine: Combine = keep_all,
        most_pieces: int = MAX_SEGMENTS,
    ):
        super().__init__(
            StoredTable(spark, path, schema, id_block(id_column)), combine, most_pieces
        )
        self.id_column = id_column

    def near(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the records that match ``rows`` by ID, reading only the relevant partitions."""
        if not self.table.pieces():
            return self.table.scan([])
        bounds = IdBounds(rows, self.id_column)
        return self.combine(bounds.narrow(self.table.read(bounds.blocks)))

    def add_new(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Deduplicate, insert and return the rows with new IDs. Rows that share an ID must be exact duplicates."""
        return self.merge(
            rows.dropDuplicates([self.id_column]).join(
                self.near(rows), self.id_column, "left_anti"
            ),
            tag,
        )
