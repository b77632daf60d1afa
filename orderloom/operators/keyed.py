"""Deduplicate sequenced writes to the latest row per key and apply them to a table.

Uses aggregations rather than window functions, so a skewed key's writes are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    when,
)

SMALL_ROW_THRESHOLD = 1_000_000
# Ids per block and number of blocks. Block numbers wrap around, which bounds the size of any block list.
BLOCK_IDS, _BLOCKS = 1 << 22, 1 << 14
# Maximum number of id ranges in a scan filter. Above this limit, the closest ranges are merged.
_MAX_RANGES = 32


def latest(writes: DataFrame, key: Sequence[str], sequence: str) -> DataFrame:
    """Return the write with the highest ``sequence`` per key. Writes with the same number must be exact duplicates."""
    value_columns = [name for name in writes.columns if name not in (*key, sequence)]
    latest_values = [max_by(name, sequence).alias(name) for name in value_columns]
    return (
        writes.groupBy(*key)
        .agg(F.max(sequence).alias(sequence), *latest_values)
        .select(writes.columns)
    )


def apply_changes(
    rows: DataFrame, changes: DataFrame, key: Sequence[str], sequence: str
) -> DataFrame:
    """Update matching ``rows`` with the columns in ``changes``, using the latest change for each key.

    A null in the latest change clears the value, and unmatched changes are ignored. ``applied_<sequence>`` records
    the applied sequence number. If ``rows`` already has that column, older changes are skipped, so updates are
    idempotent and may arrive out of order.
    """
    applied_column = f"applied_{sequence}"
    if applied_column not in rows.columns:
        rows = rows.withColumn(
            applied_column, lit(None).cast(changes.schema[sequence].dataType)
        )
    latest_changes = latest(changes, key, sequence).withColumnRenamed(
        sequence, applied_column
    )
    update_columns = [name for name in latest_changes.columns if name not in key]
    joined = rows.join(
        latest_changes.withColumnsRenamed(
            {name: f"_new_{name}" for name in update_columns}
        ),
        list(key),
        "left",
    )
    is_newer = coalesce(
        col(f"_new_{applied_column}") > col(applied_column),
        col(f"_new_{applied_column}").isNotNull(),
    )
    updates = {
        name: when(is_newer, col(f"_new_{name}")).otherwise(col(name))
        for name in update_columns
    }
    return joined.withColumns(updates).select(rows.columns)


def id_block(id_column: str) -> Column:
    """Return an id's block number as a string."""
    return pmod(
        call_function("div", col(id_column), lit(BLOCK_IDS)), lit(_BLOCKS)
    ).cast("string")


class IdBounds:
    """The id ``blocks`` present in a DataFrame, with the minimum and maximum id of each."""

    def __init__(self, rows: DataFrame, id_column: str):
        self._ids = rows.select(id_column).dropna()
        self._column = id_column
        block_stats = (
            self._ids.groupBy(id_block(id_column))
            .agg(F.min(id_column), F.max(id_column), F.count("*"))
            .collect()
        )
        self.blocks = {block for block, _, _, _ in block_stats}
        self._spans = sorted((min_id, max_id) for _, min_id, max_id, _ in block_stats)
        self._count = sum(count for _, _, _, count in block_stats)

    def narrow(
        self, table: DataFrame, max_broadcast_rows: int = SMALL_ROW_THRESHOLD
    ) -> DataFrame:
        """Prune ``table`` to a superset of the rows matching the ids, without a shuffle.

        The range predicates are pushed down to the Parquet scan, so an outlier id in an incremental batch adds only
        nearby data to the read. With at most ``max_broadcast_rows`` ids, a broadcast semi join is also applied.
        """
        in_ranges = reduce(
            or_,
            [col(self._column).between(*bounds) for bounds in self._ranges()],
            lit(False),
        )
        pruned = table.filter(in_ranges)
        return (
            pruned.join(broadcast(self._ids), self._column, "left_semi")
            if self._count <= max_broadcast_rows
            else pruned
        )

    def _ranges(self) -> list[tuple[int, int]]:
        min_ids = [min_id for min_id, _ in self._spans]
        max_ids = list(accumulate((max_id for _, max_id in self._spans), max))
        split_indices = sorted(
            range(1, len(min_ids)), key=lambda i: max_ids[i - 1] - min_ids[i]
        )[: _MAX_RANGES - 1]
        return [
            (min_ids[start], max_ids[stop - 1])
            for start, stop in pairwise(sorted({0, *split_indices, len(min_ids)}))
        ]


def prune_by_ids(
    table: DataFrame,
    rows: DataFrame,
    id_column: str,
    max_broadcast_rows: int = SMALL_ROW_THRESHOLD,
) -> DataFrame:
    """Prune ``table`` to a superset of the records matching ``rows`` on ``id_column``; see ``IdBounds.narrow``."""
    return IdBounds(rows, id_column).narrow(table, max_broadcast_rows)
