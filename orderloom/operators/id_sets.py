"""Exact id sets for testing membership on a large table without shuffling it.

A set is stored as a bitmap with one bit per id, in blocks of 512 consecutive ids. Auto-increment ids then need about
1/200 of the space they would in a join, so a set of many millions can still be broadcast. Results are correct for any
id distribution: sets with too many blocks to broadcast fall back to a regular join, as do small tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    isnull,
    lit,
    shiftright,
    when,
)

from orderloom.model import ID
from orderloom.operators.sizing import (
    broadcast_threshold_bytes,
    exceeds_broadcast_threshold,
)
from orderloom.sources.scratch import materialize, release

# Estimated block size for comparison with Spark's broadcast threshold. The threshold applies to file sizes; like any
# table row, a block is about six times larger in memory.
_BLOCK_BYTES = 20
_WORDS_PER_BLOCK = 8
_IS_MEMBER_COLUMN = "_is_held"


class IdSet:
    """A set of ids from a single-column DataFrame that may contain duplicates or nulls. The bitmap is built lazily."""

    def __init__(self, ids: DataFrame):
        self._ids = ids.toDF("id")

    def can_mark(self, df: DataFrame, id_column: str) -> bool:
        """Return whether both id columns are bigint and the bitmap is small enough to broadcast."""
        return (
            df.schema[id_column].dataType == self._ids.schema["id"].dataType == ID
            and self._blocks is not None
        )

    def mark(self, df: DataFrame, id_column: str, output_column: str) -> DataFrame:
        """Add a boolean ``output_column`` indicating whether each row's id is in the set. Requires ``can_mark``."""
        block, word, bit = _bit_position(col(id_column))
        is_member = bit_get(get("_words", word), bit).eqNullSafe(1)
        return df.join(self._blocks, block == col("_block"), "left").select(
            *df.columns, is_member.alias(output_column)
        )

    def within(self, df: DataFrame, id_column: str) -> DataFrame:
        """Semi-join ``df`` with the set."""
        return self._filter(df, id_column, "left_semi", col(_IS_MEMBER_COLUMN))

    def without(self, df: DataFrame, id_column: str) -> DataFrame:
        """Anti-join ``df`` with the set."""
        return self._filter(df, id_column, "left_anti", ~col(_IS_MEMBER_COLUMN))

    def narrow(self, df: DataFrame, id_column: str) -> DataFrame:
        """Prefilter ``df`` to ids in the set if the bitmap applies; otherwise leave it unchanged to avoid a shuffle."""
        return (
            self.mark(df, id_column, _IS_MEMBER_COLUMN)
            .filter(_IS_MEMBER_COLUMN)
            .drop(_IS_MEMBER_COLUMN)
            if self._serves(df, id_column)
            else df
        )

    def confine(
        self, df: DataFrame, id_column: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute ``transform(df)``, letting rows with non-null ids outside the set bypass it and its shuffles.

        ``transform`` must leave those rows unchanged apart from adding null columns. ``df`` may be read twice.
        """
        if not self._serves(df, id_column):
            return transform(df)
        flagged = self.mark(df, id_column, _IS_MEMBER_COLUMN)
        is_affected = col(_IS_MEMBER_COLUMN) | isnull(id_column)
        affected, unaffected = (
            flagged.filter(condition).drop(_IS_MEMBER_COLUMN)
            for condition in (is_affected, ~is_affected)
        )
        return transform(affected).unionByName(unaffected, allowMissingColumns=True)

    def _filter(
        self, df: DataFrame, id_column: str, how: str, condition: Column
    ) -> DataFrame:
        if not self._serves(df, id_column):
            return df.join(self._ids.toDF(id_column), id_column, how)
        return (
            self.mark(df, id_column, _IS_MEMBER_COLUMN)
            .filter(condition)
            .select(id_column, *df.drop(id_column).columns)
        )

    def _serves(self, df: DataFrame, id_column: str) -> bool:
        return exceeds_broadcast_threshold(df) and self.can_mark(df, id_column)

    @cached_property
    def _blocks(self) -> DataFrame | None:
        max_blocks = broadcast_threshold_bytes(self._ids.sparkSession) // _BLOCK_BYTES
        if max_blocks <= 0 or self._ids.isStreaming:
            return None
        block, word, bit = _bit_position(col("id"))
        bit_mask = call_function("shiftleft", lit(1).cast(ID), bit)
        words = array(
            *[
                bit_or(when(word == index, bit_mask).otherwise(0))
                for index in range(_WORDS_PER_BLOCK)
            ]
        )
        blocks = materialize(
            self._ids.dropna().groupBy(block.alias("_block")).agg(words.alias("_words"))
        )
        if blocks.count() <= max_blocks:
            return broadcast(blocks)
        release(blocks)
        return None


def _bit_position(value: Column) -> tuple[Column, Column, Column]:
    """Return an id's block number, word index within the block, and bit offset within the word."""
    word = shiftright(value, 6).bitwiseAND(_WORDS_PER_BLOCK - 1)
    bit = value.bitwiseAND(63)
    return shiftright(value, 9), word.cast("int"), bit.cast("int")
