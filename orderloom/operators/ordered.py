"""Exact running totals and ranks over groups of any size.

A window function sorts an entire group in one task. These operators instead range-partition the rows into
evenly sized slices, aggregate each slice independently, and offset it by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, spark_partition_id, struct

from orderloom.functions.money import coalesce_zero
from orderloom.sources.scratch import materialize


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` that can also merge its own partial results, such as ``F.sum`` or ``F.max``."""

    combine: Callable[[Column], Column]
    value: Column


def with_preceding_aggregates(
    rows: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each aggregate over the preceding rows of the same group; it is null for the first row.

    ``order_by`` must be unique within each group. Null is treated as a regular group key.
    """
    # Range boundaries are sampled, so materialize to ensure both reads below see the same partitioning.
    sliced = materialize(
        rows.repartitionByRange(*partition_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    sliced = sliced.withColumn("_group", _null_safe_join_key(partition_by))

    slice_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = [
        combine(value).alias(f"_{name}")
        for name, (combine, value) in aggregates.items()
    ]
    offset_exprs = {
        f"_{name}": combine(col(f"_{name}")).over(slice_window)
        for name, (combine, _) in aggregates.items()
    }
    offsets = (
        sliced.groupBy("_group", "_slice")
        .agg(*slice_totals)
        .withColumns(offset_exprs | {"_is_carry": lit(True)})
    )
    offsets = offsets.dropna("all", subset=list(offset_exprs))

    # Prepend an offset row to each slice, holding the aggregate of all preceding slices.
    value_exprs = {f"_{name}": value for name, (_, value) in aggregates.items()}
    with_offsets = sliced.withColumns(
        value_exprs | {"_is_carry": lit(False)}
    ).unionByName(offsets, allowMissingColumns=True)
    row_window = Window.partitionBy("_group", "_slice").orderBy(
        desc("_is_carry"), *order_by
    )
    row_window = row_window.rowsBetween(Window.unboundedPreceding, -1)
    result_exprs = {
        name: combine(col(f"_{name}")).over(row_window)
        for name, (combine, _) in aggregates.items()
    }
    return (
        with_offsets.withColumns(result_exprs)
        .filter(~col("_is_carry"))
        .select(*rows.columns, *result_exprs)
    )


def with_preceding_sum(
    rows: DataFrame,
    output_column: str,
    value: Column,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column`` with the sum of ``value`` over the group's preceding rows, or zero for the first row."""
    return with_preceding_aggregates(
        rows, {output_column: RunningAggregate(F.sum, value)}, order_by, partition_by
    ).withColumn(output_column, coalesce_zero(output_column))


class Ranking(NamedTuple):
    """Rank by the column ``value``, highest first unless ``ascending``, within groups of ``partition_by``."""

    value: str
    partition_by: Sequence[str] = ()
    ascending: bool = False


def rank(rows: DataFrame, **rankings: Ranking) -> DataFrame:
    """Add a column per ranking: one plus the number of rows in the group that sort strictly before the row.

    Ties share a rank and leave a gap. Rows are counted by value first, so a frequent value is sorted as a single row.
    ``rows`` is read again for each ranking; materialize it if it is expensive to compute.
    """
    ranked = rows
    for name, (value_column, partition_by, ascending) in rankings.items():
        join_key = _null_safe_join_key([*partition_by, value_column]).alias("_tie")
        value_counts = rows.groupBy(*partition_by, value_column).agg(
            count("*").alias("_tied")
        )
        preceding_counts = with_preceding_sum(
            value_counts,
            name,
            col("_tied"),
            [asc(value_column) if ascending else desc(value_column)],
            partition_by,
        )
        ranks = materialize(
            preceding_counts.select(join_key, (col(name) + 1).alias(name))
        )
        ranked = ranked.select("*", join_key).join(ranks, "_tie").drop("_tie")
    return ranked


def _null_safe_join_key(columns: Sequence[str]) -> Column:
    """Build a single null-safe join key from any number of columns."""
    return struct(*columns) if columns else lit(0)
