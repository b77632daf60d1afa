"""Union helpers and skew-aware joins.

Adaptive query execution splits a skewed key of a shuffle join across tasks, but only when both sides come
directly from a shuffle and the skewed side is not the nullable side of an outer join. Plain table joins
have that plan shape. These helpers restore it where it would otherwise be lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. A balanced union tree keeps plan analysis fast for many inputs."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def totals_by(df: DataFrame, label_column: str, labels: Iterable[str]) -> DataFrame:
    """Sum all other columns by ``label_column``, returning zeros for any of ``labels`` that has no rows."""
    measures = [field for field in df.schema if field.name != label_column]
    zeros = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(label_column),
        *[lit(0).cast(m.dataType).alias(m.name) for m in measures],
    )
    return (
        df.unionByName(zeros)
        .groupBy(label_column)
        .agg(*[F.sum(m.name).alias(m.name) for m in measures])
    )


def totals_per_frame(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of column sums per named DataFrame, including empty ones. All inputs are read in one stage."""
    return totals_by(union_labelled(label_column, dfs), label_column, dfs)


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-key ``summary`` on a high-cardinality key, without sending a skewed key to one task.

    Spark would otherwise reuse the summary's partitioning and be unable to split the join. Rebalancing the
    summary, which has one row per key, prevents that and lets Spark broadcast it if it is small at runtime.

    If key cardinality may be low, join a materialized summary instead. When Spark switches to a broadcast
    join after shuffling ``df``, parallelism is limited to the number of non-empty shuffle partitions.
    """
    return df.join(
        summary.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def join_children(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Left-join ``parents`` to ``children``, which may be heavily skewed on the join key.

    Runs as an inner join, which can be split on either side, unioned with the unmatched parents.
    """
    unmatched_parents = join_summary(
        parents, children.select(on).distinct(), on, "left_anti"
    )
    return parents.join(children, on).unionByName(
        unmatched_parents, allowMissingColumns=True
    )
