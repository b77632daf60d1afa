"""Aggregate windows or shingles by key across a corpus, and map the results back to every occurrence.

A row-based implementation would need a group-by and a join with one row per word. This module shuffles the keys as
packed arrays instead:

1. The documents are hash-partitioned into evenly sized *shards*. Each shard pre-aggregates by key, so even a hot key
   is emitted only once per shard, and packs its keys into one row per *bucket*.
2. Each bucket merges the partial aggregates from all shards and returns to each shard, in that shard's key order, the
   deltas between the global and partial aggregates. Most keys occur once, so the deltas are mostly zero and compress
   well.
3. Each shard is cogrouped with its deltas and computes its output rows.

The texts are shuffled once, and Spark reuses that shuffle for steps 1 and 3. A shard's content doesn't depend on which
task reads it or when, so any task can be retried safely.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from orderloom.llm.arrays import KeyGroups, from_binary, find_run_offsets, to_binary
from orderloom.llm.tasks import ship_library, choose_task_count

# A task needs about twenty times this much memory. Larger shards pack more keys into each row, so for a multi-terabyte
# corpus, make them as large as executor memory allows.
SHARD_BYTES = 5 << 20
_ROW_BYTES = 16


class Shard(Protocol):
    """The key occurrences in a subset of documents, each with a value to aggregate in ``amounts``.

    ``routes`` determine the bucket and must be equal for equal items. If they are a second, independent hash, distinct
    items are merged only when their keys collide within a single shard or bucket, regardless of corpus size.
    """

    keys: np.ndarray
    routes: np.ndarray
    amounts: np.ndarray

    def conclude(self, aggregates: np.ndarray) -> pa.Table:
        """Return the output rows, given the corpus-wide aggregate for each key occurrence."""


def aggregate_corpus(
    docs: DataFrame,
    shard_factory: Callable[[pa.Array, pa.Array], Shard],
    reduce_func: np.ufunc,
    schema: str,
    shard_bytes: int = SHARD_BYTES,
    key_type: type = np.uint64,
) -> DataFrame:
    """Aggregate values by key across the corpus and return the output rows of all shards.

    ``shard_factory`` builds a shard from ids and texts; ``reduce_func`` aggregates its values, for example to a sum.

    Keys are truncated to ``key_type`` for the shuffle. With 32 bits, about one key in a few thousand collides with
    another, and the two are then aggregated together in every shard.
    """
    spark = docs.sparkSession
    total_bytes = (
        docs.agg(
            F.sum(coalesce(octet_length("text"), lit(0)).cast("bigint") + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    n_shards = max(
        math.ceil(total_bytes / shard_bytes), 2 * spark.sparkContext.defaultParallelism
    )

    def aggregate_shard(table: pa.Table) -> _ShardAggregate:
        return _ShardAggregate(
            shard_factory(
                table["doc_id"].combine_chunks(), table["text"].combine_chunks()
            ),
            reduce_func,
            n_shards,
        )

    def emit_partials(table: pa.Table) -> pa.Table:
        return aggregate_shard(table).questions(table["shard"][0], key_type)

    def compute_deltas(partials: pa.Table) -> pa.Table:
        values, offsets = from_binary(partials["amounts"], np.int64)
        groups = KeyGroups.of(from_binary(partials["keys"], key_type)[0])
        deltas = groups.spread(groups.reduce(reduce_func, values)) - values
        return partials.select(["shard", "bucket"]).append_column(
            "changes", to_binary(deltas, offsets)
        )

    def finalize_shard(table: pa.Table, deltas: pa.Table) -> pa.Table:
        return aggregate_shard(table).conclude(
            from_binary(deltas.sort_by("bucket")["changes"], np.int64)[0]
        )

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(
            choose_task_count(spark, n_shards), col(id_col)
        ).groupBy(id_col)

    ship_library(spark)
    shard_id = (
        pmod(xxhash64("doc_id", "text"), lit(n_shards)).cast("int").alias("shard")
    )
    shards = repartition_and_group(
        docs.select(shard_id, col("doc_id").cast("bigint"), "text"), "shard"
    )
    partials_df = shards.applyInArrow(
        emit_partials, "shard int, bucket int, keys binary, amounts binary"
    )
    deltas_df = repartition_and_group(partials_df, "bucket").applyInArrow(
        compute_deltas, "shard int, bucket int, changes binary"
    )
    return shards.cogroup(repartition_and_group(deltas_df, "shard")).applyInArrow(
        finalize_shard, schema
    )


class _ShardAggregate:
    """A shard's partial aggregates, one per distinct key, ordered independently of the input row order."""

    def __init__(self, shard: Shard, reduce_func: np.ufunc, n_buckets: int):
        self._shard = shard
        self._equals = KeyGroups.of(shard.keys)
        self._amounts = self._equals.reduce(reduce_func, shard.amounts)
        self._buckets = (
            self._equals.reduce(np.minimum, shard.routes) % np.uint64(n_buckets)
        ).astype(np.int32)
        # Sort by bucket, then value, then key. Keeping equal values adjacent improves shuffle compression.
        sort_keys = [self._amounts, self._buckets, self._buckets >> 16]
        self._order = np.lexsort([sort_key.astype(np.uint16) for sort_key in sort_keys])

    def questions(self, shard: pa.Scalar, key_type: type) -> pa.Table:
        offsets = find_run_offsets(self._buckets[self._order])
        keys = (
            self._shard.keys[self._equals.examples()[self._order]]
            >> 64 - np.iinfo(key_type).bits
        )
        return pa.table(
            {
                "shard": pa.repeat(shard, len(offsets) - 1),
                "bucket": self._buckets[self._order[offsets[:-1]]],
                "keys": to_binary(keys.astype(key_type), offsets),
                "amounts": to_binary(self._amounts[self._order], offsets),
            }
        )

    def conclude(self, deltas: np.ndarray) -> pa.Table:
        self._amounts[self._order] += deltas
        return self._shard.conclude(self._equals.spread(self._amounts))
