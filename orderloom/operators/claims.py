"""Greedy, all-or-nothing resolution of conflicting claims on keys.

Claimants are processed in ascending order. A claimant acquires all of its keys if they are all free. Otherwise it is
blocked and acquires none, leaving them to later claimants. The rule is sequential, but most claims can be resolved in
parallel: a claimant that is first on all its keys is accepted, and any other claimant of those keys is blocked. See
Blelloch, Fineman and Shun, "Greedy Sequential Maximal Independent Set and Matching are Parallel on Average" (2012).

Parallel passes continue only while each resolves a large enough fraction of the remaining claims, so few are run.
Long conflict chains remain. Chains that share no key are independent, so they can be resolved in separate tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.operators.combine import join_summary, union_all
from orderloom.operators.components import component_leaders
from orderloom.sources.scratch import materialize, release

# Run another parallel pass if the previous one left at most this fraction of its claims unresolved.
_WORTH_A_PASS = 0.5


def blocked_claimants(claims: DataFrame) -> DataFrame:
    """Return the blocked claimants in ``claims`` (bigint claimant, string key). Duplicate claims count once."""
    unresolved = _contested_claims(claims.toDF("claimant", "key"))
    blocked = []
    unresolved_count = unresolved.count()
    while unresolved_count:
        # Removing blocked claimants leaves accepted claimants' keys uncontested, so those claims drop out too.
        blocked.append(materialize(_find_definitely_blocked(unresolved)))
        previous_unresolved = unresolved
        unresolved = _contested_claims(
            unresolved.join(blocked[-1], "claimant", "left_anti")
        )
        release(previous_unresolved)
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        if unresolved_count > _WORTH_A_PASS * previous_count:
            blocked.append(materialize(_resolve_sequentially(unresolved)))
            break
    return union_all(blocked or [unresolved.select("claimant")])


def _find_definitely_blocked(unresolved: DataFrame) -> DataFrame:
    is_first = col("claimant") == col("first")
    first_claims = unresolved.filter(is_first)
    later_claims = unresolved.filter(~is_first)
    acquired_keys = join_summary(
        first_claims,
        later_claims.select("claimant").distinct(),
        "claimant",
        "left_anti",
    ).select("key")
    return (
        later_claims.join(materialize(acquired_keys), "key", "left_semi")
        .select("claimant")
        .distinct()
    )


def _contested_claims(claims: DataFrame) -> DataFrame:
    """Return the claims on keys with multiple claimants, adding each key's ``first`` and ``last`` claimant."""
    claimant_bounds = claims.groupBy("key").agg(
        F.min("claimant").alias("first"), F.max("claimant").alias("last")
    )
    claimant_bounds = materialize(claimant_bounds.filter(col("first") < col("last")))
    contested = materialize(
        claims.select("claimant", "key").join(claimant_bounds, "key")
    )
    release(claimant_bounds)
    return contested


def _resolve_sequentially(claims: DataFrame) -> DataFrame:
    """Find blocked claimants by processing each connected component in claimant order.

    Each task streams its components and tracks an acquired key only until the key's last claimant is processed.
    """

    def resolve_partition(batches):
        from itertools import groupby, islice

        import pyarrow as pa

        def iter_blocked_claimants():
            rows = (
                row
                for batch in batches
                for row in zip(*(column.to_pylist() for column in batch.columns))
            )
            acquired_keys = set()
            for claimant, claimant_rows in groupby(rows, lambda row: row[0]):
                last_claimant_by_key = {key: last for _, key, last in claimant_rows}
                if acquired_keys.isdisjoint(last_claimant_by_key):
                    acquired_keys.update(last_claimant_by_key)
                else:
                    yield claimant
                acquired_keys.difference_update(
                    key
                    for key, last in last_claimant_by_key.items()
                    if last == claimant
                )

        blocked = iter_blocked_claimants()
        while chunk := list(islice(blocked, 100_000)):
            yield pa.record_batch([pa.array(chunk, pa.int64())], names=["claimant"])

    components = component_leaders(claims.select("claimant", "first")).toDF(
        "claimant", "group"
    )
    sorted_claims = (
        claims.join(components, "claimant")
        .repartition("group")
        .sortWithinPartitions("group", "claimant")
    )
    return sorted_claims.select("claimant", "key", "last").mapInArrow(
        resolve_partition, "claimant bigint"
    )
