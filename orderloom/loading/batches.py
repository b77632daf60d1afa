"""Insert a feed of many batches, with the same result as inserting them sequentially in ``batch_id`` order.

Each batch is stored or rejected atomically. A rejected batch reserves no keys, so a corrected one can follow.
All batches are validated together in a fixed number of joins. Order only matters for batches with conflicting
keys, and ``blocked_claimants`` resolves those conflicts.

Rows can arrive late, so a later run may receive more rows for an already processed batch, or an entire batch out of
order. That batch and all subsequent ones are then reprocessed. However a feed is split across runs, the final
table is the same as if it had been loaded in a single run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from orderloom.facts import without_copies
from orderloom.integrity import rules
from orderloom.model import TABLES, Key, Table
from orderloom.operators.claims import blocked_claimants
from orderloom.operators.combine import union_all
from orderloom.operators.id_sets import IdSet
from orderloom.operators.keyed import IdBounds, id_block
from orderloom.sources.landing import Source, Tables, open_tables, row_schema
from orderloom.sources.scratch import materialize, output_folder
from orderloom.sources.stored import StoredTable

# Batch rejection reasons. The first one that applies is reported.
OVER_QUANTITY = "over_quantity"
INVALID = "invalid"
DUPLICATE = "duplicate"
STORED = "stored"


def validate_batches(
    pending: DataFrame, table: Table, existing: DataFrame, parents: Tables
) -> DataFrame:
    """Annotate each row of ``pending`` with its batch's ``outcome`` and the ``rules`` that the row itself violates.

    ``pending`` must have a ``batch_id`` and a unique ``write_id``, and is read several times. For large inputs, only
    rows that share a key go through conflict resolution, and only rows of rejected batches are shuffled in full.
    """
    candidates = {
        key: rules.find_duplicate_key_candidates(
            rules.cast_to_schema(pending, table), table, key
        )
        for key in table.keys
    }
    independent_violations = materialize(
        _independent_violations(pending, candidates, table, existing, parents)
    )
    invalid_batches = materialize(
        independent_violations.groupBy("batch_id").agg(
            _rejection_outcome(table).alias("outcome")
        )
    )
    claims = materialize(
        _key_claims(candidates, table).join(invalid_batches, "batch_id", "left_anti")
    )
    blocked_batches = blocked_claimants(claims.select("batch_id", "claim")).toDF(
        "batch_id"
    )
    rejected_batches = invalid_batches.unionByName(
        blocked_batches.withColumn("outcome", lit(DUPLICATE))
    )

    violations = independent_violations.unionByName(
        _key_conflict_violations(claims, blocked_batches)
    )
    violated_rules = violations.groupBy("write_id").agg(
        sort_array(collect_set("rule")).alias("rules")
    )

    def with_reasons(rows: DataFrame) -> DataFrame:
        return rows.join(rejected_batches, "batch_id", "left").join(
            violated_rules, "write_id", "left"
        )

    return (
        IdSet(rejected_batches.select("batch_id"))
        .confine(pending, "batch_id", with_reasons)
        .fillna({"outcome": STORED})
    )


class BatchedTable:
    """A keyed table in ``tables/<name>`` that accepts batch inserts, with a ``journal`` of their rows in ``batches/<name>``.

    A run commits with a single journal write. A second write applies it to the table; if the run stops in between,
    the next run applies it first. Both are partitioned by batch id block, so reprocessing rewrites only the latest blocks.
    """

    def __init__(self, spark: SparkSession, output_dir: str, name: str):
        self.table = TABLES[name]
        outcome_schema = StructType.fromDDL(
            "outcome string, rules array<string>, was_stored boolean"
        )
        schema = row_schema(name)
        block = id_block("batch_id")
        self.stored = StoredTable(spark, f"{output_dir}/tables/{name}", schema, block)
        self.journal = StoredTable(
            spark,
            f"{output_dir}/batches/{name}",
            StructType([*schema, *outcome_schema]),
            block,
        )

    def insert(self, writes: DataFrame, parents: Tables) -> None:
        """Store or reject the batches of all ``writes`` that no earlier run has processed."""
        self._follow_journal()
        new_writes = without_copies(writes, self.table.name).join(
            self.journal.read(), "write_id", "left_anti"
        )
        pending = materialize(new_writes.withColumn("was_stored", lit(False)))
        existing = self.stored.read()
        blocks, unchanged = set(), self.journal.scan([])
        if self.journal.versions.newest():
            (min_batch_id,) = pending.agg(F.min("batch_id")).first()
            if min_batch_id is None:
                return
            needs_replay = col("batch_id") >= min_batch_id
            blocks = IdBounds(
                self.journal.read().filter(needs_replay), "batch_id"
            ).blocks
            entries = self.journal.read(blocks).withColumn("was_stored", _is_stored())
            unchanged = entries.filter(~needs_replay)
            to_replay = entries.filter(needs_replay).drop("outcome", "rules")
            pending = pending.unionByName(to_replay)
            existing = self._except(existing, to_replay.filter("was_stored"))
        self.journal.restate(
            validate_batches(pending, self.table, existing, parents).unionByName(
                unchanged
            ),
            blocks,
        )
        self._follow_journal()

    def refused(self) -> DataFrame:
        """Return the rows of rejected batches, with their ``outcome`` and ``rules``."""
        return self.journal.read().filter(~_is_stored()).drop("was_stored")

    def outcomes(self) -> DataFrame:
        """Return ``(batch_id, row_count, outcome)`` for every batch processed so far."""
        counts = (
            self.journal.read()
            .groupBy("batch_id", "outcome")
            .agg(count("*").alias("row_count"))
        )
        return counts.select("batch_id", "row_count", "outcome")

    def _follow_journal(self) -> None:
        latest_version = self.journal.versions.newest()
        if not latest_version or self.stored.has(
            tag := f"journal{latest_version.number}"
        ):
            return
        entries = self.journal.read_version(latest_version)
        changed = entries.filter(_is_stored() != col("was_stored"))
        blocks = set()
        inserts = changed.filter(_is_stored())
        deletes = changed.filter("was_stored")
        if self.stored.pieces() and not deletes.isEmpty():
            matched = self.stored.read().join(
                deletes, list(self.table.primary_key), "left_semi"
            )
            blocks = {
                block
                for (block,) in matched.select(id_block("batch_id"))
                .distinct()
                .collect()
            }
        remaining = self._except(self.stored.read(blocks), deletes)
        self.stored.restate(
            remaining.unionByName(inserts.select(remaining.columns)), blocks, tag
        )

    def _except(self, rows: DataFrame, excluded: DataFrame) -> DataFrame:
        return rows.join(excluded, list(self.table.primary_key), "left_anti")


def insert_review_batches(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append batches of reviews and return each batch's outcome: 'stored', 'invalid' or 'duplicate'."""
    tables = open_tables(spark, source)
    reviews = BatchedTable(spark, output_folder(spark, output_dir), "reviews")
    reviews.insert(tables["reviews"], tables)
    return reviews.outcomes()


def insert_return_batches(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append batches of return items, rejecting as 'over_quantity' any batch that returns more than was ordered."""
    tables = open_tables(spark, source)
    return_items = BatchedTable(spark, output_folder(spark, output_dir), "returnitems")
    return_items.insert(tables["returnitems"], tables)
    sql_state = when(col("outcome") == OVER_QUANTITY, rules.BUSINESS_RULE_SQLSTATE)
    return return_items.outcomes().withColumn("sql_state", sql_state)


def _is_stored() -> Column:
    return col("outcome") == STORED


def _independent_violations(
    pending: DataFrame,
    candidates: dict[Key, DataFrame],
    table: Table,
    existing: DataFrame,
    parents: Tables,
) -> DataFrame:
    """Find the violations that don't depend on the outcome of other pending batches."""
    rows = rules.cast_to_schema(pending, table)
    batch_duplicates = [
        rules.sharing_key(candidates[key], table, key, within=["batch_id"])
        for key in table.keys
    ]
    existing_conflicts = [
        rules.find_existing_key_conflicts(rows, table, key, existing)
        for key in table.keys
    ]
    violations = union_all(
        [
            rules.find_value_violations(pending, table, parents),
            *batch_duplicates,
            *existing_conflicts,
        ]
    )
    return violations.select("batch_id", "write_id", "rule")


def _key_claims(candidates: dict[Key, DataFrame], table: Table) -> DataFrame:
    """Return one row per key and potentially conflicting write; ``claim`` holds the key columns and values as JSON."""

    def build_claims(key: Key) -> DataFrame:
        values = [
            value.alias(name) for name, value in rules.key_values(table, key).items()
        ]
        claim = to_json(struct(*values)).alias("claim")
        return candidates[key].select(
            "batch_id", "write_id", lit(key.rule).alias("rule"), claim
        )

    return union_all(map(build_claims, table.keys))


def _key_conflict_violations(claims: DataFrame, blocked: DataFrame) -> DataFrame:
    """Find the writes in ``blocked`` batches whose keys conflict with an earlier accepted batch."""
    accepted = claims.join(blocked, "batch_id", "left_anti").select(
        "claim", col("batch_id").alias("holder")
    )
    conflicts = (
        claims.join(blocked, "batch_id", "left_semi")
        .join(accepted, "claim")
        .filter(col("holder") < col("batch_id"))
    )
    return conflicts.select("batch_id", "write_id", "rule")


def _rejection_outcome(table: Table) -> Column:
    is_key_violation = col("rule").isin([key.rule for key in table.keys])
    return (
        when(bool_or(col("rule") == rules.RETURN_QUANTITY_RULE), OVER_QUANTITY)
        .when(bool_and(is_key_violation), DUPLICATE)
        .otherwise(INVALID)
    )
