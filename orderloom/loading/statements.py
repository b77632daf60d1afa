"""Atomic inserts and updates on a stored dataset: each statement is applied in full or not at all.

``insert`` and ``update`` run a single statement and raise if it is rejected. ``insert_each`` and ``update_each`` run
statements in bulk, apply those that satisfy the constraints, and record every outcome in a log next to the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    to_json,
    when,
)

from orderloom.functions.text import format_key
from orderloom.integrity import rules
from orderloom.loading.batches import STORED, validate_batches
from orderloom.loading.conform import fill_defaults
from orderloom.model import ID, TABLES, Key, Table
from orderloom.operators.combine import join_summary, union_all
from orderloom.operators.id_sets import IdSet
from orderloom.operators.keyed import apply_changes
from orderloom.operators.sizing import exceeds_broadcast_threshold
from orderloom.sources.scratch import materialize, release
from orderloom.sources.stored import StoredDataset, StoredTable

NO_ROW = "no_row"
REFUSED = "refused"
SUPERSEDED = "superseded"
APPLIED = "applied"

_LOG_SCHEMA = "statement_id bigint, outcome string, rules array<string>, offered string"


class ConstraintViolationError(ValueError):
    """A write violated constraints. ``violations`` holds each ``(rule, row_key)``; ``counts`` holds totals per rule."""

    def __init__(self, table: Table, violations: DataFrame, counts: dict[str, int]):
        super().__init__(f"{table.name} was left unchanged; violations: {counts}")
        self.violations = violations
        self.counts = counts
        self.sql_state = (
            rules.BUSINESS_RULE_SQLSTATE
            if rules.RETURN_QUANTITY_RULE in counts
            else rules.CONSTRAINT_SQLSTATE
        )


def insert(
    dataset: StoredDataset, name: str, batch: DataFrame, tag: str | None = None
) -> None:
    """Append ``batch`` by column name, filling defaults and casting values, or raise ``ConstraintViolationError``.

    A ``tag`` makes the insert idempotent: a second call with the same tag is a no-op.
    """
    table, target = TABLES[name], dataset.table(name)
    if target.has(tag):
        return
    _require_known_columns(table, batch.columns)
    # Materialize so that validation and the write see the same rows.
    batch = materialize(fill_defaults(batch, table))
    _raise_on_violations(
        table, rules.find_insert_violations(batch, table, target.read(), dataset)
    )
    target.append(rules.cast_to_schema(batch, table), tag)


def update(
    dataset: StoredDataset, name: str, changes: DataFrame, sequence: str
) -> None:
    """Update the rows that match ``changes`` on the primary key, or raise ``ConstraintViolationError``.

    If a row has several changes, the one with the highest ``sequence`` is applied. Unmatched keys are ignored.
    """
    table, target = TABLES[name], dataset.table(name)
    _require_known_columns(table, changes.drop(sequence).columns)
    changes = materialize(changes)
    updated = materialize(
        apply_changes(
            target.read(),
            rules.cast_to_schema(changes, table),
            table.primary_key,
            sequence,
        )
    )

    affected_rows = updated.filter(col(f"applied_{sequence}").isNotNull())
    violations = [
        rules.find_value_violations(affected_rows, table, dataset, inserting=False)
    ]
    changed_keys = [
        key for key in table.alternate_keys if set(key.columns) & set(changes.columns)
    ]
    violations += [rules.sharing_key(updated, table, key) for key in changed_keys]
    incoming = fill_defaults(changes, table)
    if value_checks := rules.misfit_values(incoming, table):
        violations.append(
            rules.cast_to_schema(rules.find_violations(incoming, value_checks), table)
        )
    _raise_on_violations(
        table, union_all(df.select("rule", *table.primary_key) for df in violations)
    )
    target.replace(updated)


def open_statement_log(dataset: StoredDataset, name: str) -> StoredTable:
    """Open a table's log of all rows passed to ``insert_each`` or ``update_each``, with their statement outcomes.

    Rejected rows are stored as JSON in ``offered``, along with the ``rules`` they violate.
    """
    return StoredTable(dataset.spark, f"{dataset.path}/{name}.statements", _LOG_SCHEMA)


def insert_each(
    dataset: StoredDataset, name: str, rows: DataFrame, by: str, tag: str | None = None
) -> DataFrame:
    """Group ``rows`` by the id column ``by`` and insert each group as one statement, in ascending id order.

    Returns ``(statement_id, row_count, outcome)``. Repeating a ``tag`` returns the logged result without writing.
    """
    table = TABLES[name]
    target = dataset.table(name)
    log = open_statement_log(dataset, name)
    log_version = log.versions.tagged(tag)
    if not target.has(tag):
        _require_known_columns(table, rows.drop(by).columns)
        id_columns = {
            "batch_id": _statement_id(by),
            "write_id": monotonically_increasing_id(),
        }
        pending = materialize(fill_defaults(rows, table).withColumns(id_columns))
        validated = materialize(
            validate_batches(pending, table, target.read(), dataset)
        )
        rejected_json = when(col("outcome") != STORED, _as_json(rows))
        log_version = log.append(
            validated.withColumns(
                {"statement_id": col("batch_id"), "offered": rejected_json}
            ),
            tag,
        )
        target.append(
            rules.cast_to_schema(validated.filter(col("outcome") == STORED), table), tag
        )
        release(pending, validated)
    row_counts = (
        log.read_version(log_version)
        .groupBy("statement_id", "outcome")
        .agg(count("*").alias("row_count"))
    )
    return row_counts.select("statement_id", "row_count", "outcome")


def update_each(
    dataset: StoredDataset,
    name: str,
    statements: DataFrame,
    sequence: str,
    columns: Sequence[str] | None = None,
    by: Sequence[str] | None = None,
    upsert: bool = False,
    tag: str | None = None,
) -> DataFrame:
    """Apply each row of ``statements``, in ``sequence`` order, as an update to ``columns`` of the matching row.

    Rows are matched on the key ``by`` (default: the primary key); ``columns`` defaults to all other supplied columns.
    With ``upsert``, unmatched rows are inserted. Statements with the same sequence number must be exact duplicates.
    Conflicts on another unique key go to the row that had the value before the call, or else to the first to claim it.

    Returns ``(statement_id, outcome)``. Repeating a ``tag`` returns the logged result without writing.
    """
    table = TABLES[name]
    target = dataset.table(name)
    log = open_statement_log(dataset, name)
    log_version, by = log.versions.tagged(tag), list(by or table.primary_key)
    if not target.has(tag):
        _require_known_columns(table, statements.drop(sequence).columns)
        columns = list(
            columns or statements.drop(sequence, *by, *table.primary_key).columns
        )
        existing = target.read()
        statements = statements.dropDuplicates([sequence])
        # For a large table, only matching rows are shuffled. This requires the statements to be stable across reads.
        statements = (
            materialize(statements)
            if exceeds_broadcast_threshold(existing)
            else statements
        )
        target_ids = IdSet(
            rules.cast_to_schema(fill_defaults(statements, table), table).select(by[0])
        )
        updated = materialize(
            _build_updated_rows(
                statements,
                sequence,
                target_ids.narrow(existing, by[0]),
                table,
                by,
                columns,
            )
        )
        other_keys = [key for key in table.keys if list(key.columns) != by]
        changed_keys = [
            key for key in other_keys if upsert or set(key.columns) & set(columns)
        ]
        validated = materialize(
            _validate_updates(updated, table, dataset, by, changed_keys, upsert)
        )

        is_rejected = col("outcome").isin(NO_ROW, REFUSED)
        log_version = log.append(
            validated.withColumn("offered", when(is_rejected, col("offered"))), tag
        )
        applied = validated.filter(col("outcome") == APPLIED).select(table.columns)
        unchanged = target_ids.confine(
            existing, by[0], lambda df: df.join(applied, by, "left_anti")
        )
        target.replace(unchanged.unionByName(applied), tag)
        release(statements, updated, validated)
    return log.read_version(log_version).select("statement_id", "outcome")


def _build_updated_rows(
    statements: DataFrame,
    sequence: str,
    existing: DataFrame,
    table: Table,
    by: list[str],
    columns: list[str],
) -> DataFrame:
    """Build the typed row each statement would produce, with a match flag ``is_stored`` and type errors in ``unread``."""
    incoming = fill_defaults(
        statements.withColumn("offered", _as_json(statements)), table
    )
    value_checks = rules.misfit_values(incoming, table)
    type_errors = rules.violated_rule_names(
        {rule: value_checks[rule] for rule in value_checks if rule.startswith("type:")}
    )
    metadata = {
        "statement_id": _statement_id(sequence),
        "unread": type_errors.cast("array<string>"),
    }
    incoming = rules.cast_to_schema(incoming.withColumns(metadata), table)

    joined = incoming.join(existing.select(*by, struct("*").alias("old")), by, "left")
    is_stored = col("old").isNotNull()
    unchanged_columns = [name for name in table.columns if name not in (*by, *columns)]
    values = {
        name: when(is_stored, col("old")[name]).otherwise(col(name))
        for name in unchanged_columns
    }
    return joined.withColumns(values).select(
        *table.columns, *metadata, "offered", is_stored.alias("is_stored")
    )


def _validate_updates(
    updated: DataFrame,
    table: Table,
    dataset: StoredDataset,
    by: list[str],
    changed_keys: list[Key],
    upsert: bool,
) -> DataFrame:
    """Add ``outcome`` and ``rules``. All statements set the same columns, so each can be validated independently."""
    has_row = col("is_stored") | lit(upsert)
    violations = [updated.withColumn("rule", explode("unread"))]
    violations.append(
        rules.find_value_violations(
            updated.filter("is_stored"), table, dataset, inserting=False
        )
    )
    if upsert:
        violations.append(
            rules.find_value_violations(
                updated.filter(~col("is_stored")), table, dataset
            )
        )

    def get_valid_rows() -> DataFrame:
        return updated.filter(has_row).join(
            union_all(violations), "statement_id", "left_anti"
        )

    for key in changed_keys:
        violations.append(
            _find_key_conflicts(get_valid_rows(), dataset[table.name], table, key, by)
        )
    violated_rules = (
        union_all(violations)
        .groupBy("statement_id")
        .agg(sort_array(collect_set("rule")).alias("rules"))
    )
    validated = updated.join(materialize(violated_rules), "statement_id", "left")

    is_valid = has_row & col("rules").isNull()
    latest_per_key = (
        validated.filter(is_valid).groupBy(by).agg(F.max("statement_id").alias("last"))
    )
    latest_ids = IdSet(latest_per_key.select("last"))
    if exceeds_broadcast_threshold(updated) and latest_ids.can_mark(
        validated, "statement_id"
    ):
        flagged = latest_ids.mark(validated, "statement_id", "is_last")
        is_last = col("is_last")
    else:
        flagged = validated.join(
            latest_per_key.select("last"), col("statement_id") == col("last"), "left"
        )
        is_last = isnotnull("last")
    outcome = (
        when(~has_row, NO_ROW)
        .when(~is_valid, REFUSED)
        .when(~is_last, SUPERSEDED)
        .otherwise(APPLIED)
    )
    return flagged.withColumn("outcome", outcome)


def _find_key_conflicts(
    updated: DataFrame, existing: DataFrame, table: Table, key: Key, by: list[str]
) -> DataFrame:
    key_values = rules.key_values(table, key)
    updated_keyed, existing_keyed = (
        df.dropna(subset=list(key.columns)).withColumns(key_values)
        for df in (updated, existing)
    )
    # Existing rows have a null statement id, so they sort first.
    first_owner = F.min(struct("statement_id", struct(*by).alias("row")))["row"].alias(
        "holder"
    )
    key_owners = (
        updated_keyed.unionByName(existing_keyed, allowMissingColumns=True)
        .groupBy(*key_values)
        .agg(first_owner)
    )
    conflicts = join_summary(updated_keyed, key_owners, list(key_values)).filter(
        col("holder") != struct(*by)
    )
    return conflicts.select(*updated.columns, lit(key.rule).alias("rule"))


def _statement_id(column: str) -> Column:
    return coalesce(col(column).cast(ID), raise_error(f"a statement has no {column}"))


def _as_json(rows: DataFrame) -> Column:
    return to_json(struct(*rows.columns), {"ignoreNullFields": "false"})


def _require_known_columns(table: Table, columns: list[str]) -> None:
    if unknown := sorted(set(columns) - set(table.columns)):
        raise ValueError(f"{table.name} has no column {', '.join(unknown)}")


def _raise_on_violations(table: Table, invalid_rows: DataFrame) -> None:
    violations = materialize(
        invalid_rows.select(
            "rule", format_key(table.primary_key).alias("row_key")
        ).distinct()
    )
    if counts := dict(violations.groupBy("rule").count().collect()):
        raise ConstraintViolationError(table, violations, counts)
