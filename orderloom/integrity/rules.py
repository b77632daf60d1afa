"""Data model constraints as Spark queries, shared by audits, loads, inserts and updates.

A rule query returns the violating rows with an additional ``rule`` column. Callers select only the columns that
identify a row, so column pruning limits each scan and shuffle to those and the columns being validated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    octet_length,
    when,
)

from orderloom.functions.convert import cast_to_declared_type
from orderloom.functions.text import fold
from orderloom.model import TABLES, TEXT, Key, Table
from orderloom.operators.combine import join_summary, union_all
from orderloom.operators.id_sets import IdSet
from orderloom.operators.sizing import exceeds_broadcast_threshold
from orderloom.sources.landing import MASTER_TABLES, Tables

RETURN_QUANTITY_RULE = "return_quantity"
# SQLSTATE codes for business rule violations and for all other constraint violations.
BUSINESS_RULE_SQLSTATE = "45000"
CONSTRAINT_SQLSTATE = "23000"

Conditions = dict[str, Column]


def missing_values(rows: DataFrame, table: Table) -> Conditions:
    """Build conditions that flag nulls in required columns. Empty strings don't count as missing."""
    return {
        f"not_null:{field.name}": rows[field.name].isNull()
        for field in table.fields
        if field.required
    }


def unlisted_values(rows: DataFrame, table: Table) -> Conditions:
    """Build conditions that flag values with no exact match in a column's enum."""
    return {
        f"enum:{field.name}": ~rows[field.name].isin(*field.allowed)
        for field in table.fields
        if field.allowed
    }


def values_out_of_range(rows: DataFrame, table: Table) -> Conditions:
    return {
        f"check:{field.name}": ~rows[field.name].between(*field.between)
        for field in table.fields
        if field.between
    }


def misfit_values(rows: DataFrame, table: Table) -> Conditions:
    """Build conditions that flag strings over their length limit and values that can't be cast to the declared type."""
    conditions = {}
    for field in table.fields:
        value = rows[field.name]
        dtype = rows.schema[field.name].dataType
        if field.max_chars:
            conditions[f"length:{field.name}"] = length(value) > field.max_chars
        if field.max_bytes:
            conditions[f"length:{field.name}"] = octet_length(value) > field.max_bytes
        if dtype != field.dtype:
            conditions[f"type:{field.name}"] = (
                value.isNotNull()
                & cast_to_declared_type(value, dtype, field.dtype).isNull()
            )
    return conditions


def row_conditions(rows: DataFrame, table: Table) -> Conditions:
    """Build the violation conditions for all row-level rules."""
    checks = (missing_values, unlisted_values, values_out_of_range, misfit_values)
    return {
        rule: condition
        for check in checks
        for rule, condition in check(rows, table).items()
    }


def violates_any(conditions: Conditions) -> Column:
    return reduce(or_, conditions.values())


def violated_rule_names(conditions: Conditions) -> Column:
    """Return an array column with the names of the rules that each row violates."""
    # Remove empty strings instead of compacting nulls, so the expression stays within whole-stage codegen.
    return array_remove(
        array(
            *[
                when(condition, rule).otherwise("")
                for rule, condition in conditions.items()
            ]
        ),
        "",
    )


def find_violations(rows: DataFrame, conditions: Conditions) -> DataFrame:
    """Return each row once per violated rule, in a single scan. A null condition is not a violation."""
    return rows.filter(violates_any(conditions)).withColumn(
        "rule", explode(violated_rule_names(conditions))
    )


def cast_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Cast the table's columns in ``rows`` to their declared types. Values that can't be cast become null."""
    actual_types = {field.name: field.dataType for field in rows.schema}
    mismatched_fields = [
        field
        for field in table.fields
        if actual_types.get(field.name, field.dtype) != field.dtype
    ]
    return rows.withColumns(
        {
            f.name: cast_to_declared_type(col(f.name), actual_types[f.name], f.dtype)
            for f in mismatched_fields
        }
    )


def join_parent_keys(
    rows: DataFrame, table: Table, parents: Tables
) -> tuple[DataFrame, Conditions]:
    """Join ``rows`` to all parent keys in one pass and return the result with the foreign key violation conditions.

    A large parent's ids are looked up in a packed ``IdSet`` when it can be broadcast, which avoids a sort.
    The small master tables are joined last, so their marker columns are never shuffled.
    """
    conditions = {}
    for field in sorted(
        table.foreign_keys, key=lambda field: field.parent in MASTER_TABLES
    ):
        (parent_key,), marker_col = (
            TABLES[field.parent].primary_key,
            f"_parent_{field.name}",
        )
        keys_df = parents[field.parent].select(col(parent_key).alias(marker_col))
        if (
            field.parent not in MASTER_TABLES
            and exceeds_broadcast_threshold(keys_df)
            and (ids := IdSet(keys_df)).can_mark(rows, field.name)
        ):
            rows = ids.mark(rows, field.name, marker_col)
            is_missing = ~col(marker_col)
        else:
            # Deduplicate text keys, since source master data may contain duplicate codes. Ids are always unique.
            keys_df = keys_df.distinct() if field.dtype == TEXT else keys_df
            rows = rows.join(keys_df, col(field.name) == col(marker_col), "left")
            is_missing = isnull(marker_col)
        conditions[f"foreign_key:{field.name}"] = (
            col(field.name).isNotNull() & is_missing
        )
    return rows, conditions


def find_reference_violations(
    rows: DataFrame, table: Table, parents: Tables, inserting: bool = True
) -> DataFrame:
    """Return violations of cross-table rules. The return quantity limit applies to inserts only."""
    joined_df, conditions = join_parent_keys(rows, table, parents)
    if inserting and table.name == "returnitems":
        referenced_items = _filter_referenced_order_items(rows, parents["orderitems"])
        joined_df, conditions[RETURN_QUANTITY_RULE] = (
            with_ordered_quantity(joined_df, referenced_items),
            exceeds_ordered_quantity(),
        )
    return find_violations(joined_df, conditions).select(*rows.columns, "rule")


def with_ordered_quantity(return_lines: DataFrame, orderitems: DataFrame) -> DataFrame:
    """Add the order line's ``ordered_quantity`` to each return line, or null if no order line matches."""
    ordered_quantities = orderitems.select(
        "orderitem_id", col("quantity").alias("ordered_quantity")
    )
    return return_lines.join(ordered_quantities, "orderitem_id", "left")


def exceeds_ordered_quantity() -> Column:
    """Flag returned quantities above the ordered quantity. Lines are checked individually, with no lower bound."""
    return col("quantity") > col("ordered_quantity")


def find_return_quantity_violations(
    return_lines: DataFrame, orderitems: DataFrame
) -> DataFrame:
    violations = with_ordered_quantity(
        return_lines, _filter_referenced_order_items(return_lines, orderitems)
    ).filter(exceeds_ordered_quantity())
    return violations.drop("ordered_quantity").withColumn(
        "rule", lit(RETURN_QUANTITY_RULE)
    )


def key_values(table: Table, key: Key) -> dict[str, Column]:
    """Return the expressions used to compare rows on ``key``, named to avoid collisions with table columns."""
    normalized_cols = {
        field.name for field in table.fields if field.dtype == TEXT and not key.primary
    }
    return {
        f"_key_{name}": fold(col(name)) if name in normalized_cols else col(name)
        for name in key.columns
    }


def find_duplicate_key_candidates(rows: DataFrame, table: Table, key: Key) -> DataFrame:
    """Prefilter ``rows`` to a superset of those with a duplicate non-null ``key``. Only the keys are shuffled, once."""
    keyed_df, key_cols = _with_key_columns(rows, table, key)
    duplicate_keys = keyed_df.groupBy(*key_cols).count().filter(col("count") > 1)
    return IdSet(duplicate_keys.select(key_cols[0])).narrow(rows, key.columns[0])


def sharing_key(
    rows: DataFrame,
    table: Table,
    key: Key,
    number: str | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return all rows whose ``key`` is duplicated in their ``within`` group, ignoring keys that contain a null.

    If a ``number`` column is given, rows with the same number count as one row.
    """
    keyed_df, key_cols = _with_key_columns(rows, table, key)
    is_duplicate = F.min(number) < F.max(number) if number else count("*") > 1
    duplicate_keys = (
        keyed_df.groupBy(*key_cols, *within)
        .agg(is_duplicate.alias("_shared"))
        .filter("_shared")
    )
    return _as_violations(
        join_summary(keyed_df, duplicate_keys, [*key_cols, *within], "left_semi"),
        rows,
        key,
    )


def find_duplicate_key_rows(
    rows: DataFrame, table: Table, key: Key, number: str
) -> DataFrame:
    """Return rows that duplicate the ``key`` of a row with a lower ``number``, ignoring keys that contain a null."""
    keyed_df, key_cols = _with_key_columns(rows, table, key)
    number_bounds = keyed_df.groupBy(*key_cols).agg(
        F.min(number).alias("_first"), F.max(number).alias("_last")
    )
    duplicates = join_summary(
        keyed_df, number_bounds.filter(col("_first") < col("_last")), key_cols
    )
    return _as_violations(duplicates.filter(col(number) > col("_first")), rows, key)


def find_existing_key_conflicts(
    rows: DataFrame, table: Table, key: Key, existing_df: DataFrame
) -> DataFrame:
    """Return rows whose ``key`` is already in ``existing_df``, ignoring keys that contain a null."""
    leading_col = key.columns[0]
    existing_df = IdSet(rows.select(leading_col)).narrow(existing_df, leading_col)
    keyed_df, key_cols = _with_key_columns(
        IdSet(existing_df.select(leading_col)).narrow(rows, leading_col), table, key
    )
    existing_keys = (
        _with_key_columns(existing_df, table, key)[0].select(key_cols).distinct()
    )
    return _as_violations(
        join_summary(keyed_df, existing_keys, key_cols, "left_semi"), rows, key
    )


def find_value_violations(
    rows: DataFrame, table: Table, parents: Tables, inserting: bool = True
) -> DataFrame:
    """Return violations of all rules except key uniqueness."""
    violations = [
        cast_to_schema(find_violations(rows, row_conditions(rows, table)), table)
    ]
    if table.foreign_keys:
        violations.append(
            find_reference_violations(
                cast_to_schema(rows, table), table, parents, inserting
            )
        )
    return union_all(violations)


def find_insert_violations(
    batch: DataFrame, table: Table, existing_df: DataFrame, parents: Tables
) -> DataFrame:
    """Return all violations that would result from inserting ``batch`` into a table containing ``existing_df``."""
    rows = cast_to_schema(batch, table)
    batch_duplicates = [sharing_key(rows, table, key) for key in table.keys]
    key_conflicts = [
        find_existing_key_conflicts(rows, table, key, existing_df) for key in table.keys
    ]
    return union_all(
        [
            find_value_violations(batch, table, parents),
            *batch_duplicates,
            *key_conflicts,
        ]
    )


def _filter_referenced_order_items(
    return_lines: DataFrame, orderitems: DataFrame
) -> DataFrame:
    return IdSet(return_lines.select("orderitem_id")).narrow(orderitems, "orderitem_id")


def _with_key_columns(
    rows: DataFrame, table: Table, key: Key
) -> tuple[DataFrame, list[str]]:
    key_exprs = key_values(table, key)
    return rows.dropna(subset=list(key.columns)).withColumns(key_exprs), list(key_exprs)


def _as_violations(invalid_df: DataFrame, rows: DataFrame, key: Key) -> DataFrame:
    return invalid_df.select(*rows.columns, lit(key.rule).alias("rule"))
