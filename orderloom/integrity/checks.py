"""Data quality checks across the whole model, one per constraint type.

Each check returns distinct ``(table_name, rule, row_key)`` rows, where ``row_key`` is the violating row's
primary key as a string. All feed records are checked, including those superseded by a later write.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    desc,
    isnull,
    lit,
    when,
)

from orderloom.functions.text import format_key
from orderloom.integrity import rules
from orderloom.model import TABLES, Table
from orderloom.operators.combine import totals_per_frame, union_all
from orderloom.operators.sizing import exceeds_broadcast_threshold
from orderloom.session import Step, run_concurrently
from orderloom.sources.landing import FEED_SEQUENCE_COLUMNS, Source, Tables, open_tables
from orderloom.sources.scratch import materialize


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find primary keys that contain a null ('null_key') or are duplicated ('duplicate_key').

    Identical rows count as duplicates, because a primary key constraint would reject the second one.
    """
    tables = open_tables(spark, source)

    def find_invalid_keys(table: Table) -> DataFrame:
        has_null_key = array_contains(array(*map(isnull, table.primary_key)), True)
        invalid_keys = (
            tables[table.name]
            .groupBy(*table.primary_key)
            .count()
            .filter(has_null_key | (col("count") > 1))
        )
        # Aggregate a large table separately so it uses all cores. Inside the union it would only get a share of them.
        invalid_keys = (
            materialize(invalid_keys)
            if exceeds_broadcast_threshold(invalid_keys)
            else invalid_keys
        )
        return invalid_keys.withColumn(
            "rule", when(has_null_key, "null_key").otherwise("duplicate_key")
        )

    return union_all(
        _format_violations(table, find_invalid_keys(table)) for table in TABLES.values()
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find all rows with a duplicate alternate key, such as an email address.

    String comparison is case- and accent-insensitive. Redelivered copies of a write count as one row.
    """
    tables = open_tables(spark, source)

    def find_duplicate_keys(table: Table) -> DataFrame:
        df, sequence_column = tables[table.name], FEED_SEQUENCE_COLUMNS.get(table.name)
        sequence_column = sequence_column if sequence_column in df.columns else None
        return union_all(
            rules.sharing_key(
                rules.find_duplicate_key_candidates(df, table, key),
                table,
                key,
                sequence_column,
            )
            for key in table.alternate_keys
        )

    return _build_violation_report(
        (table, find_duplicate_keys(table)) for table in TABLES.values() if table.unique
    )


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned foreign keys. A parent row counts as a match even if it violates other constraints."""
    tables = open_tables(spark, source)
    return _build_violation_report(
        (
            table,
            rules.find_reference_violations(
                tables[table.name], table, tables, inserting=False
            ),
        )
        for table in TABLES.values()
        if table.foreign_keys
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns."""
    return _run_row_checks(open_tables(spark, source), rules.missing_values)


def check_enum(spark: SparkSession, source: Source) -> DataFrame:
    """Find states and team types that are not among the allowed values."""
    tables_to_check = [
        table
        for table in TABLES.values()
        if any(field.allowed for field in table.fields)
    ]
    return _run_row_checks(
        open_tables(spark, source), rules.unlisted_values, tables_to_check
    )


def check_predicate(spark: SparkSession, source: Source) -> DataFrame:
    """Find numbers outside their declared range: ratings below 1 or above 5."""
    tables_to_check = [
        table
        for table in TABLES.values()
        if any(field.between for field in table.fields)
    ]
    return _run_row_checks(
        open_tables(spark, source), rules.values_out_of_range, tables_to_check
    )


def check_type_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings that exceed their declared length and values that can't be cast to their declared type."""
    return _run_row_checks(open_tables(spark, source), rules.misfit_values)


def check_return_quantity(spark: SparkSession, source: Source) -> DataFrame:
    """Find return lines whose quantity exceeds the quantity on their order line."""
    tables = open_tables(spark, source)
    return _build_violation_report(
        [
            (
                TABLES["returnitems"],
                rules.find_return_quantity_violations(
                    tables["returnitems"], tables["orderitems"]
                ),
            )
        ]
    )


def quality_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Run all checks and report violating keys per table and rule, as a count and per thousand input rows."""
    tables = open_tables(spark, source)
    checks = {
        "rows": partial(_run_row_checks, tables, rules.row_conditions),
        "primary keys": partial(check_primary_key, spark, tables),
        "unique keys": partial(check_unique, spark, tables),
        "foreign keys": partial(check_foreign_key, spark, tables),
        "returns": partial(check_return_quantity, spark, tables),
    }

    def count_violations(check: Callable[[], DataFrame]) -> DataFrame:
        return materialize(
            check()
            .groupBy("table_name", "rule")
            .agg(count("*").alias("offending_keys"))
        )

    violation_counts = run_concurrently(
        spark,
        {
            name: Step(partial(count_violations, check))
            for name, check in checks.items()
        },
    )
    row_counts = totals_per_frame(
        "table_name",
        {name: tables[name].selectExpr("1 AS table_rows") for name in TABLES},
    )
    return (
        union_all(violation_counts.values())
        .join(row_counts, "table_name")
        .withColumn("per_thousand", 1000 * col("offending_keys") / col("table_rows"))
        .orderBy(desc("per_thousand"), "table_name", "rule")
    )


def _run_row_checks(
    tables: Tables,
    kind: Callable[[DataFrame, Table], rules.Conditions],
    concerned: Iterable[Table] = TABLES.values(),
) -> DataFrame:
    table_violations = []
    for table in concerned:
        df = tables[table.name]
        if conditions := kind(df, table):
            table_violations.append((table, rules.find_violations(df, conditions)))
    return _build_violation_report(table_violations)


def _build_violation_report(
    table_violations: Iterable[tuple[Table, DataFrame]],
) -> DataFrame:
    return union_all(
        _format_violations(table, violations) for table, violations in table_violations
    ).distinct()


def _format_violations(table: Table, violations: DataFrame) -> DataFrame:
    row_key = format_key(table.primary_key).alias("row_key")
    return violations.select(lit(table.name).alias("table_name"), "rule", row_key)
