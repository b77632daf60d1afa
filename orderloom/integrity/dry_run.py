"""Validate an insert without writing to the target table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, substring_index

from orderloom.facts import without_copies
from orderloom.functions.text import format_key
from orderloom.functions.times import start_of_day
from orderloom.integrity import rules
from orderloom.model import TABLES
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import materialize, output_folder
from orderloom.sources.stored import StoredTable

REVIEW_RULE_KINDS = (
    "not_null",
    "check",
    "length",
    "foreign_key",
    "primary_key",
    "unique",
)


def validate_recent_reviews(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    since: date = date(2025, 7, 1),
) -> DataFrame:
    """Dry-run a batch insert of recent reviews, treating the older reviews as the existing table.

    A review is recent if ``updated_at`` is null or on or after ``since``. Returns the number of violating rows per
    rule type and whether the batch would be accepted. Individual violations are saved to ``violations`` with their
    rule and row key. No reviews are written.
    """
    tables = open_tables(spark, source)
    table = TABLES["reviews"]
    is_before_cutoff = col("updated_at") < start_of_day(since)
    recent_reviews = tables["reviews"].filter(
        ~is_before_cutoff | col("updated_at").isNull()
    )
    batch = materialize(without_copies(recent_reviews, "reviews"))
    violations = rules.find_insert_violations(
        batch, table, tables["reviews"].filter(is_before_cutoff), tables
    )

    report = violations.select(
        "rule", format_key(table.primary_key).alias("row_key"), "write_id"
    ).distinct()
    violations_table = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/violations", report.schema
    )
    violations_table.replace(report)
    return _count_by_kind(violations_table.read())


def _count_by_kind(violations: DataFrame) -> DataFrame:
    violating_rows = violations.select(
        substring_index("rule", ":", 1).alias("kind"), "write_id"
    ).distinct()
    counts = violating_rows.agg(
        (count("*") == 0).alias("batch_accepted"),
        *[count_if(col("kind") == kind).alias(kind) for kind in REVIEW_RULE_KINDS],
    )
    counts_by_kind = counts.unpivot(
        "batch_accepted", list(REVIEW_RULE_KINDS), "rule", "violating_rows"
    )
    return counts_by_kind.select("rule", "violating_rows", "batch_accepted")
