"""Trace a load's cascading rejections back to the rows that caused them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_if, exists, lit

from orderloom.functions.money import TOTAL_TYPE, line_amount
from orderloom.integrity import rules
from orderloom.loading.dataset import load_tables, open_quarantine
from orderloom.model import TABLES, Field, Table
from orderloom.operators.combine import join_summary, union_all, union_labelled
from orderloom.session import Step, run_concurrently
from orderloom.sources.landing import Source, Tables, open_tables, row_number_column
from orderloom.sources.scratch import materialize, output_folder

_ROW = ["blocked_table", "blocked_id"]
_ROOT = ["table_name", "row_id"]


def rejection_root_causes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the dataset and report how many rows and how much revenue each root cause blocks.

    A *root cause* is a row that would be rejected even if its parents were accepted. It blocks the rows that reference
    it, directly or through other blocked rows. ``sole_cause_rows`` counts the rows that fixing it alone would unblock.
    """
    tables, output_dir = open_tables(spark, source), output_folder(spark, output_dir)
    load_tables(spark, tables, output_dir)
    causes: dict[str, DataFrame] = {}

    def trace_table(table: Table) -> None:
        rejected = open_quarantine(spark, output_dir, table.name).read()
        causes[table.name] = materialize(
            _trace_root_causes(rejected, table, tables, causes)
        )

    parents = {
        name: [field.parent for field in table.foreign_keys]
        for name, table in TABLES.items()
    }
    run_concurrently(
        spark,
        {
            name: Step(partial(trace_table, table), parents[name])
            for name, table in TABLES.items()
        },
    )

    all_causes = union_labelled(
        "blocked_table", {name: df.drop("key") for name, df in causes.items()}
    )
    with_cause_counts = join_summary(
        all_causes, all_causes.groupBy(_ROW).agg(count("*").alias("causes")), _ROW
    )
    blocked = with_cause_counts.filter(col("blocked_table") != col("table_name"))
    return blocked.groupBy(_ROOT).agg(
        count("*").alias("blocked_rows"),
        count_if(col("blocked_table") == "customer_orders").alias("blocked_orders"),
        F.sum("revenue").alias("blocked_revenue"),
        count_if(col("causes") == 1).alias("sole_cause_rows"),
    )


def _trace_root_causes(
    rejected: DataFrame,
    table: Table,
    source_tables: Tables,
    parent_causes: dict[str, DataFrame],
) -> DataFrame:
    """Return one row per rejected row and root cause. A row can be its own root cause."""
    row_number_col = row_number_column(table.name)
    roots = rejected.filter(
        exists("rules", lambda rule: ~rule.startswith("foreign_key:"))
    )
    if table.foreign_keys:
        roots = roots.unionByName(
            rules.find_reference_violations(rejected, table, source_tables).drop("rule")
        )

    def find_inherited_causes(field: Field) -> DataFrame:
        orphans = rejected.filter(array_contains("rules", f"foreign_key:{field.name}"))
        return orphans.join(
            parent_causes[field.parent].select(col("key").alias(field.name), *_ROOT),
            field.name,
        )

    direct_causes = roots.withColumns(
        {"table_name": lit(table.name), "row_id": col(row_number_col)}
    )
    revenue = line_amount() if table.name == "orderitems" else lit(0)
    columns = {
        "blocked_id": col(row_number_col),
        "key": col(table.primary_key[0]),
        "revenue": revenue.cast(TOTAL_TYPE),
    }
    causes = union_all([direct_causes, *map(find_inherited_causes, table.foreign_keys)])
    return causes.withColumns(columns).select(*columns, *_ROOT).distinct()
