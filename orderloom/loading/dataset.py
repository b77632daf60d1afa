"""Store all model tables, either without validation or with every integrity rule enforced."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from orderloom.facts import without_copies
from orderloom.integrity import rules
from orderloom.model import TABLES, TEXT, Table
from orderloom.operators.combine import totals_per_frame, union_all
from orderloom.operators.id_sets import IdSet
from orderloom.operators.sizing import exceeds_broadcast_threshold
from orderloom.session import Step, run_concurrently
from orderloom.sources.folders import Folder
from orderloom.sources.landing import (
    FEED_SEQUENCE_COLUMNS,
    Source,
    Tables,
    open_tables,
    row_number_column,
    row_schema,
)
from orderloom.sources.scratch import materialize, output_folder, release
from orderloom.sources.stored import StoredDataset, StoredTable


def open_dataset(spark: SparkSession, output_dir: str) -> StoredDataset:
    """Open the model tables loaded into ``output_dir``. Reports accept the result as their source."""
    if not Folder(spark, str(output_dir)).holds("tables"):
        raise FileNotFoundError(f"nothing has been loaded into {output_dir}")
    return _dataset_in(spark, output_dir)


def is_loaded(spark: SparkSession, output_dir: str) -> bool:
    """Return whether ``output_dir`` contains a dataset with its master data, rather than just a job's standalone table."""
    return (
        _dataset_in(spark, output_dir).table("locations").versions.newest() is not None
    )


def open_quarantine(spark: SparkSession, output_dir: str, name: str) -> StoredTable:
    """Open a table's quarantine: the raw rows rejected by a load, each with the ``rules`` it violates."""
    schema = StructType([*row_schema(name), StructField("rules", ArrayType(TEXT))])
    return StoredTable(spark, f"{output_dir}/quarantine/{name}", schema)


def write_dataset(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write all model tables with their declared schemas, without enforcing any rules.

    Writes are deduplicated, and unparseable timestamps become null. A rerun overwrites the previous output.
    Returns each table's row count and null count, computed from the stored files.
    """
    tables = open_tables(spark, source)
    dataset = _dataset_in(spark, output_folder(spark, output_dir))

    def write_table(name: str) -> None:
        dataset.table(name).replace(
            without_copies(rules.cast_to_schema(tables[name], TABLES[name]), name)
        )

    def count_nulls_per_row(table: Table) -> DataFrame:
        null_count = reduce(add, [isnull(name).cast("int") for name in table.columns])
        return dataset[table.name].select(
            lit(1).alias("row_count"), null_count.alias("null_cells")
        )

    run_concurrently(spark, {name: Step(partial(write_table, name)) for name in TABLES})
    return totals_per_frame(
        "table_name",
        {name: count_nulls_per_row(table) for name, table in TABLES.items()},
    )


def load_dataset(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Store the rows that pass every rule and quarantine the rest, returning both counts for each table.

    Rejection cascades from parent rows to their children, and among rows that share a key only the earliest can be
    accepted. The load is idempotent; a rerun with the same ``run_id`` skips completed tables.
    """
    output_dir = output_folder(spark, output_dir)
    dataset = load_tables(spark, open_tables(spark, source), output_dir, run_id)

    def build_outcome_flags(name: str) -> DataFrame:
        accepted = dataset[name].selectExpr(
            "1 AS rows_offered", "1 AS rows_accepted", "0 AS rows_rejected"
        )
        return accepted.union(
            open_quarantine(spark, output_dir, name).read().selectExpr("1", "0", "1")
        )

    return totals_per_frame(
        "table_name", {name: build_outcome_flags(name) for name in TABLES}
    )


def load_tables(
    spark: SparkSession,
    tables: Tables,
    output_dir: str,
    run_id: str | None = None,
    names: Iterable[str] = TABLES,
    amend: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> StoredDataset:
    """Load the tables in ``names`` and their foreign key ancestors, each as soon as its parents are stored.

    ``amend`` maps table names to column transformations applied after validation and before the write.
    """
    dataset = _dataset_in(spark, output_dir)
    duplicates = {}
    rejected = {}

    def check_keys(name: str) -> None:
        duplicates[name] = [
            materialize(df) for df in find_duplicate_keys(tables[name], TABLES[name])
        ]

    def write_accepted(name: str) -> None:
        validated = with_validation_results(
            tables[name], TABLES[name], duplicates[name], dataset
        )
        if amend and name in amend:
            validated = amend[name](validated)
        rejected[name] = dataset.table(name).replace_sifted(
            validated, "rejected", run_id
        )
        release(*duplicates[name])

    def write_rejected(name: str) -> None:
        open_quarantine(spark, output_dir, name).replace(rejected[name], run_id)

    steps = {}
    for name in _with_ancestors(names):
        if not open_quarantine(spark, output_dir, name).has(run_id):
            # The duplicate key check covers all incoming rows, so it doesn't need to wait for the parent tables.
            steps[f"keys/{name}"] = Step(partial(check_keys, name))
            parents = [
                field.parent
                for field in TABLES[name].foreign_keys
                if field.parent in steps
            ]
            steps[name] = Step(
                partial(write_accepted, name), after=[f"keys/{name}", *parents]
            )
            steps[f"quarantine/{name}"] = Step(
                partial(write_rejected, name), after=[name]
            )
    run_concurrently(spark, steps)
    return dataset


def find_duplicate_keys(offered: DataFrame, table: Table) -> list[DataFrame]:
    """For each key other than the row id itself, return the ids of duplicate rows along with the key's ``rule``."""
    id_column = row_number_column(table.name)
    rows = rules.cast_to_schema(offered, table)
    candidates = {
        key: rules.find_duplicate_key_candidates(rows, table, key)
        for key in table.keys
        if key.columns != (id_column,)
    }
    return [
        rules.find_duplicate_key_rows(candidates[key], table, key, id_column).select(
            id_column, "rule"
        )
        for key in candidates
    ]


def with_validation_results(
    offered: DataFrame,
    table: Table,
    duplicates: list[DataFrame],
    accepted_parents: Tables,
) -> DataFrame:
    """Deduplicate and cast incoming writes. For invalid rows, ``rejected`` holds the raw row and its violated ``rules``.

    Cross-row rules are checked using only keys and row ids. Full rows are shuffled at most once, by row id, both to
    deduplicate a feed's writes and to join the violations. In a large table, rows with no duplicates and no
    violations are not shuffled.
    """
    id_column = row_number_column(table.name)
    violation_dfs = list(duplicates)
    if table.foreign_keys:
        orphans = rules.find_reference_violations(
            rules.cast_to_schema(offered, table), table, accepted_parents
        )
        violation_dfs.append(orphans.select(id_column, "rule"))
    violations = (
        materialize(union_all(violation_dfs))
        if exceeds_broadcast_threshold(offered)
        else union_all(violation_dfs)
    )
    affected_ids = violations.select(id_column)
    rules_by_row = violations.groupBy(id_column).agg(collect_set("rule").alias("found"))
    if table.name in FEED_SEQUENCE_COLUMNS:
        affected_ids = affected_ids.union(
            offered.groupBy(id_column)
            .count()
            .filter(col("count") > 1)
            .select(id_column)
        )

    def with_violations(rows: DataFrame) -> DataFrame:
        return without_copies(rows, table.name).join(rules_by_row, id_column, "left")

    rows = IdSet(affected_ids).confine(offered, id_column, with_violations)

    conditions = rules.row_conditions(rows, table)
    violated_rules = sort_array(
        concat(rules.violated_rule_names(conditions), coalesce("found", array()))
    )
    is_rejected = rules.violates_any(conditions) | col("found").isNotNull()
    rejected = when(
        is_rejected, struct(*offered.columns, violated_rules.alias("rules"))
    )
    return rules.cast_to_schema(rows.withColumn("rejected", rejected), table).select(
        *table.columns, "rejected"
    )


def _dataset_in(spark: SparkSession, output_dir: str) -> StoredDataset:
    return StoredDataset(spark, f"{output_dir}/tables")


def _with_ancestors(names: Iterable[str]) -> list[str]:
    required = set(names)
    for table in reversed(TABLES.values()):
        if table.name in required:
            required.update(field.parent for field in table.foreign_keys)
    return [name for name in TABLES if name in required]
