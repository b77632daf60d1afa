"""Idempotently merge sequenced writes into keyed tables, regardless of arrival order.

If the output directory contains a loaded dataset, the merged rows are also upserted into it, subject to all its
constraints, so that they appear in its reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by

from orderloom.integrity import rules
from orderloom.loading.dataset import is_loaded, open_dataset
from orderloom.loading.statements import update_each
from orderloom.model import TABLES
from orderloom.operators.keyed import latest
from orderloom.sources.landing import Source, open_tables, row_schema
from orderloom.sources.merged import History, MergedTable
from orderloom.sources.scratch import output_folder
from orderloom.sources.stored import StoredTable

# Review columns that a later write overwrites.
REVIEW_CONTENT_COLUMNS = ("rating", "review_comment", "updated_at")


def upsert_inventory(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert stock counts, keeping the latest complete count for each product and warehouse.

    Counts missing a required value are quarantined. Rerun with the same directory to merge additional counts.
    """
    output_dir = output_folder(spark, output_dir)
    counts = _validate_writes(
        open_tables(spark, source)["inventory"], "inventory", output_dir
    )
    counts = rules.cast_to_schema(counts, TABLES["inventory"])
    inventory = MergedTable(
        StoredTable(spark, f"{output_dir}/inventory", counts.schema),
        _latest_stock_counts,
    )
    inventory.merge(counts)
    _upsert_into_dataset(
        inventory, counts, output_dir, "inventory", TABLES["inventory"].primary_key
    )
    return inventory.read().drop("updated_at")


def upsert_reviews(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert one review per customer and product, with the first write's id and creation time and the latest content.

    Writes missing a required value or a valid rating are quarantined. Rerun to merge additional writes.
    """
    output_dir = output_folder(spark, output_dir)
    writes = _validate_writes(
        open_tables(spark, source)["reviews"], "reviews", output_dir
    )
    writes = writes.drop("batch_id").withColumn("first_write_id", col("write_id"))
    reviews = MergedTable(
        StoredTable(spark, f"{output_dir}/reviews", writes.schema), _merge_review_writes
    )
    reviews.merge(writes)
    _upsert_into_dataset(
        reviews,
        writes,
        output_dir,
        "reviews",
        ("customer_id", "product_id"),
        REVIEW_CONTENT_COLUMNS,
    )
    return reviews.read().select(
        "customer_id",
        "product_id",
        "review_id",
        "created_at",
        "rating",
        "review_comment",
        "updated_at",
    )


def _validate_writes(writes: DataFrame, name: str, output_dir: str) -> DataFrame:
    """Return the writes that pass the not-null and range checks. Quarantine the rest in ``refused_writes/<name>``."""
    conditions = rules.missing_values(writes, TABLES[name]) | rules.values_out_of_range(
        writes, TABLES[name]
    )
    is_rejected = coalesce(rules.violates_any(conditions), lit(False))
    quarantine = History(
        writes.sparkSession,
        f"{output_dir}/refused_writes/{name}",
        row_schema(name),
        "write_id",
    )
    quarantine.add_new(writes.filter(is_rejected))
    return writes.filter(~is_rejected)


def _upsert_into_dataset(
    merged: MergedTable,
    writes: DataFrame,
    output_dir: str,
    name: str,
    key: Sequence[str],
    columns: Sequence[str] = (),
) -> None:
    """Upsert the merged rows whose keys appear in ``writes`` into the dataset in ``output_dir``, if one exists."""
    if is_loaded(writes.sparkSession, output_dir):
        rows = (
            merged.read()
            .join(writes.select(*key).distinct(), list(key))
            .select(*TABLES[name].columns, "write_id")
        )
        update_each(
            open_dataset(writes.sparkSession, output_dir),
            name,
            rows,
            "write_id",
            columns,
            key,
            upsert=True,
        )


def _latest_stock_counts(counts: DataFrame) -> DataFrame:
    return latest(counts, TABLES["inventory"].primary_key, "write_id")


def _merge_review_writes(writes: DataFrame) -> DataFrame:
    return writes.groupBy("customer_id", "product_id").agg(
        F.min("first_write_id").alias("first_write_id"),
        *[
            min_by(name, "first_write_id").alias(name)
            for name in ("review_id", "created_at")
        ],
        F.max("write_id").alias("write_id"),
        *[max_by(name, "write_id").alias(name) for name in REVIEW_CONTENT_COLUMNS],
    )
