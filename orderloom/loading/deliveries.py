"""Backfill delivery timestamps from keyed update statements."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from orderloom.functions.times import parse_time
from orderloom.loading.dataset import is_loaded
from orderloom.model import ID, TABLES
from orderloom.operators.keyed import apply_changes
from orderloom.session import Step, run_concurrently
from orderloom.sources.landing import Source, open_tables, row_schema
from orderloom.sources.merged import MAX_SEGMENTS, History
from orderloom.sources.scratch import output_folder
from orderloom.sources.stored import StoredTable


def split_updates(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split updates into valid rows, with timestamps parsed, and unparseable rows. A null timestamp is valid."""
    timestamp = parse_time(col("delivered_at"))
    is_valid = col("delivered_at").isNull() | timestamp.isNotNull()
    valid_updates = updates.filter(is_valid).select(
        "update_id", "shipment_id", timestamp.alias("delivered_at")
    )
    return valid_updates, updates.filter(~is_valid).distinct()


def with_updates(shipments: DataFrame, usable: DataFrame) -> DataFrame:
    """Apply each shipment's latest update from ``usable``, recording its id in ``applied_update_id``."""
    return apply_changes(shipments, usable, ["shipment_id"], "update_id")


def open_rejected_updates(
    spark: SparkSession, output_dir: str, most_pieces: int = MAX_SEGMENTS
) -> History:
    path = f"{output_dir}/refused/shipment_updates"
    return History(
        spark,
        path,
        row_schema("shipment_updates"),
        "update_id",
        most_pieces=most_pieces,
    )


def apply_delivery_updates(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Store the shipments with the latest valid update applied to each, and quarantine unparseable updates.

    If ``output_dir`` contains a loaded dataset, its shipments are updated; otherwise they are read from the source. A null
    in the latest update clears the timestamp. Returns each shipment's timestamp and the id of the update applied, if any.
    """
    tables = open_tables(spark, source)
    output_dir = output_folder(spark, output_dir)
    valid_updates, invalid_updates = split_updates(tables["shipment_updates"])
    schema = StructType(
        [*TABLES["shipments"].schema, StructField("applied_update_id", ID)]
    )
    target = StoredTable(spark, f"{output_dir}/tables/shipments", schema)
    updated = with_updates(
        target.read() if is_loaded(spark, output_dir) else tables["shipments"],
        valid_updates,
    )
    write_rejected = partial(
        open_rejected_updates(spark, output_dir).add_new, invalid_updates
    )
    run_concurrently(
        spark,
        {
            "refused": Step(write_rejected),
            "shipments": Step(partial(target.replace, updated)),
        },
    )
    return target.read().select("shipment_id", "delivered_at", "applied_update_id")
