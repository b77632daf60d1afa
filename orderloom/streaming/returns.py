"""Streaming validation of returned quantities against ordered quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when
from pyspark.sql.types import StructType

from orderloom.integrity import rules
from orderloom.operators.keyed import id_block, prune_by_ids
from orderloom.sources.landing import Landing, row_schema
from orderloom.sources.merged import MergedTable
from orderloom.sources.scratch import output_folder
from orderloom.sources.stored import StoredTable
from orderloom.streaming.runner import StreamOptions, run_batches


def validate_return_quantities(
    return_lines: DataFrame, orderitems: DataFrame
) -> DataFrame:
    """Add ``ordered_quantity`` and ``accepted``, which is false only if a return is known to exceed that quantity."""
    is_accepted = coalesce(~rules.exceeds_ordered_quantity(), lit(True))
    return rules.with_ordered_quantity(return_lines, orderitems).withColumn(
        "accepted", is_accepted
    )


def open_validated_lines(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the table of accepted and rejected return lines. ``read(["rejected"])`` returns only the rejected ones."""
    schema = StructType(
        [
            *row_schema("returnitems"),
            *StructType.fromDDL("ordered_quantity int, accepted boolean"),
        ]
    )
    partition_key = when(
        col("accepted"), concat_ws("-", lit("accepted"), id_block("write_id"))
    ).otherwise("rejected")
    return StoredTable(spark, f"{output_dir}/return_lines", schema, partition_key)


def stream_return_gate(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Validate incoming return lines without failing the stream on rejected rows.

    Accepted and rejected lines are stored in ``return_lines`` in a single write, with rejects in a separate partition.
    """
    output_dir = output_folder(spark, output_dir)
    validated = MergedTable(
        open_validated_lines(spark, output_dir), most_pieces=pace.most_pieces
    )

    def process_batch(return_lines: DataFrame, tag: str) -> None:
        orderitems = prune_by_ids(
            Landing(spark, source)["orderitems"], return_lines, "orderitem_id"
        )
        validated.merge(validate_return_quantities(return_lines, orderitems), tag)

    run_batches(
        Landing(spark, source).stream("returnitems", pace.max_files),
        process_batch,
        output_dir,
        pace,
    )
    return validated.read().select(
        "write_id",
        "return_id",
        "orderitem_id",
        "quantity",
        "ordered_quantity",
        "accepted",
    )
