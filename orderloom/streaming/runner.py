"""Run a checkpointed streaming query and wait for it to terminate."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderloom.sources.merged import MAX_SEGMENTS


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and compaction options. By default, a stream processes all available files and then stops.

    ``max_files`` caps the files per micro-batch. ``every`` (e.g. '5 minutes') keeps the job running on that interval.
    A month or ID block partition is compacted once it exceeds ``most_pieces`` segments; lower values speed up reads.
    """

    max_files: int = 1000
    every: str | None = None
    most_pieces: int = MAX_SEGMENTS


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    pace: StreamOptions,
) -> None:
    """Call ``process_batch(batch_df, tag)`` with each micro-batch's new or updated rows. Replays reuse the same tag.

    The query resumes from its checkpoint in ``output_dir``, which must be kept together with the output tables.
    """
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch{batch_id}")
        )
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(
            **({"processingTime": pace.every} if pace.every else {"availableNow": True})
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
