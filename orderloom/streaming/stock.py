"""Incrementally maintain the low-stock positions table from a stream of inventory counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from orderloom.operators.keyed import latest
from orderloom.reports.stock import short_positions, shortage
from orderloom.sources.landing import Landing
from orderloom.sources.merged import History
from orderloom.sources.scratch import materialize, output_folder, release
from orderloom.streaming.runner import StreamOptions, run_batches

_POSITION_KEY = ["product_id", "warehouse_id"]
_STOCK_COUNTS_SCHEMA = "product_id bigint, warehouse_id bigint, write_id bigint, quantity_on_hand int, reorder_threshold int"


def stream_low_stock(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally maintain ``short_positions``: positions whose latest count is below the reorder threshold.

    Spark's state store holds the latest count per position, so late-arriving older counts are ignored and state
    size grows with the number of products, not with time. Each micro-batch writes only counts that change the result.
    """
    output_dir = output_folder(spark, output_dir)
    low_stock_table = _open_low_stock_table(spark, output_dir, options)
    counts_df = (
        Landing(spark, source_dir)
        .stream("inventory", options.max_files)
        .drop("updated_at")
        .dropna(subset=_POSITION_KEY)
    )

    def upsert_batch(batch_df: DataFrame, batch_tag: str) -> None:
        # The state store commits only if the batch is fully computed, so materialize even when a replay skips the write.
        batch_df = materialize(batch_df)
        existing_df = short_positions(low_stock_table.near(batch_df)).select(
            *_POSITION_KEY, col("write_id").alias("listed_id")
        )
        is_change = coalesce(col("write_id") > col("listed_id"), shortage() > 0)
        low_stock_table.merge(
            batch_df.join(existing_df, _POSITION_KEY, "left").filter(is_change),
            batch_tag,
        )
        release(batch_df)

    run_batches(
        latest(counts_df, _POSITION_KEY, "write_id"), upsert_batch, output_dir, options
    )
    return read_low_stock_positions(spark, output_dir)


def read_low_stock_positions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current low-stock positions, excluding those whose latest stored count is no longer low."""
    return short_positions(_open_low_stock_table(spark, output_dir).read()).drop(
        "reorder_threshold"
    )


def _open_low_stock_table(
    spark: SparkSession, output_dir: str, options: StreamOptions = StreamOptions()
) -> History:
    keep_latest = partial(latest, key=_POSITION_KEY, sequence="write_id")
    return History(
        spark,
        f"{output_dir}/short_positions",
        _STOCK_COUNTS_SCHEMA,
        "product_id",
        keep_latest,
        options.most_pieces,
    )
