"""Streaming jobs for delivery updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructField, StructType

from orderloom.functions.times import transit_days
from orderloom.loading.deliveries import open_rejected_updates, split_updates
from orderloom.model import ID, TABLES
from orderloom.operators.keyed import prune_by_ids
from orderloom.reports.deliveries import HIGH_DAYS, LOW_DAYS
from orderloom.sources.landing import Landing
from orderloom.sources.merged import MAX_SEGMENTS, History
from orderloom.sources.scratch import materialize, output_folder, release
from orderloom.streaming.runner import StreamOptions, run_batches

_ALERTS_SCHEMA = """
    update_id bigint, shipment_id bigint, order_id bigint, warehouse_id bigint, days_in_transit int, alert string
"""


class TrackedShipments:
    """A shipments table that tracks the latest update applied to each shipment.

    Shipments and updates can be merged into the table in any order. An update that arrives before its shipment
    is retained but excluded from reads until the shipment is stored.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, most_pieces: int = MAX_SEGMENTS
    ):
        schema = StructType(
            [*TABLES["shipments"].schema, StructField("applied_update_id", ID)]
        )
        self._rows = History(
            spark,
            f"{output_dir}/shipments",
            schema,
            "shipment_id",
            _latest_shipment_state,
            most_pieces,
        )

    def add(self, shipments: DataFrame) -> None:
        """Insert the shipments that are not already in the table."""
        new_shipments = shipments.join(
            _known_shipments(self._rows.table.read()), "shipment_id", "left_anti"
        )
        self._rows.merge(
            new_shipments.withColumn("applied_update_id", lit(None).cast(ID))
        )

    def update(
        self, usable: DataFrame, shipments: DataFrame, tag: str | None = None
    ) -> None:
        """Upsert the valid updates in ``usable`` along with the ``shipments`` they reference."""
        candidates = prune_by_ids(shipments, usable, "shipment_id")
        matched_shipments = candidates.join(
            usable.select("shipment_id").distinct(), "shipment_id"
        )
        updates = usable.withColumnRenamed("update_id", "applied_update_id")
        self._rows.merge(
            matched_shipments.unionByName(updates, allowMissingColumns=True), tag
        )

    def read(self) -> DataFrame:
        return _known_shipments(self._rows.read())


def stream_delivery_updates(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Merge incoming updates into a stored copy of the shipments, and return the updated shipments.

    The highest update ID takes precedence regardless of arrival order, and malformed updates are quarantined.
    A new shipment is inserted at job startup or with the first update that references it.
    """
    landing = Landing(spark, source)
    output_dir = output_folder(spark, output_dir)
    shipments = TrackedShipments(spark, output_dir, pace.most_pieces)
    rejected_updates = open_rejected_updates(spark, output_dir, pace.most_pieces)
    shipments.add(landing["shipments"])

    def process_batch(updates: DataFrame, tag: str) -> None:
        valid_updates, malformed_updates = split_updates(updates)
        rejected_updates.add_new(malformed_updates, tag)
        shipments.update(valid_updates, Landing(spark, source)["shipments"], tag)

    run_batches(
        landing.stream("shipment_updates", pace.max_files),
        process_batch,
        output_dir,
        pace,
    )
    updated = shipments.read().dropna(subset="applied_update_id")
    return updated.select(
        "shipment_id",
        "applied_update_id",
        "delivered_at",
        transit_days().alias("days_in_transit"),
    )


def stream_delivery_alerts(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
    low: int = LOW_DAYS,
    high: int = HIGH_DAYS,
) -> DataFrame:
    """Append an alert for each update with transit days below ``low`` ('fast') or above ``high`` ('slow').

    Alerts are deduplicated by update ID and are not retracted by later corrections.
    """
    output_dir = output_folder(spark, output_dir)
    alerts = History(
        spark,
        f"{output_dir}/alerts",
        _ALERTS_SCHEMA,
        "update_id",
        most_pieces=pace.most_pieces,
    )
    alert_type = when(col("days_in_transit") < low, "fast").when(
        col("days_in_transit") > high, "slow"
    )

    def process_batch(updates: DataFrame, tag: str) -> None:
        valid_updates, _ = split_updates(updates)
        shipments = prune_by_ids(
            Landing(spark, source)["shipments"], updates, "shipment_id"
        )
        deliveries = valid_updates.join(shipments.drop("delivered_at"), "shipment_id")
        classified = deliveries.withColumn(
            "days_in_transit", transit_days()
        ).withColumn("alert", alert_type)
        batch_alerts = materialize(classified.dropna(subset="alert"))
        alerts.add_new(batch_alerts, tag)
        release(batch_alerts)

    run_batches(
        Landing(spark, source).stream("shipment_updates", pace.max_files),
        process_batch,
        output_dir,
        pace,
    )
    return alerts.read()


def _known_shipments(rows: DataFrame) -> DataFrame:
    return rows.dropna(subset="created_at")


def _latest_shipment_state(rows: DataFrame) -> DataFrame:
    """Return one row per shipment, with ``delivered_at`` from the highest update ID. Null IDs sort first in structs."""
    base_aggs = [
        F.max(name).alias(name)
        for name in rows.drop(
            "shipment_id", "applied_update_id", "delivered_at"
        ).columns
    ]
    latest_update = F.max(struct("applied_update_id", "delivered_at")).alias("newest")
    return (
        rows.groupBy("shipment_id")
        .agg(*base_aggs, latest_update)
        .select("*", "newest.*")
        .drop("newest")
    )
