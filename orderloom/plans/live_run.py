"""Load and incrementally update a dataset, recording SQL control totals after each stage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.functions.money import TOTAL_TYPE
from orderloom.loading import intake
from orderloom.loading.dataset import load_tables
from orderloom.plans.catalog import (
    REPORTS,
    ROUTINES,
    VIEWS,
    control_totals,
    publish_all,
)
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import output_folder
from orderloom.sources.stored import StoredTable

# Queries run after each stage. Each selects the column to sum for its control total.
_MONITORED_QUERIES = {
    **{
        name: f"SELECT {report.control_column} FROM {name}"
        for name, report in VIEWS.items()
    },
    **{
        name: f"SELECT {REPORTS[name].control_column} FROM {name}()"
        for name in ROUTINES
    },
    "days_to_deliver": "SELECT days_to_deliver(shipment_id) FROM orderloom_shipments",
    "reviews": "SELECT rating FROM orderloom_reviews",
}
_METRICS_SCHEMA = (
    f"stage string, object_name string, row_count bigint, control_total {TOTAL_TYPE}"
)


def run_live_dataset(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    since: date = intake.NEW_ORDERS_SINCE,
    run_id: str = intake.FIRST_RUN_ID,
) -> DataFrame:
    """Load a dataset, publish its views and routines once, insert new orders, and apply corrections.

    Returns the row count and control total of each monitored SQL object after the 'loaded', 'inserted' and
    'updated' stages. Metrics are appended to the ``figures`` table after each stage, so an interrupted run can
    resume with the same ``run_id`` without losing the metrics of earlier stages.
    """
    tables = open_tables(spark, source)
    output_dir = output_folder(spark, output_dir)
    metrics_table = StoredTable(spark, f"{output_dir}/figures", _METRICS_SCHEMA)

    def record_metrics(stage: str) -> DataFrame:
        df = control_totals(
            "object_name",
            {name: spark.sql(query) for name, query in _MONITORED_QUERIES.items()},
        )
        return metrics_table.read_version(
            metrics_table.append(
                df.withColumn("stage", lit(stage)), f"{run_id}.{stage}"
            )
        )

    history, new_orders = intake.split_new_orders(tables, since)
    dataset = load_tables(
        spark,
        history,
        output_dir,
        run_id,
        (*intake.ORDER_CHILD_TABLES, *intake.UPDATED_TABLES),
    )
    publish_all(spark, dataset)
    load_metrics = record_metrics("loaded")
    intake.insert_orders(dataset, new_orders, f"{run_id}.inserted")
    insert_metrics = record_metrics("inserted")
    intake.apply_corrections(
        dataset, tables["shipment_updates"], output_dir, f"{run_id}.updated"
    )
    return load_metrics.union(insert_metrics).union(record_metrics("updated"))
