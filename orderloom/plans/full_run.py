"""End-to-end pipeline: load tables, apply delivery updates, publish views and routines, and write all reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.facts import with_shared_order_totals
from orderloom.loading.dataset import load_tables
from orderloom.loading.deliveries import (
    open_rejected_updates,
    split_updates,
    with_updates,
)
from orderloom.plans.catalog import REPORTS, control_totals, publish_all
from orderloom.session import Step, run_concurrently
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import output_folder
from orderloom.sources.stored import StoredTable


def load_and_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load a landing folder, write the reports, and return each report's row count and control total.

    Writes ``tables``, ``quarantine``, ``refused`` and ``reports`` under ``output_dir``. Every write is a full
    overwrite, so an interrupted run is safe to retry; reusing the same ``run_id`` resumes it.
    """
    source_tables, output_dir = open_tables(spark, source), output_folder(
        spark, output_dir
    )
    valid_updates, malformed_updates = split_updates(source_tables["shipment_updates"])
    open_rejected_updates(spark, output_dir).table.replace(malformed_updates, run_id)
    # No validation rule uses the delivery time, so apply the updates during the load and write shipments only once.
    transforms = {"shipments": partial(with_updates, usable=valid_updates)}
    dataset = load_tables(spark, source_tables, output_dir, run_id, amend=transforms)
    tables = with_shared_order_totals(dict(dataset))

    def write_report(name: str) -> DataFrame:
        report_df = REPORTS[name].compute(spark, tables)
        report_table = StoredTable(
            spark, f"{output_dir}/reports/{name}", report_df.schema
        )
        report_table.replace(report_df, run_id)
        return report_table.read()

    steps = {name: Step(partial(write_report, name)) for name in REPORTS}
    results = run_concurrently(
        spark, steps | {"catalog": Step(partial(publish_all, spark, dataset))}
    )
    return control_totals(
        "report_name",
        {name: results[name].select(REPORTS[name].control_column) for name in REPORTS},
    )
