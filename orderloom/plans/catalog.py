"""Register views and functions for SQL users.

All objects are temporary and session-scoped, and publishing again replaces them. The views are defined by SQL files in
the ``views`` folder on top of one base view per table, so results are recomputed on every query. Base views over a
landing folder pick up every delivered file, and base views over a stored dataset reflect every write made by this
application.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderloom import reports
from orderloom.functions.money import TOTAL_TYPE
from orderloom.operators.combine import totals_per_frame
from orderloom.reports.deliveries import HIGH_DAYS, LOW_DAYS
from orderloom.session import Step, run_concurrently
from orderloom.sources.landing import Landing, Source, Tables, open_tables
from orderloom.sources.stored import StoredDataset, stop_view_refresh

# Name prefix of the base and intermediate views that the published views depend on.
PREFIX = "orderloom_"
ROUTINES = ("transit_outliers", "delivery_outliers")


class Report(NamedTuple):
    """A report function and the column summed for its control total."""

    compute: Callable[[SparkSession, Source], DataFrame]
    control_column: str


REPORTS = {
    "department_sales": Report(reports.department_sales, "total_revenue"),
    "monthly_performance": Report(reports.monthly_performance, "monthly_revenue"),
    "low_stock": Report(reports.low_stock, "shortage_amount"),
    "team_leaderboard": Report(reports.team_leaderboard, "total_revenue"),
    "employee_ranking": Report(reports.employee_ranking, "total_revenue"),
    "high_value_returns": Report(reports.high_value_returns, "refund_amount"),
    "regional_department_revenue": Report(
        reports.regional_department_revenue, "regional_revenue"
    ),
    "customer_lifetime_value": Report(
        reports.customer_lifetime_value, "total_spending"
    ),
    "transit_outliers": Report(reports.transit_outliers, "days_in_transit"),
    "delivery_outliers": Report(reports.delivery_outliers, "delivery_time"),
    "multi_product_orders": Report(reports.multi_product_orders, "product_count"),
    "order_drilldown": Report(reports.order_drilldown, "quantity"),
}

VIEWS = {
    "view_department_sales": REPORTS["department_sales"],
    "view_monthly_performance": REPORTS["monthly_performance"],
    "view_low_stock_tracker": REPORTS["low_stock"],
    "view_teams_leaderboard": REPORTS["team_leaderboard"],
}


def publish_all(spark: SparkSession, source: Source) -> None:
    """Publish the four views, both delivery reports, ``days_to_deliver``, and each table as ``orderloom_<name>``."""
    tables = open_tables(spark, source)
    _create_views(
        spark,
        tables,
        [*(PREFIX + name for name in tables), *VIEWS, "orderloom_timed_deliveries"],
    )
    _define_delivery_reports(spark)
    _define_days_to_deliver(spark)


def publish_tables(spark: SparkSession, source: Source, prefix: str = "") -> None:
    """Register each table as a temporary view named ``<prefix><name>`` for ad hoc queries."""
    tables = open_tables(spark, source)
    _publish_tables(spark, tables, {prefix + name: name for name in tables})


def publish_views(spark: SparkSession, source: Source) -> None:
    """Register the four standard report views, queryable as ``SELECT * FROM view_...``."""
    _create_views(spark, open_tables(spark, source), VIEWS)


def publish_delivery_reports(spark: SparkSession, source: Source) -> None:
    """Register ``transit_outliers(low, high)`` and ``delivery_outliers(low, high)`` as table-valued functions."""
    _create_views(spark, open_tables(spark, source), ["orderloom_timed_deliveries"])
    _define_delivery_reports(spark)


def publish_days_to_deliver(spark: SparkSession, source: Source) -> None:
    """Register the scalar function ``days_to_deliver(id)``. Spark plans a call on a column as a single join."""
    _create_views(spark, open_tables(spark, source), ["orderloom_shipment_days"])
    _define_days_to_deliver(spark)


def control_totals(
    label_column: str, control_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``row_count`` of each named single-column DataFrame, and the column's sum as ``control_total``."""
    metrics = [
        lit(1).alias("row_count"),
        col("value").cast(TOTAL_TYPE).alias("control_total"),
    ]
    return totals_per_frame(
        label_column,
        {name: df.toDF("value").select(metrics) for name, df in control_dfs.items()},
    )


def read_named_views(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the four views, query each through SQL, and return its row count and control total."""
    publish_views(spark, source)
    steps = {
        name: Step(
            partial(spark.sql, f"SELECT {VIEWS[name].control_column} FROM {name}")
        )
        for name in VIEWS
    }
    return control_totals("view_name", run_concurrently(spark, steps))


def call_delivery_outliers(
    spark: SparkSession, source: Source, low: int = 1, high: int = 6
) -> DataFrame:
    """Publish both delivery reports and query ``delivery_outliers``. The defaults select only extreme outliers."""
    publish_delivery_reports(spark, source)
    return spark.sql(
        "SELECT * FROM delivery_outliers(:low, :high)", args={"low": low, "high": high}
    )


def lookup_days_to_deliver(spark: SparkSession, source: Source) -> DataFrame:
    """Publish ``days_to_deliver`` and call it for each distinct id in ``shipments`` or ``shipment_updates``."""
    tables = open_tables(spark, source)
    publish_days_to_deliver(spark, tables)
    ids = (
        tables["shipments"]
        .select("shipment_id")
        .union(tables["shipment_updates"].select("shipment_id"))
    )
    return (
        ids.dropna()
        .distinct()
        .selectExpr("shipment_id", "days_to_deliver(shipment_id) AS days_to_deliver")
    )


def _create_views(spark: SparkSession, tables: Tables, views: Iterable[str]) -> None:
    """Create the given views and the views they reference, in dependency order."""
    base_views = {}
    queries = {}
    table_names = set(tables)

    def resolve_view(view: str) -> None:
        if view.removeprefix(PREFIX) in table_names:
            base_views[view] = view.removeprefix(PREFIX)
        elif (
            view == "orderloom_positions"
            and "write_id" not in tables["inventory"].columns
        ):
            # No deduplication needed: only a change feed has multiple records per stock position.
            base_views[view] = "inventory"
        else:
            query = (files(__package__) / "views" / f"{view}.sql").read_text("utf-8")
            for dependency in re.findall(rf"\b{PREFIX}\w+", query):
                resolve_view(dependency)
            queries[view] = query

    for view in views:
        resolve_view(view)
    # Spark analyzes each view on creation. Using resolved DataFrames avoids inspecting the source files again.
    resolved_tables = (
        {name: tables[name] for name in base_views.values()}
        if isinstance(tables, Landing)
        else tables
    )
    _publish_tables(spark, resolved_tables, base_views)
    for view, query in queries.items():
        _create_view(spark, view, query)
    if resolved_tables is not tables:
        _publish_tables(spark, tables, base_views)


def _publish_tables(
    spark: SparkSession, tables: Tables, view_to_table: Mapping[str, str]
) -> None:
    def publish(view: str, name: str) -> None:
        if isinstance(tables, StoredDataset):
            StoredDataset(spark, tables.path).table(name).follow_as(view)
        elif isinstance(tables, Landing) and (query := tables.sql(name)):
            _create_view(spark, view, query)
        else:
            stop_view_refresh(spark, view)
            tables[name].createOrReplaceTempView(view)

    run_concurrently(
        spark,
        {
            view: Step(partial(publish, view, name))
            for view, name in view_to_table.items()
        },
    )


def _create_view(spark: SparkSession, view: str, query: str) -> None:
    stop_view_refresh(spark, view)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query}")


def _define_delivery_reports(spark: SparkSession) -> None:
    for name in ROUTINES:
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(low INT DEFAULT {LOW_DAYS}, high INT DEFAULT {HIGH_DAYS})
            RETURNS TABLE (order_id BIGINT, warehouse_name STRING, city STRING, {REPORTS[name].control_column} INT)
            RETURN
                SELECT order_id, warehouse_name, city, days
                FROM orderloom_timed_deliveries
                WHERE days NOT BETWEEN low AND high
                ORDER BY days DESC
        """)


def _define_days_to_deliver(spark: SparkSession) -> None:
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION days_to_deliver(id BIGINT) RETURNS INT
        RETURN (SELECT max(days) FROM orderloom_shipment_days WHERE shipment_id = id)
    """)
