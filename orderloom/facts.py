"""Business definitions shared by all reports: active orders, order totals and the latest record per key.

Where a report allows it, order lines are aggregated to one row per order before joining other tables.
This shrinks very large orders before the shuffle and avoids a distinct count when counting orders.

Small tables are joined to the large table one at a time, never to each other first. Spark chooses broadcast joins
based on file size, but overestimates the size of a join of two small tables and would shuffle the large side.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from orderloom.functions.money import line_amount
from orderloom.functions.text import full_name
from orderloom.model import TABLES
from orderloom.operators.keyed import latest
from orderloom.sources.landing import FEED_SEQUENCE_COLUMNS, Tables
from orderloom.sources.scratch import materialize

# Statuses must match exactly: 'cancelled' or 'Delivered ' is a foreign key violation, not a synonym.
PENDING = "Pending"
SHIPPED = "Shipped"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
UNPAID = "Unpaid"
PAID = "Paid"
REFUNDED = "Refunded"
RETURNED, REJECTED = "Returned", "Rejected"

# Default reference date for age and recent sales calculations.
AS_OF = date(2025, 12, 31)

_ORDERS_WITH_TOTALS_KEY = "valued_orders"


def has_status(*statuses: str) -> Column:
    return col("current_status").isin(*statuses)


def is_active_order() -> Column:
    """Check that an order is not cancelled. Pending and unpaid orders count as active."""
    return col("current_status") != CANCELLED


def get_active_orders(tables: Tables) -> DataFrame:
    return tables["customer_orders"].filter(is_active_order())


def compute_order_totals(order_lines: DataFrame) -> DataFrame:
    """Return ``(order_id, order_value)`` for each order in ``order_lines``."""
    return order_lines.groupBy("order_id").agg(
        F.sum(line_amount()).alias("order_value")
    )


def get_orders_with_totals(tables: Tables) -> DataFrame:
    """Return active orders that have at least one line, with their ``order_value``."""
    if _ORDERS_WITH_TOTALS_KEY in tables:
        return tables[_ORDERS_WITH_TOTALS_KEY]
    return get_active_orders(tables).join(
        compute_order_totals(tables["orderitems"]), "order_id"
    )


def with_shared_order_totals(tables: Tables) -> Tables:
    """Return ``tables`` with order totals materialized once for reuse across reports."""
    return {
        **tables,
        _ORDERS_WITH_TOTALS_KEY: materialize(
            get_orders_with_totals(tables).drop("updated_at")
        ),
    }


def aggregate_sales_by(tables: Tables, key: str) -> DataFrame:
    """Compute ``order_count``, ``revenue`` and ``last_order_at`` for active orders with lines, grouped by ``key``."""
    return (
        get_orders_with_totals(tables)
        .groupBy(key)
        .agg(
            count("*").alias("order_count"),
            F.sum("order_value").alias("revenue"),
            F.max("created_at").alias("last_order_at"),
        )
    )


def get_active_order_lines(tables: Tables) -> DataFrame:
    """Return the lines of active orders, including the order columns."""
    return tables["orderitems"].join(get_active_orders(tables), "order_id")


def get_product_departments(tables: Tables) -> DataFrame:
    return tables["products"].select("product_id", "department_id")


def get_active_lines_with_department(tables: Tables) -> DataFrame:
    """Return active order lines whose product is in the catalogue, with the product's ``department_id``."""
    return get_active_order_lines(tables).join(
        get_product_departments(tables), "product_id"
    )


def get_departments(tables: Tables) -> DataFrame:
    return tables["prod_department"].withColumnRenamed("entry_id", "department_id")


def with_department_name(
    rows: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Add the product's department name to ``rows``, joining on ``product_id``."""
    return rows.join(get_product_departments(tables), "product_id", how).join(
        get_departments(tables), "department_id", how
    )


def get_warehouses(tables: Tables) -> DataFrame:
    return tables["warehouses"].withColumnRenamed("entry_id", "warehouse_id")


def get_customer_names(tables: Tables) -> DataFrame:
    return tables["customers"].select("customer_id", full_name().alias("customer_name"))


def get_customer_states(tables: Tables) -> DataFrame:
    """Return ``(customer_id, state)`` for known postal codes, using the first location if a code is duplicated."""
    locations = tables["locations"]
    state = (
        min_by("state", "entry_id")
        if "entry_id" in locations.columns
        else F.min("state")
    )
    state_lookup = locations.groupBy("postal_code").agg(state.alias("state"))
    return (
        tables["customers"]
        .join(state_lookup, "postal_code")
        .select("customer_id", "state")
    )


def get_sellers(tables: Tables) -> DataFrame:
    return tables["employees"].select(
        col("entry_id").alias("employee_id"),
        full_name().alias("employee_name"),
        "postal_code",
        "team_id",
    )


def with_seller_and_team(
    rows: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Add the seller columns, team name, team type and ``has_team`` to ``rows``, joining on ``employee_id``."""
    teams = tables["teams"].select(
        col("entry_id").alias("team_id"),
        "team_name",
        "team_type",
        lit(True).alias("has_team"),
    )
    return rows.join(get_sellers(tables), "employee_id", how).join(
        teams, "team_id", how
    )


def without_copies(rows: DataFrame, table_name: str) -> DataFrame:
    """Deduplicate redelivered feed records by the table's sequence column, if present."""
    sequence_column = FEED_SEQUENCE_COLUMNS.get(table_name)
    return (
        rows.dropDuplicates([sequence_column])
        if sequence_column in rows.columns
        else rows
    )


def get_latest_records(tables: Tables, table_name: str) -> DataFrame:
    """Return a feed's latest record for each primary key without nulls, or a stored table's rows unchanged."""
    df = tables[table_name]
    key_columns = list(TABLES[table_name].primary_key)
    return (
        latest(df.dropna(subset=key_columns), key_columns, "write_id")
        if "write_id" in df.columns
        else df
    )


def get_latest_reviews(tables: Tables, *required_columns: str) -> DataFrame:
    """Return the latest review per customer and product among those with a valid rating and all required values."""
    key_columns = ["customer_id", "product_id"]
    valid_reviews = (
        tables["reviews"]
        .dropna(subset=[*key_columns, *required_columns])
        .filter(col("rating").between(1, 5))
    )
    return (
        latest(valid_reviews, key_columns, "write_id")
        if "write_id" in valid_reviews.columns
        else valid_reviews
    )


def is_low_rating() -> Column:
    return col("rating") <= 2
