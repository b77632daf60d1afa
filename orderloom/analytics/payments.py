"""Payment reconciliation, receivables aging and duplicate payment detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, lower, when

from orderloom import facts
from orderloom.functions.money import TOTAL_TYPE, coalesce_zero
from orderloom.functions.text import coalesce_unknown
from orderloom.functions.times import day_of
from orderloom.operators.combine import join_summary
from orderloom.sources.landing import Source, Tables, open_tables, row_schema
from orderloom.sources.scratch import materialize, output_folder
from orderloom.sources.stored import StoredTable


def payment_reconciliation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each order's amount due with its amount paid. Nothing is due on a cancelled order.

    Payments with no matching order can't be reconciled and are written to ``unmatched_payments``.
    """
    tables = open_tables(spark, source)
    orders = tables["customer_orders"]
    payments = tables["payments"]
    unmatched_table = StoredTable(
        spark,
        f"{output_folder(spark, output_dir)}/unmatched_payments",
        row_schema("payments"),
    )
    unmatched_table.replace(
        facts.without_copies(payments.join(orders, "order_id", "left_anti"), "payments")
    )

    outcome = (
        when(col("balance") == 0, "settled")
        .when(col("balance") < 0, "overpaid")
        .when(col("amount_paid") == 0, "unpaid")
        .otherwise("underpaid")
    )
    return (
        compute_order_balances(tables).drop("created_at").withColumn("outcome", outcome)
    )


def compute_order_balances(tables: Tables) -> DataFrame:
    """Return ``(order_id, created_at, amount_due, amount_paid, balance)`` for every order."""
    payments = facts.without_copies(
        tables["payments"].filter(facts.has_status(facts.PAID)), "payments"
    )
    payments = payments.groupBy("order_id").agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("amount_paid")
    )
    return (
        tables["customer_orders"]
        .join(facts.compute_order_totals(tables["orderitems"]), "order_id", "left")
        .join(payments, "order_id", "left")
        .select(
            "order_id",
            "created_at",
            coalesce_zero(when(facts.is_active_order(), col("order_value"))).alias(
                "amount_due"
            ),
            coalesce_zero("amount_paid").alias("amount_paid"),
        )
        .withColumn("balance", col("amount_due") - col("amount_paid"))
    )


def receivables_aging(
    spark: SparkSession, source: Source, as_of: date = facts.AS_OF
) -> DataFrame:
    """Aggregate outstanding payments on active orders by payment method and age band, in days at ``as_of``."""
    tables = open_tables(spark, source)
    age = datediff(lit(as_of), day_of("created_at"))
    age_band = (
        when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("91+")
    )
    unpaid = facts.without_copies(
        tables["payments"].filter(facts.has_status(facts.UNPAID) & (age >= 0)),
        "payments",
    )
    return (
        unpaid.join(facts.get_active_orders(tables), "order_id", "left_semi")
        .groupBy(coalesce_unknown("payment_method"), age_band.alias("age_band"))
        .agg(
            count("*").alias("payment_count"),
            coalesce_zero(F.sum("amount")).cast(TOTAL_TYPE).alias("open_amount"),
        )
    )


def duplicate_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find overpaid orders that have multiple payments with the same amount and method.

    Equal instalments that don't exceed the order value are not flagged, nor are duplicate records of a single payment.
    """
    tables = open_tables(spark, source)
    paid_payments = tables["payments"].filter(
        facts.has_status(facts.PAID) & (col("amount") > 0)
    )
    charges = materialize(
        facts.without_copies(paid_payments, "payments")
        .groupBy("order_id", lower("payment_method").alias("payment_method"), "amount")
        .agg(
            count("*").alias("times_paid"),
            F.min("payment_id").alias("first_payment_id"),
        )
    )
    overpaid_orders = (
        charges.groupBy("order_id")
        .agg(F.sum(col("amount") * col("times_paid")).alias("amount_paid"))
        .join(facts.compute_order_totals(tables["orderitems"]), "order_id")
        .select(
            "order_id", (col("amount_paid") - col("order_value")).alias("overpaid_by")
        )
        .filter(col("overpaid_by") > 0)
    )
    return join_summary(
        charges.filter(col("times_paid") > 1), overpaid_orders, "order_id"
    )
