"""Customer ledgers and matching of orphaned payments to open orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, isnull, lit, struct, when

from orderloom import facts
from orderloom.analytics.payments import compute_order_balances
from orderloom.functions.money import TOTAL_TYPE, coalesce_zero
from orderloom.operators.ordered import RunningAggregate, with_preceding_aggregates
from orderloom.sources.landing import Source, Tables, open_tables
from orderloom.sources.scratch import materialize

# Event types in each amount's timeline. Events with the same timestamp sort in this order.
_WINDOW_OPENS, _ORDERED, _PAID = range(3)


def customer_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Build each customer's ledger of active orders and paid payments, with the running balance and debt start time.

    Entries are numbered chronologically. A payment with a null timestamp falls back to its order's timestamp.
    Even the largest account is distributed across many tasks.
    """
    tables = open_tables(spark, source)
    columns = ("customer_id", "entry_type", "entry_id", "booked_at", "amount")
    debits = facts.get_orders_with_totals(tables).select(
        "customer_id", lit("order"), "order_id", "created_at", "order_value"
    )
    orders = tables["customer_orders"].select(
        "order_id", "customer_id", col("created_at").alias("ordered_at")
    )
    credits = (
        _get_paid_payments(tables).dropna(subset="amount").join(orders, "order_id")
    )
    credits = credits.select(
        "customer_id",
        lit("payment"),
        "payment_id",
        coalesce("created_at", "ordered_at"),
        -col("amount"),
    )

    running_sums = {
        "earlier": RunningAggregate(F.sum, lit(1)),
        "opening": RunningAggregate(F.sum, col("amount")),
    }
    entries = debits.union(credits).toDF(*columns)
    entries = with_preceding_aggregates(
        entries, running_sums, ["booked_at", "entry_type", "entry_id"], ["customer_id"]
    )
    balance = (coalesce_zero("opening") + col("amount")).cast(TOTAL_TYPE)
    entries = materialize(
        entries.withColumns(
            {"entry_number": coalesce_zero("earlier") + 1, "balance": balance}
        )
    )

    # Timestamps are non-decreasing, so the running max gives the most recent debt start.
    debt_start = when(
        (col("balance") > 0) & (coalesce_zero("opening") <= 0), col("booked_at")
    )
    entries = with_preceding_aggregates(
        entries,
        {"began": RunningAggregate(F.max, debt_start)},
        ["entry_number"],
        ["customer_id"],
    )
    owing_since = when(col("balance") > 0, coalesce(debt_start, "began")).alias(
        "owing_since"
    )
    return entries.select(
        "customer_id", "entry_number", *columns[1:], "balance", owing_since
    )


def match_stray_payments(
    spark: SparkSession, source: Source, lookback: timedelta = timedelta(days=14)
) -> DataFrame:
    """For each orphaned paid payment, propose the latest open order whose balance equals the payment amount.

    The order must precede the payment by at most ``lookback``. A match is 'unique' if neither side has another
    candidate. Candidates are counted with running aggregates per amount, avoiding a many-to-many join on common amounts.
    """
    tables = open_tables(spark, source)
    orphans = _get_paid_payments(tables).join(
        tables["customer_orders"], "order_id", "left_anti"
    )
    orphans = materialize(orphans.select("payment_id", "amount", "created_at"))
    open_orders = (
        compute_order_balances(tables)
        .filter(col("balance") > 0)
        .withColumnRenamed("balance", "amount")
    )
    open_orders = open_orders.join(
        materialize(orphans.select("amount").distinct()), "amount"
    )

    non_null_orphans = orphans.dropna()
    timeline = (
        non_null_orphans.select(
            "amount", col("created_at") - lookback, lit(_WINDOW_OPENS), "payment_id"
        )
        .union(open_orders.select("amount", "created_at", lit(_ORDERED), "order_id"))
        .union(
            non_null_orphans.select("amount", "created_at", lit(_PAID), "payment_id")
        )
        .toDF("amount", "time", "event", "id")
    )
    is_window_start, is_order, is_payment = (
        col("event") == event for event in (_WINDOW_OPENS, _ORDERED, _PAID)
    )
    running_aggs = {
        "orders": RunningAggregate(F.sum, is_order.cast("int")),
        "open_windows": RunningAggregate(
            F.sum, is_window_start.cast("int") - is_payment.cast("int")
        ),
        "latest": RunningAggregate(
            F.max,
            when(
                is_order, struct("time", bitwise_not("id").alias("lowest_first"), "id")
            ),
        ),
    }
    timeline = materialize(
        with_preceding_aggregates(
            materialize(timeline), running_aggs, ["time", "event", "id"], ["amount"]
        )
    )

    windows = timeline.filter(~is_order).groupBy(col("id").alias("payment_id"))
    candidate_count = F.sum(when(is_window_start, -1).otherwise(1) * col("orders"))
    windows = windows.agg(
        candidate_count.alias("found"), F.max("latest").alias("latest")
    )
    proposals = windows.filter(col("found") > 0).withColumn(
        "proposed_order_id", col("latest.id")
    )
    order_match_counts = timeline.filter(is_order).select(
        col("id").alias("proposed_order_id"), "open_windows"
    )
    is_unique = (col("found") == 1) & (col("open_windows") == 1)
    outcome = (
        when(isnull("found"), "unmatched")
        .when(is_unique, "unique")
        .otherwise("ambiguous")
    )
    return orphans.join(
        proposals.join(order_match_counts, "proposed_order_id"), "payment_id", "left"
    ).select(
        "payment_id",
        "amount",
        coalesce_zero("found").alias("candidate_count"),
        "proposed_order_id",
        outcome.alias("outcome"),
    )


def _get_paid_payments(tables: Tables) -> DataFrame:
    return facts.without_copies(
        tables["payments"].filter(facts.has_status(facts.PAID)), "payments"
    )
