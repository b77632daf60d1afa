"""Rank orders with anomalous payments and refunds for fraud review.

Each signal is scored as the negative log-likelihood of the observation, given the customer's other orders smoothed
with a global prior. The scores share one scale, so they can be summed without hand-tuned weights, and behaviour that
is routine for a customer is not treated as anomalous for that customer.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    log,
    struct,
    when,
)

from orderloom import facts
from orderloom.functions.money import TOTAL_TYPE, coalesce_zero
from orderloom.operators.combine import join_summary
from orderloom.operators.ordered import Ranking, rank
from orderloom.sources.landing import Source, Tables, open_tables
from orderloom.sources.scratch import materialize

# Weight of the global prior, as an equivalent number of the customer's own orders.
PRIOR_ORDERS = 10
# Variance floor for log amounts, so small deviations aren't flagged for a customer who always pays the same amount.
_MIN_VARIANCE = 0.01


def payment_anomalies(
    spark: SparkSession, source: Source, rarity: float = 0.02
) -> DataFrame:
    """Return orders with any signal likelihood below ``rarity``, most anomalous first, with their ``reasons``."""
    orders = materialize(_aggregate_order_amounts(open_tables(spark, source)))
    signals = _signal_scores()
    anomaly_flags = {name: col(name) > -math.log(rarity) for name in signals}
    reasons = concat_ws(
        ",", *[when(flag, name) for name, flag in anomaly_flags.items()]
    )
    score = reduce(
        add,
        [when(flag, col(name)).otherwise(0) for name, flag in anomaly_flags.items()],
    )
    flagged_orders = (
        _with_history_stats(orders)
        .withColumns(signals)
        .withColumns({"anomaly_score": F.round(score, 6), "reasons": reasons})
        .filter(col("anomaly_score") > 0)
        .select(
            "order_id",
            "customer_id",
            "amount_due",
            "amount_paid",
            "amount_refunded",
            "anomaly_score",
            "reasons",
        )
    )
    return rank(
        materialize(flagged_orders), anomaly_rank=Ranking("anomaly_score")
    ).orderBy("anomaly_rank", "order_id")


def _incident_conditions() -> dict[str, Column]:
    return {
        "overpaid": col("amount_kept") > greatest("amount_due", lit(0)),
        "refund_above_payment": col("amount_refunded")
        > greatest("amount_paid", lit(0)),
        "paid_before_order": coalesce(
            col("first_paid_at") < col("created_at"), lit(False)
        ),
        "many_payments": col("payment_count") > 2,
        "repeated_refunds": col("refund_count") > 1,
    }


def _aggregate_order_amounts(tables: Tables) -> DataFrame:
    """Return each order's amounts due, paid and refunded, with a 0/1 indicator for each incident type.

    ``amount_paid`` includes payments that were refunded later; ``amount_kept`` doesn't.
    """
    unique_payments = facts.without_copies(
        tables["payments"].filter(facts.has_status(facts.PAID, facts.REFUNDED)),
        "payments",
    )
    payments = unique_payments.groupBy("order_id").agg(
        count("*").alias("payment_count"),
        F.sum("amount").alias("amount_paid"),
        F.sum(when(facts.has_status(facts.PAID), col("amount"))).alias("amount_kept"),
        F.min("created_at").alias("first_paid_at"),
    )
    refunds_by_order = (
        tables["order_returns"]
        .filter(col("return_status") == facts.REFUNDED)
        .groupBy("order_id")
    )
    refunds = refunds_by_order.agg(
        count("*").alias("refund_count"),
        F.sum("refund_amount").alias("amount_refunded"),
    )
    amount_cols = ["amount_due", "amount_paid", "amount_refunded"]
    return (
        tables["customer_orders"]
        .join(facts.compute_order_totals(tables["orderitems"]), "order_id", "left")
        .join(payments, "order_id", "left")
        .join(refunds, "order_id", "left")
        .withColumn("amount_due", when(facts.is_active_order(), col("order_value")))
        .withColumns(
            {
                name: coalesce_zero(name).cast(TOTAL_TYPE)
                for name in [*amount_cols, "amount_kept"]
            }
        )
        .fillna(0, ["payment_count", "refund_count"])
        .select(
            "order_id",
            "customer_id",
            *amount_cols,
            log(col("amount_paid").cast("double")).alias("size"),
            *[
                condition.cast("int").alias(name)
                for name, condition in _incident_conditions().items()
            ],
        )
    )


def _with_history_stats(orders: DataFrame) -> DataFrame:
    """Add the struct columns ``own`` (per-customer counts and sums) and ``usual`` (global means)."""
    log_paid = col("size")
    incident_cols = list(_incident_conditions())
    customer_stats = struct(
        count("*").alias("orders"),
        count(log_paid).alias("sizes"),
        F.sum(log_paid).alias("sum"),
        F.sum(log_paid * log_paid).alias("squares"),
        *[F.sum(name).alias(name) for name in incident_cols],
    )
    global_stats = struct(
        avg(log_paid).alias("mean"),
        avg(log_paid * log_paid).alias("square"),
        *[avg(name).alias(name) for name in incident_cols],
    )
    histories = orders.groupBy("customer_id").agg(customer_stats.alias("own"))
    return join_summary(orders, histories, "customer_id").withColumn(
        "usual", orders.agg(global_stats).scalar()
    )


def _signal_scores() -> dict[str, Column]:
    """Return each signal's negative log-likelihood, using leave-one-out statistics over the customer's orders."""
    customer_stats = col("own")
    global_stats = col("usual")
    log_paid = col("size")

    def smoothed_mean(
        customer_sum: Column, customer_count: Column, global_mean: Column
    ) -> Column:
        return (customer_sum + PRIOR_ORDERS * global_mean) / (
            customer_count - 1 + PRIOR_ORDERS
        )

    mean = smoothed_mean(
        customer_stats["sum"] - log_paid, customer_stats["sizes"], global_stats["mean"]
    )
    variance = (
        smoothed_mean(
            customer_stats["squares"] - log_paid * log_paid,
            customer_stats["sizes"],
            global_stats["square"],
        )
        - mean * mean
    )
    large_payment_score = when(
        log_paid > mean,
        F.pow(log_paid - mean, 2) / (2 * greatest(variance, lit(_MIN_VARIANCE))),
    )
    incident_scores = {
        name: when(
            col(name) == 1,
            -log(
                smoothed_mean(
                    customer_stats[name] - 1,
                    customer_stats["orders"],
                    global_stats[name],
                )
            ),
        )
        for name in _incident_conditions()
    }
    return {"large_payment": large_payment_score, **incident_scores}
