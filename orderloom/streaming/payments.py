"""Streaming jobs for the payments feed, which contains duplicate and late-arriving records."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderloom import facts
from orderloom.functions.money import TOTAL_TYPE, coalesce_zero
from orderloom.functions.text import coalesce_unknown
from orderloom.functions.times import day_of
from orderloom.sources.landing import Landing, row_schema
from orderloom.sources.merged import History
from orderloom.sources.scratch import materialize, output_folder, release
from orderloom.sources.stored import StoredTable
from orderloom.streaming.runner import StreamOptions, run_batches

_TOTALS_SCHEMA = f"payment_date date, payment_method string, current_status string, payment_count bigint, total_amount {TOTAL_TYPE}"
_MATCHES_SCHEMA = """
    payment_id bigint, order_id bigint, customer_id bigint,
    ordered_at timestamp_ntz, paid_at timestamp_ntz, amount decimal(18,2)
"""


def stream_payment_totals(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain daily ``totals`` by method and status, counting each payment once even if it is late or duplicated.

    New payments are appended to ``counted``, and only those appended rows are added to the totals.
    Payments with a null timestamp are written to ``undated``.
    """
    output_dir = output_folder(spark, output_dir)
    counted_payments, undated_payments = (
        History(
            spark,
            f"{output_dir}/{name}",
            row_schema("payments"),
            "payment_id",
            most_pieces=pace.most_pieces,
        )
        for name in ("counted", "undated")
    )
    totals = StoredTable(spark, f"{output_dir}/totals", _TOTALS_SCHEMA)

    def process_batch(payments: DataFrame, tag: str) -> None:
        undated_payments.add_new(payments.filter(col("created_at").isNull()), tag)
        new_payments = counted_payments.add_new(
            payments.dropna(subset="created_at"), tag
        )
        totals.replace(_add_to_totals(totals.read(), new_payments), tag)

    run_batches(
        Landing(spark, source).stream("payments", pace.max_files),
        process_batch,
        output_dir,
        pace,
    )
    return totals.read()


def stream_order_payment_match(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
    within: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Append to ``matches`` each paid payment made between its order's creation and ``within`` after it.

    Orders and payments can arrive in either order with unbounded delay. A stream-stream join would keep both
    histories in executor state, so they are persisted in the ``orders`` and ``payments`` tables instead.
    """
    landing = Landing(spark, source)
    output_dir = output_folder(spark, output_dir)
    orders = landing.stream("customer_orders", pace.max_files)
    orders = orders.select(
        "order_id", "customer_id", col("created_at").alias("ordered_at")
    )
    payments = landing.stream("payments", pace.max_files).filter(
        facts.has_status(facts.PAID)
    )
    payments = payments.dropna(subset=["order_id", "created_at"])
    payments = payments.select(
        "payment_id", "order_id", col("created_at").alias("paid_at"), "amount"
    )

    open_history = partial(History, spark, most_pieces=pace.most_pieces)
    order_history = open_history(f"{output_dir}/orders", orders.schema, "order_id")
    payment_history = open_history(
        f"{output_dir}/payments", payments.schema, "order_id"
    )
    matches = open_history(f"{output_dir}/matches", _MATCHES_SCHEMA, "payment_id")
    is_within_window = col("paid_at").between(
        col("ordered_at"), col("ordered_at") + within
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        is_payment = col("payment_id").isNotNull()
        new_orders = order_history.merge(batch_df.filter(~is_payment), tag)
        order_matches = new_orders.join(payment_history.near(new_orders), "order_id")
        new_payments = payment_history.merge(batch_df.filter(is_payment), tag)
        payment_matches = new_payments.join(
            order_history.near(new_payments), "order_id"
        )
        batch_matches = materialize(
            payment_matches.unionByName(order_matches).filter(is_within_window)
        )
        matches.add_new(batch_matches, tag)
        release(batch_matches)

    run_batches(
        orders.unionByName(payments, allowMissingColumns=True),
        process_batch,
        output_dir,
        pace,
    )
    return matches.read()


def _add_to_totals(totals: DataFrame, payments: DataFrame) -> DataFrame:
    increments = payments.select(
        day_of("created_at").alias("payment_date"),
        coalesce_unknown("payment_method"),
        coalesce_unknown("current_status"),
        lit(1).alias("payment_count"),
        coalesce_zero("amount").alias("total_amount"),
    )
    grouped = totals.unionByName(increments).groupBy(
        "payment_date", "payment_method", "current_status"
    )
    return grouped.agg(
        F.sum("payment_count").alias("payment_count"),
        F.sum("total_amount").alias("total_amount"),
    )
