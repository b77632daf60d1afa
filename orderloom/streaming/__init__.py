"""Structured Streaming jobs that read files from a landing zone.

Late-arriving rows are never dropped for being late. The state needed to process them is stored in Parquet tables.
Each micro-batch reads only the relevant ID block or month partitions, each of which has a bounded number of
segments. Writes are tagged with the micro-batch ID, so replays after a restart are idempotent.
"""

from orderloom.streaming.deliveries import (
    stream_delivery_alerts,
    stream_delivery_updates,
)
from orderloom.streaming.orders import stream_monthly_performance, stream_order_sessions
from orderloom.streaming.payments import (
    stream_order_payment_match,
    stream_payment_totals,
)
from orderloom.streaming.returns import stream_return_gate
from orderloom.streaming.stock import stream_low_stock

__all__ = [
    "stream_delivery_alerts",
    "stream_delivery_updates",
    "stream_low_stock",
    "stream_monthly_performance",
    "stream_order_payment_match",
    "stream_order_sessions",
    "stream_payment_totals",
    "stream_return_gate",
]
