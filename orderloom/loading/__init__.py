"""Load rows into stored tables: bulk loads, validated inserts, keyed updates and upserts."""

from orderloom.loading.batches import insert_return_batches, insert_review_batches
from orderloom.loading.conform import convert_time_text
from orderloom.loading.dataset import load_dataset, write_dataset
from orderloom.loading.deliveries import apply_delivery_updates
from orderloom.loading.intake import take_in_orders, update_dataset
from orderloom.loading.root_causes import rejection_root_causes
from orderloom.loading.upserts import upsert_inventory, upsert_reviews

__all__ = [
    "apply_delivery_updates",
    "convert_time_text",
    "insert_return_batches",
    "insert_review_batches",
    "load_dataset",
    "rejection_root_causes",
    "take_in_orders",
    "update_dataset",
    "upsert_inventory",
    "upsert_reviews",
    "write_dataset",
]
