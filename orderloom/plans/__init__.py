"""End-to-end jobs that orchestrate sources, loads and reports and publish the results."""

from orderloom.plans.archive import archive_orders
from orderloom.plans.catalog import (
    call_delivery_outliers,
    lookup_days_to_deliver,
    read_named_views,
)
from orderloom.plans.customer_merge import merge_customers
from orderloom.plans.full_run import load_and_report
from orderloom.plans.live_run import run_live_dataset
from orderloom.plans.monthly_refresh import refresh_monthly_performance
from orderloom.plans.sales_facts import write_sales_facts

__all__ = [
    "archive_orders",
    "call_delivery_outliers",
    "load_and_report",
    "lookup_days_to_deliver",
    "merge_customers",
    "read_named_views",
    "refresh_monthly_performance",
    "run_live_dataset",
    "write_sales_facts",
]
