"""Simple listings and counts for exploring the tables: the detail rows and aggregates behind the reports."""

from orderloom.listings.catalogue import (
    department_assortment,
    mean_line_prices,
    positions_below_threshold,
    product_catalogue,
    product_sales,
    product_unit_ranks,
    products_per_department,
    stock_gaps,
)
from orderloom.listings.customers import (
    customer_directory,
    middling_reviews,
    orders_per_customer,
    paid_without_bank,
)
from orderloom.listings.lines import (
    line_amounts,
    lines_with_customer_id,
    lines_with_customer_name,
    lines_with_department_and_city,
    lines_with_live_order,
)
from orderloom.listings.orders import (
    large_orders,
    order_months,
    order_value_by_status,
    orders_and_products_by_status,
    orders_per_month,
    seller_order_ranks,
    units_by_department_and_status,
)
from orderloom.listings.returns import (
    mean_refund_by_warehouse,
    refunds,
    refunds_above_mean,
    return_impacts,
    returned_and_ordered_quantities,
    returns_by_refund,
    returns_with_items,
)
from orderloom.listings.shipments import (
    delivered_outside_band,
    shipment_days,
    slow_shipments,
)

__all__ = [
    "customer_directory",
    "delivered_outside_band",
    "department_assortment",
    "large_orders",
    "line_amounts",
    "lines_with_customer_id",
    "lines_with_customer_name",
    "lines_with_department_and_city",
    "lines_with_live_order",
    "mean_line_prices",
    "mean_refund_by_warehouse",
    "middling_reviews",
    "order_months",
    "order_value_by_status",
    "orders_and_products_by_status",
    "orders_per_customer",
    "orders_per_month",
    "paid_without_bank",
    "positions_below_threshold",
    "product_catalogue",
    "product_sales",
    "product_unit_ranks",
    "products_per_department",
    "refunds",
    "refunds_above_mean",
    "return_impacts",
    "returned_and_ordered_quantities",
    "returns_by_refund",
    "returns_with_items",
    "seller_order_ranks",
    "shipment_days",
    "slow_shipments",
    "stock_gaps",
    "units_by_department_and_status",
]
