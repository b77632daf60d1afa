"""Analytics beyond the standard reports: revenue, customers, products, payments, shipping, returns and stock."""

from orderloom.analytics.accounts import customer_ledger, match_stray_payments
from orderloom.analytics.baskets import (
    frequent_product_bundles,
    product_centrality,
    product_families,
    product_pairs,
)
from orderloom.analytics.customers import (
    customer_cohort_retention,
    customer_identity_clusters,
    customer_revenue_rank,
    customer_rfm_scores,
)
from orderloom.analytics.estimates import (
    approx_best_sellers,
    approx_customer_reach,
    approx_order_value_quantiles,
    approx_rolling_customers,
)
from orderloom.analytics.orders import (
    order_consistency_audit,
    order_funnel,
    order_lifecycle,
)
from orderloom.analytics.payments import (
    duplicate_payments,
    payment_reconciliation,
    receivables_aging,
)
from orderloom.analytics.products import (
    price_deviation,
    product_abc_classes,
    product_ratings,
    top_products_by_department,
)
from orderloom.analytics.returns import (
    cumulative_return_audit,
    excess_refunds,
    product_return_rates,
    return_reasons,
)
from orderloom.analytics.revenue import (
    daily_revenue_trend,
    monthly_net_revenue,
    revenue_reconciliation,
    revenue_rollup,
)
from orderloom.analytics.shipping import (
    delivery_lanes,
    shipment_backlog,
    warehouse_delivery_performance,
)
from orderloom.analytics.stock import (
    month_end_stock_value,
    pending_order_allocation,
    shortage_spells,
    stock_cover,
    stock_transfer_plan,
)

__all__ = [
    "approx_best_sellers",
    "approx_customer_reach",
    "approx_order_value_quantiles",
    "approx_rolling_customers",
    "cumulative_return_audit",
    "customer_cohort_retention",
    "customer_identity_clusters",
    "customer_ledger",
    "customer_revenue_rank",
    "customer_rfm_scores",
    "daily_revenue_trend",
    "delivery_lanes",
    "duplicate_payments",
    "excess_refunds",
    "frequent_product_bundles",
    "match_stray_payments",
    "month_end_stock_value",
    "monthly_net_revenue",
    "order_consistency_audit",
    "order_funnel",
    "order_lifecycle",
    "payment_reconciliation",
    "pending_order_allocation",
    "price_deviation",
    "product_abc_classes",
    "product_centrality",
    "product_families",
    "product_pairs",
    "product_ratings",
    "product_return_rates",
    "receivables_aging",
    "return_reasons",
    "revenue_reconciliation",
    "revenue_rollup",
    "shipment_backlog",
    "shortage_spells",
    "stock_cover",
    "stock_transfer_plan",
    "top_products_by_department",
    "warehouse_delivery_performance",
]
