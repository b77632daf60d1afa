"""The twelve standard reports on sales, staff, customers, stock, returns and deliveries."""

from orderloom.reports.customers import (
    customer_lifetime_value,
    multi_product_orders,
    order_drilldown,
)
from orderloom.reports.deliveries import delivery_outliers, transit_outliers
from orderloom.reports.returns import high_value_returns
from orderloom.reports.sales import (
    department_sales,
    department_sales_live,
    monthly_performance,
    regional_department_revenue,
)
from orderloom.reports.staff import employee_ranking, team_leaderboard
from orderloom.reports.stock import low_stock

__all__ = [
    "customer_lifetime_value",
    "delivery_outliers",
    "department_sales",
    "department_sales_live",
    "employee_ranking",
    "high_value_returns",
    "low_stock",
    "monthly_performance",
    "multi_product_orders",
    "order_drilldown",
    "regional_department_revenue",
    "team_leaderboard",
    "transit_outliers",
]
