"""Registries of tables, streams, reports and standalone queries, keyed by name."""

from __future__ import annotations

from inspect import getmembers, isfunction

from tiffin.models import queries as models
from tiffin.plans import queries as runs
from tiffin.plans.detail import queries as detail
from tiffin.plans.detail.line_history import PAYMENT_LINES
from tiffin.plans.detail.tables import DETAIL_TABLES
from tiffin.plans.marts import queries as marts
from tiffin.plans.marts.tables import MART_TABLES
from tiffin.plans.staging import queries as staging
from tiffin.plans.staging.tables import STAGING_TABLES
from tiffin.quality import queries as quality
from tiffin.reports import (
    couriers,
    customers,
    finance,
    loyalty,
    products,
    restaurants,
    statements,
)
from tiffin.reports import queries as reports
from tiffin.sources import queries as batches
from tiffin.storage import queries as keyed_writes
from tiffin.streaming import orders, ratings, replicas, warehouse

TABLES = {
    table.name: table
    for table in (
        *STAGING_TABLES.values(),
        *DETAIL_TABLES,
        PAYMENT_LINES,
        *MART_TABLES,
        customers.DAILY_CUSTOMERS,
        replicas.CURRENT_ORDERS,
        ratings.RATED_DELIVERIES,
        ratings.COURIER_RATINGS,
        orders.ORDER_UPDATES,
        orders.ORDER_WINDOWS,
        orders.WATCHED_ORDERS,
    )
}

STREAMS = {
    "outbox": replicas.stage_outbox,
    "current-orders": replicas.keep_current_orders,
    "sales": warehouse.keep_sales,
    "courier-ledger": warehouse.keep_courier_ledger,
    "daily-settlements": warehouse.keep_daily_settlements,
    "marts": warehouse.keep_marts,
    "courier-ratings": ratings.keep_courier_ratings,
    "order-windows": orders.keep_order_windows,
    "overdue-orders": orders.watch_overdue_orders,
}

# These reports depend only on the detail layer, so they can run against a loaded warehouse.
REPORTS = {
    "ledger_variance": finance.ledger_gaps,
    "cancelled_order_payouts": finance.payouts_for_unclosed_orders,
    "shared_product_overcount": finance.shared_products,
    "order_margin": finance.margins,
    "check_negative_settlements": finance.negative_settlements,
    "tiered_payout": statements.courier_pay,
    "ledger_orders": statements.courier_orders,
    "settlement_orders": statements.restaurant_orders,
    "bonus_running_balance": loyalty.bonus_statements,
    "courier_tier_moves": couriers.tier_moves,
    "approx_delivery_time_quantiles": couriers.delivery_time_quantiles,
    "top_products_per_restaurant": products.best_sellers,
    "product_pairs": products.bought_together,
    "revenue_rollup": restaurants.revenue_by_period,
    "restaurant_trailing_revenue": restaurants.trailing_revenue,
    "linked_accounts": customers.account_groups,
}

# Every public function in a ``queries`` module takes a SparkSession and a source export directory.
QUERIES = {
    name: query
    for module in (
        staging,
        detail,
        marts,
        runs,
        batches,
        keyed_writes,
        quality,
        reports,
        models,
    )
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
