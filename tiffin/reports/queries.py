"""Entry points for reports that run directly on a directory of source exports.

The underlying functions take a ``DetailView``, so they also work on a loaded warehouse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffin.defaults import CLOSING_DAY
from tiffin.plans.detail.views import DerivedDetailView
from tiffin.reports import (
    couriers,
    customers,
    finance,
    loyalty,
    prices,
    products,
    restaurants,
    statements,
)
from tiffin.sources.folder import SourceFolder
from tiffin.sources.schemas import (
    BONUS_OUTBOX,
    BONUS_RANKS,
    BONUS_USERS,
    DELIVERY_PAGES,
    ORDER_DOCS,
    RESTAURANT_DOCS,
)
from tiffin.storage.warehouse import Warehouse


def ledger_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each ledger payout's variance from the per-order rules, for order pay and tips."""
    return finance.ledger_gaps(DerivedDetailView.of_folder(spark, source_dir))


def unsettled_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile valid payment lines with the sales fact table, with reasons for exclusions."""
    detail = DerivedDetailView.of_folder(spark, source_dir)
    return finance.reconcile_payment_lines(detail, detail.sources.read(BONUS_OUTBOX))


def delivery_sum_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orders whose amount differs between the payments and the delivery service."""
    detail = DerivedDetailView.of_folder(spark, source_dir)
    return finance.find_order_value_mismatches(
        detail, detail.sources.read(DELIVERY_PAGES)
    )


def cancelled_order_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the revenue, rewards and tips paid out for orders that are not closed."""
    return finance.payouts_for_unclosed_orders(
        DerivedDetailView.of_folder(spark, source_dir)
    )


def shared_product_overcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the revenue overcounted because multiple restaurants list the same product id."""
    return finance.shared_products(DerivedDetailView.of_folder(spark, source_dir))


def order_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the company's margin per restaurant and month, and count loss-making orders."""
    return finance.margins(DerivedDetailView.of_folder(spark, source_dir))


def check_negative_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find negative daily restaurant rewards, with the lowest-reward order for each."""
    return finance.negative_settlements(DerivedDetailView.of_folder(spark, source_dir))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild each product's price history, with actual validity periods."""
    return prices.build_price_periods(
        SourceFolder(spark, source_dir).read(RESTAURANT_DOCS)
    )


def price_at_order_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payment lines whose price differs from the menu price as of the order time."""
    detail = DerivedDetailView.of_folder(spark, source_dir)
    return prices.find_mispriced_lines(detail, detail.sources.read(RESTAURANT_DOCS))


def loyalty_rank_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each loyalty member a rank based on their spending on closed orders."""
    sources = SourceFolder(spark, source_dir)
    members = sources.read(BONUS_USERS)
    ranks = sources.read(BONUS_RANKS)
    return loyalty.assign_member_ranks(DerivedDetailView(sources), members, ranks)


def bonus_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each user's running bonus balance, and flag bonuses spent before they were earned."""
    return loyalty.bonus_statements(DerivedDetailView.of_folder(spark, source_dir))


def tiered_payout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Itemise courier pay by order, with the tier and whether its minimum applied."""
    return statements.courier_pay(DerivedDetailView.of_folder(spark, source_dir))


def ledger_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the orders included in the courier ledger, each with its value, rating and tip."""
    return statements.courier_orders(DerivedDetailView.of_folder(spark, source_dir))


def settlement_orders(
    spark: SparkSession, source_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """List the orders included in the settlement report, each with its fee and reward."""
    return statements.restaurant_orders(
        DerivedDetailView.of_folder(spark, source_dir), as_of
    )


def courier_tier_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count monthly payout tier transitions, including couriers who become active or inactive."""
    return couriers.tier_moves(DerivedDetailView.of_folder(spark, source_dir))


def courier_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize each courier's deliveries into shifts by delivery timestamp."""
    return couriers.sessionize_shifts(
        SourceFolder(spark, source_dir).read(DELIVERY_PAGES)
    )


def approx_delivery_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate monthly p50, p90 and p99 delivery times, per restaurant and overall."""
    return couriers.delivery_time_quantiles(
        DerivedDetailView.of_folder(spark, source_dir)
    )


def top_products_per_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top five products by revenue per restaurant and month, with their revenue share."""
    return products.best_sellers(DerivedDetailView.of_folder(spark, source_dir))


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products that are bought together, with support and lift."""
    return products.bought_together(DerivedDetailView.of_folder(spark, source_dir))


def approx_frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each month's most frequently ordered products."""
    return products.frequent_products(
        SourceFolder(spark, source_dir).read(BONUS_OUTBOX)
    )


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up orders, customers, revenue and bonuses by month, year and overall."""
    return restaurants.revenue_by_period(DerivedDetailView.of_folder(spark, source_dir))


def restaurant_trailing_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a gap-filled daily time series per restaurant, with trailing-month revenue."""
    return restaurants.trailing_revenue(DerivedDetailView.of_folder(spark, source_dir))


def order_status_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise order status transitions and their durations per restaurant."""
    return restaurants.compute_status_durations(
        SourceFolder(spark, source_dir).read(ORDER_DOCS)
    )


def user_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of each monthly customer cohort that orders again in later months."""
    return customers.compute_cohort_retention(
        SourceFolder(spark, source_dir).read(ORDER_DOCS)
    )


def approx_active_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily customer sketches, and use them to estimate monthly and all-time customers."""
    orders = SourceFolder(spark, source_dir).read(ORDER_DOCS)
    snapshot = customers.store_daily_customers(
        Warehouse.open(spark, warehouse_dir), orders
    )
    return customers.estimate_active_customers(snapshot.rows())


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts that share addresses or logins, to detect households and bonus abuse."""
    return customers.account_groups(DerivedDetailView.of_folder(spark, source_dir))
