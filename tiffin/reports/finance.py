"""Finance reports: data mart reconciliation, margins and revenue leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    struct,
    when,
)

from tiffin.functions.money import to_money, to_money_total, coalesce_zero
from tiffin.functions.tariff import STANDARD_TARIFF, Tariff
from tiffin.functions.times import month_start
from tiffin.operators.joins import lookup
from tiffin.operators.merge import latest
from tiffin.operators.rules import filter_valid
from tiffin.plans.detail import candidates
from tiffin.plans.detail.tables import DM_DELIVERIES
from tiffin.plans.detail.views import LINE_KEY, DetailView, get_latest_valid_records
from tiffin.plans.marts import ledger, settlement
from tiffin.sources.records import CLOSED
from tiffin.storage.scratch import materialize


def ledger_gaps(detail: DetailView, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compute the ledger's variance from the documented payout rules, per courier and month.

    ``coded`` is the ledger's per-line calculation, and ``documented`` is the per-order calculation.
    """
    join_keys = list(ledger.COURIER_MONTH_KEY)
    orders = materialize(
        detail.order_totals.select(
            "courier_id", "order_ts", "lines", "total_sum", "rate", "tip_sum"
        )
    )
    coded = ledger.earnings_by_line(orders, tariff).alias("coded")
    documented = ledger.earnings_by_order(orders, tariff).alias("documented")
    variance_columns = {
        "reward_gap": "courier_reward_sum",
        "order_pay_gap": "courier_order_sum",
        "tips_gap": "courier_tips_sum",
    }
    return coded.join(documented, join_keys).select(
        *join_keys,
        expr("coded.courier_reward_sum AS coded_reward"),
        expr("documented.courier_reward_sum AS documented_reward"),
        *(
            to_money(expr(f"coded.{column} - documented.{column}")).alias(alias)
            for alias, column in variance_columns.items()
        ),
        expr("coded.payout_percent != documented.payout_percent AS tier_differs"),
    )


def reconcile_payment_lines(detail: DetailView, outbox: DataFrame) -> DataFrame:
    """Summarise valid payment lines by payment month and outcome (settled or exclusion reason)."""
    monthly_lines = (
        filter_valid(candidates.lines(outbox))
        .groupBy(*LINE_KEY, month_start("event_ts").alias("month_start"))
        .agg(
            count("*").alias("all_lines"),
            F.sum("total_sum").alias("all_sum"),
            F.max(struct("event_id", "line_no", "total_sum")).alias("last"),
        )
        .withColumn(
            "current", col("last") == F.max("last").over(Window.partitionBy(*LINE_KEY))
        )
    )
    delivered = detail.delivered_orders.selectExpr("order_key", "true AS has_delivery")
    orders = detail.orders.selectExpr("order_key", "true AS has_order")
    products = detail.products.selectExpr(
        "product_id", "true AS has_product"
    ).distinct()
    monthly_lines = lookup(monthly_lines, products, "product_id", "left")
    monthly_lines = lookup(
        monthly_lines, orders.join(delivered, "order_key", "left"), "order_key", "left"
    )
    # Per month, order and product, only the latest line can be current; the rest are overwritten.
    outcomes_sql = """
        stack(2,
            'overwritten', all_lines - bigint(current), all_sum - if(current, last.total_sum, 0),
            CASE WHEN has_order IS NULL THEN 'no_order'
                 WHEN has_product IS NULL THEN 'no_product'
                 WHEN has_delivery IS NULL THEN 'no_delivery'
                 ELSE 'settled' END, bigint(current), CAST(last.total_sum AS decimal(25,2))
        ) AS (outcome, lines, total_sum)
    """
    return (
        monthly_lines.selectExpr("month_start", "order_key", outcomes_sql)
        .where("lines > 0")
        .groupBy("month_start", "outcome")
        .agg(
            F.sum("lines").alias("lines"),
            count_distinct("order_key").alias("orders"),
            to_money_total(F.sum("total_sum")).alias("total_sum"),
        )
    )


def find_order_value_mismatches(
    detail: DetailView, delivery_pages: DataFrame
) -> DataFrame:
    """Find orders whose payment and delivery amounts differ, or that are missing from one source."""
    payment_totals = detail.current_lines.groupBy("order_key").agg(
        F.sum("total_sum").alias("paid_sum")
    )
    deliveries = get_latest_valid_records(
        candidates.deliveries(delivery_pages), DM_DELIVERIES
    )
    latest_deliveries = latest(
        deliveries.where("order_key IS NOT NULL"), ["order_key"], DM_DELIVERIES.version
    )
    finding = (
        when(isnull("delivery_id"), "no_delivery")
        .when(isnull("paid_sum"), "no_payment")
        .otherwise("amount_differs")
    )
    return (
        payment_totals.join(latest_deliveries, "order_key", "full")
        .where("paid_sum IS DISTINCT FROM sum")
        .select(
            "order_key",
            to_money_total(col("paid_sum")).alias("paid_sum"),
            "delivery_id",
            to_money_total(col("sum")).alias("delivery_sum"),
            to_money_total(coalesce_zero("paid_sum") - coalesce_zero("sum")).alias(
                "difference"
            ),
            finding.alias("finding"),
        )
    )


def payouts_for_unclosed_orders(
    detail: DetailView, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Sum the marts' payouts for orders that are not closed, per restaurant, month and status."""
    reward = tariff.restaurant_reward(F.sum("total_sum"), F.sum("bonus_payment"))
    return (
        detail.order_totals.where(col("order_status") != CLOSED)
        .groupBy(
            "restaurant_id",
            month_start("order_ts").alias("month_start"),
            "order_status",
        )
        .agg(
            count("*").alias("orders"),
            to_money_total(F.sum("total_sum")).alias("total_sum"),
            to_money_total(reward).alias("restaurant_reward"),
            to_money_total(F.sum("tip_sum")).alias("tips_sum"),
        )
    )


def shared_products(detail: DetailView) -> DataFrame:
    """Compute the overcounted revenue for each product id listed by multiple restaurants."""
    restaurant_counts = detail.products.groupBy("product_id").agg(
        count("*").alias("restaurants")
    )
    product_sales = (
        lookup(
            detail.current_lines,
            detail.delivered_orders.select("order_key"),
            "order_key",
        )
        .groupBy("product_id")
        .agg(count("*").alias("orders"), F.sum("total_sum").alias("revenue"))
    )
    revenue = coalesce_zero("revenue")
    num_restaurants = col("restaurants")
    return (
        restaurant_counts.where("restaurants > 1")
        .join(product_sales, "product_id", "left")
        .select(
            "product_id",
            "restaurants",
            coalesce_zero("orders").alias("orders"),
            to_money_total(revenue * num_restaurants).alias("booked_sum"),
            to_money_total(revenue).alias("true_sum"),
            to_money_total(revenue * (num_restaurants - 1)).alias("overcount_sum"),
        )
    )


def margins(detail: DetailView, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compute the margin and the number of loss-making orders per restaurant and month.

    The margin is order and tip fees minus courier pay.
    """
    orders = materialize(
        detail.order_totals.select(
            "restaurant_id", "courier_id", "order_ts", "total_sum", "rate", "tip_sum"
        )
    )
    fee = tariff.processing_fee(col("total_sum"))
    margin = fee + col("tip_sum") * tariff.tip_fee - col("courier_pay")
    return (
        ledger.with_order_pay(orders, tariff)
        .groupBy("restaurant_id", month_start("order_ts").alias("month_start"))
        .agg(
            count("*").alias("orders"),
            count_if(margin < 0).alias("loss_orders"),
            to_money_total(F.sum(fee)).alias("fee_sum"),
            to_money_total(F.sum("courier_pay")).alias("courier_pay_sum"),
            to_money_total(F.sum(margin)).alias("margin_sum"),
        )
    )


def negative_settlements(
    detail: DetailView, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Find negative daily restaurant rewards across all dates, with each lowest-reward order."""
    orders = settlement.with_settlement_date(detail.order_totals).withColumn(
        "reward", tariff.restaurant_reward(col("total_sum"), col("bonus_payment"))
    )
    worst_order = F.min(struct("reward", "order_key"))
    return (
        orders.groupBy(*settlement.RESTAURANT_DAY_KEY)
        .agg(
            count("*").alias("orders_count"),
            to_money(F.sum("reward")).alias("restaurant_reward_sum"),
            worst_order["order_key"].alias("worst_order_key"),
            to_money(worst_order["reward"]).alias("worst_order_reward"),
        )
        .where("restaurant_reward_sum < 0")
    )
