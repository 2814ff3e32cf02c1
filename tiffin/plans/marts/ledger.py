"""Monthly courier earnings, calculated either by product line or by order.

An order is attributed to the month it was placed, even if it was delivered the following month.
Orders of every status are included. Amounts stay exact until each output column is rounded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tiffin.functions.money import to_money
from tiffin.functions.tariff import STANDARD_TARIFF, Tariff
from tiffin.operators.joins import lookup
from tiffin.plans.marts.tables import COURIER_LEDGER

COURIER_MONTH_KEY = COURIER_LEDGER.key


def with_settlement_month(orders_df: DataFrame) -> DataFrame:
    """Add the courier settlement year and month, derived from the order timestamp."""
    return orders_df.selectExpr(
        "*", "year(order_ts) AS settlement_year", "month(order_ts) AS settlement_month"
    )


def earnings_by_line(
    order_totals_df: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute monthly courier earnings by product line, applying the minimum pay once per month.

    An order's rating and tip are counted once per line. This overpays tips on orders with multiple
    products; :func:`earnings_by_order` does not.
    """
    monthly_df = (
        with_settlement_month(_filter_delivered(order_totals_df))
        .groupBy(*COURIER_MONTH_KEY)
        .agg(
            count("*").alias("orders_count"),
            F.sum("total_sum").alias("total"),
            F.sum("lines").alias("ratings"),
            expr("sum(rate * lines) AS rate_sum"),
            expr("sum(tip_sum * lines) AS tips"),
        )
    )
    pay = tariff.pay(col("total"), "rate_sum", "ratings")
    return _compute_earnings(monthly_df.withColumn("pay", pay), tariff)


def earnings_by_order(
    order_totals_df: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute monthly courier earnings, applying the minimum per order and counting each tip once.

    The tier depends on the month's average rating, which is known only after aggregating. Pay is
    therefore summed for every tier in a single aggregation, and the matching sum is then selected.
    """
    pay_columns = {tier: f"pay_{index}" for index, tier in enumerate(tariff.tiers)}
    monthly_df = (
        with_settlement_month(_filter_delivered(order_totals_df))
        .groupBy(*COURIER_MONTH_KEY)
        .agg(
            count("*").alias("orders_count"),
            F.sum("total_sum").alias("total"),
            count("*").alias("ratings"),
            F.sum("rate").alias("rate_sum"),
            F.sum("tip_sum").alias("tips"),
            *(
                F.sum(tier.pay(col("total_sum"))).alias(name)
                for tier, name in pay_columns.items()
            ),
        )
    )
    pay = tariff.by_tier("rate_sum", "ratings", lambda tier: col(pay_columns[tier]))
    return _compute_earnings(monthly_df.withColumn("pay", pay), tariff)


def with_order_pay(
    order_totals_df: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Add each order's ``payout_percent`` and unrounded ``courier_pay``. Scans the input twice."""
    orders_df = with_settlement_month(_filter_delivered(order_totals_df))
    ratings_df = orders_df.groupBy(*COURIER_MONTH_KEY).agg(
        F.sum("rate").alias("rate_sum"), count("*").alias("ratings")
    )
    return (
        lookup(orders_df, ratings_df, COURIER_MONTH_KEY)
        .withColumns(
            {
                "payout_percent": tariff.percent("rate_sum", "ratings"),
                "courier_pay": tariff.pay(col("total_sum"), "rate_sum", "ratings"),
            }
        )
        .drop("rate_sum", "ratings")
    )


def build_ledger_rows(earnings_df: DataFrame, couriers_df: DataFrame) -> DataFrame:
    """Join earnings to current courier names and select the ledger columns."""
    joined_df = earnings_df.join(
        couriers_df.select("courier_id", "courier_name"), "courier_id"
    )
    return joined_df.select(*COURIER_LEDGER.columns)


def _filter_delivered(order_totals_df: DataFrame) -> DataFrame:
    return order_totals_df.where("courier_id IS NOT NULL")


def _compute_earnings(monthly_df: DataFrame, tariff: Tariff) -> DataFrame:
    total = col("total")
    pay = col("pay")
    tips = col("tips")
    return monthly_df.select(
        *COURIER_MONTH_KEY,
        "orders_count",
        to_money(total).alias("orders_total_sum"),
        expr("rate_sum / ratings AS rate_avg"),
        tariff.percent("rate_sum", "ratings").alias("payout_percent"),
        to_money(tariff.processing_fee(total)).alias("order_processing_fee"),
        to_money(pay).alias("courier_order_sum"),
        to_money(tips).alias("courier_tips_sum"),
        to_money(tariff.courier_reward(pay, tips)).alias("courier_reward_sum"),
    )
