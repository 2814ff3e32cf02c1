"""Daily restaurant settlements. Orders of every status are included, by order date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from tiffin.functions.money import to_money
from tiffin.functions.tariff import STANDARD_TARIFF, Tariff
from tiffin.plans.marts.tables import DAILY_SETTLEMENTS

RESTAURANT_DAY_KEY = DAILY_SETTLEMENTS.key


def with_settlement_date(orders: DataFrame) -> DataFrame:
    """Add ``settlement_date``, derived from the order timestamp."""
    return orders.withColumn("settlement_date", to_date("order_ts"))


def get_trailing_month_bounds(as_of: date) -> tuple[date, date]:
    """Return the start and end dates of the one-month window ending on ``as_of``."""
    prev_month_end = as_of.replace(day=1) - timedelta(days=1)
    return prev_month_end.replace(day=min(as_of.day, prev_month_end.day)), as_of


def in_trailing_month(as_of: date) -> Column:
    """Check that ``settlement_date`` is within :func:`get_trailing_month_bounds`, inclusive."""
    return col("settlement_date").between(*get_trailing_month_bounds(as_of))


def get_settled_orders(order_totals: DataFrame, as_of: date | None) -> DataFrame:
    """Return orders with ``settlement_date``, filtered to the trailing month if ``as_of`` is set."""
    orders = with_settlement_date(order_totals)
    return orders.where(in_trailing_month(as_of)) if as_of else orders


def compute_settlements(
    order_totals: DataFrame,
    restaurants: DataFrame,
    as_of: date | None = None,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Aggregate orders by restaurant and day, limited to the trailing month if ``as_of`` is set.

    The reward is negative when bonus payments exceed the restaurant's share. The fee and reward
    are rounded separately, so their sum can exceed the total by one cent.
    """
    orders = get_settled_orders(order_totals, as_of)
    total = F.sum("total_sum")
    bonus_payment = F.sum("bonus_payment")
    daily_totals = orders.groupBy(*RESTAURANT_DAY_KEY).agg(
        count("*").alias("orders_count"),
        to_money(total).alias("orders_total_sum"),
        to_money(bonus_payment).alias("orders_bonus_payment_sum"),
        to_money(F.sum("bonus_grant")).alias("orders_bonus_granted_sum"),
        to_money(tariff.processing_fee(total)).alias("order_processing_fee"),
        to_money(tariff.restaurant_reward(total, bonus_payment)).alias(
            "restaurant_reward_sum"
        ),
    )
    settlements = daily_totals.join(
        restaurants.select("restaurant_id", "restaurant_name"), "restaurant_id"
    )
    return settlements.select(*DAILY_SETTLEMENTS.columns)
