"""Order-level drill-downs of each mart, for resolving payout disputes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tiffin.functions.money import to_money
from tiffin.functions.tariff import STANDARD_TARIFF, Tariff
from tiffin.operators.joins import lookup
from tiffin.plans.detail.tables import ORDER_SUMS
from tiffin.plans.detail.views import DetailView
from tiffin.plans.marts import ledger, settlement
from tiffin.storage.scratch import materialize


def courier_orders(detail: DetailView) -> DataFrame:
    """Return the orders aggregated in the courier ledger.

    The ledger counts each order's rating and tip ``lines`` times.
    """
    orders_df = ledger.with_settlement_month(detail.order_totals)
    return lookup(orders_df, detail.couriers, "courier_id").select(
        "order_key",
        *ledger.COURIER_MONTH_KEY,
        "courier_name",
        "lines",
        to_money(col("total_sum")).alias("total_sum"),
        "rate",
        "tip_sum",
    )


def courier_pay(detail: DetailView, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Return the courier pay breakdown for each order in the per-order ledger.

    Amounts are rounded per order here, while the ledger rounds only the monthly total.
    """
    orders_df = materialize(
        detail.order_totals.select(
            "order_key", "courier_id", "order_ts", "total_sum", "rate"
        )
    )
    return ledger.with_order_pay(orders_df, tariff).select(
        "order_key",
        *ledger.COURIER_MONTH_KEY,
        to_money(col("total_sum")).alias("order_sum"),
        "payout_percent",
        to_money(col("courier_pay")).alias("courier_pay"),
        expr("courier_pay * 100 > total_sum * payout_percent AS minimum_applied"),
    )


def restaurant_orders(
    detail: DetailView, as_of: date | None = None, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return the orders aggregated in the settlements, with fee and reward rounded per order."""
    period = as_of and settlement.get_trailing_month_bounds(as_of)
    totals_df = detail.totals_between(*period) if period else detail.order_totals
    orders_df = settlement.with_settlement_date(totals_df)
    total = col("total_sum")
    return lookup(orders_df, detail.restaurants, "restaurant_id").select(
        "order_key",
        *settlement.RESTAURANT_DAY_KEY,
        "restaurant_name",
        "order_status",
        *(to_money(col(name)).alias(name) for name in ORDER_SUMS),
        to_money(tariff.processing_fee(total)).alias("processing_fee"),
        to_money(tariff.restaurant_reward(total, col("bonus_payment"))).alias("reward"),
    )
