"""Mart table definitions. Keys exclude names, so a renamed payee still has one row per period."""

from __future__ import annotations

from dataclasses import replace

from tiffin.functions.money import MONEY_TYPE
from tiffin.operators.rules import between, non_negative_rules
from tiffin.plans.detail.tables import (
    FIRST_YEAR,
    HIGHEST_RATE,
    LAST_YEAR,
    year_range_rule,
)
from tiffin.storage.partitioning import MonthPartitioning
from tiffin.storage.table import Table

_SETTLEMENT_TOTALS = (
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
)

COURIER_LEDGER = Table(
    "marts",
    "courier_ledger",
    {
        "courier_id": "string",
        "courier_name": "string",
        "settlement_year": "int",
        "settlement_month": "int",
        "orders_count": "bigint",
        "orders_total_sum": MONEY_TYPE,
        "rate_avg": "double",
        "order_processing_fee": MONEY_TYPE,
        "courier_order_sum": MONEY_TYPE,
        "courier_tips_sum": MONEY_TYPE,
        "courier_reward_sum": MONEY_TYPE,
    },
    key=("courier_id", "settlement_year", "settlement_month"),
    partitioning=MonthPartitioning("settlement_year", "settlement_month"),
    sql_name="cdm.dm_courier_ledger",
    checks=(
        between("settlement_year", FIRST_YEAR, LAST_YEAR),
        between("settlement_month", 1, 12),
        between("rate_avg", 0, HIGHEST_RATE),
        *non_negative_rules(
            "orders_count",
            "orders_total_sum",
            "order_processing_fee",
            "courier_order_sum",
            "courier_tips_sum",
            "courier_reward_sum",
        ),
    ),
)

COURIER_LEDGER_PER_ORDER = replace(
    COURIER_LEDGER,
    name="courier_ledger_per_order",
    sql_name="cdm.dm_courier_ledger_per_order",
)

# Full daily history, including days on which a restaurant owes the company (negative reward).
DAILY_SETTLEMENTS = Table(
    "marts",
    "daily_settlements",
    {
        "restaurant_id": "string",
        "restaurant_name": "string",
        "settlement_date": "date",
        "orders_count": "bigint",
        **dict.fromkeys(_SETTLEMENT_TOTALS, MONEY_TYPE),
        "restaurant_reward_sum": MONEY_TYPE,
    },
    key=("restaurant_id", "settlement_date"),
    partitioning=MonthPartitioning("settlement_date"),
    checks=(
        year_range_rule("settlement_date"),
        *non_negative_rules("orders_count", *_SETTLEMENT_TOTALS),
    ),
)

# Amounts payable to restaurants. A day is final once it falls outside the trailing month.
SETTLEMENT_REPORT = replace(
    DAILY_SETTLEMENTS,
    name="settlement_report",
    sql_name="cdm.dm_settlement_report",
    checks=DAILY_SETTLEMENTS.checks + non_negative_rules("restaurant_reward_sum"),
)

COURIER_PAYOUTS = Table(
    "marts",
    "courier_payouts",
    {
        "month_start": "date",
        "courier_id": "string",
        "courier_name": "string",
        "pay_day": "date",
        "paid_orders": "bigint",
        "paid_sum": MONEY_TYPE,
    },
    key=("month_start", "courier_id"),
    partitioning=MonthPartitioning("month_start"),
    checks=non_negative_rules("paid_orders", "paid_sum"),
)

MART_TABLES = (
    COURIER_LEDGER,
    COURIER_LEDGER_PER_ORDER,
    DAILY_SETTLEMENTS,
    SETTLEMENT_REPORT,
    COURIER_PAYOUTS,
)
