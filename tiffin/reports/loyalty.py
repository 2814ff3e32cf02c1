"""Loyalty programme reports: member ranks and bonus statements. Delivery data is not used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnull, to_date, when

from tiffin.functions.money import to_money_total, coalesce_zero
from tiffin.operators.joins import lookup
from tiffin.operators.merge import latest
from tiffin.operators.ordered import as_of_join, build_ordered_frame
from tiffin.plans.detail.tables import ORDER_SUMS
from tiffin.plans.detail.views import DetailView
from tiffin.sources.records import CLOSED
from tiffin.storage.scratch import materialize

# Enough precision and scale for both spending totals and rank thresholds.
_AMOUNT_TYPE = "decimal(25,5)"


def get_paid_orders(detail: DetailView) -> DataFrame:
    """Return known orders that have payment lines, with the totals of their current lines."""
    sum_aggs = (F.sum(name).alias(name) for name in ORDER_SUMS)
    return detail.orders.join(
        detail.current_lines.groupBy("order_key").agg(*sum_aggs), "order_key"
    )


def customer_spending(detail: DetailView) -> DataFrame:
    """Aggregate each user's paid, closed orders: ``orders``, ``spent_sum``, ``last_order_date``."""
    return (
        get_paid_orders(detail)
        .where(col("order_status") == CLOSED)
        .groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            to_money_total(F.sum("total_sum")).alias("spent_sum"),
            to_date(F.max("order_ts")).alias("last_order_date"),
        )
    )


def assign_member_ranks(
    detail: DetailView, members: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Assign each member the highest rank their spending qualifies for, with the next threshold."""
    deduped_ranks = latest(ranks, ["min_payment_threshold"], ["id"]).selectExpr(
        "0 AS ladder",
        f"CAST(min_payment_threshold AS {_AMOUNT_TYPE}) AS threshold",
        "id AS rank_id",
        "name AS rank_name",
        "bonus_percent",
        "min_payment_threshold",
    )
    ranks_desc = build_ordered_frame(deduped_ranks, by=[desc("threshold")])
    rank_ranges = ranks_desc.min_before(above=col("min_payment_threshold")).rows()

    users = members.selectExpr("id AS member_id", "order_user_id AS user_id")
    spending = (
        lookup(users, customer_spending(detail), "user_id", "left")
        .select("member_id", "user_id", coalesce_zero("spent_sum").alias("spent_sum"))
        .selectExpr("*", "0 AS ladder", f"CAST(spent_sum AS {_AMOUNT_TYPE}) AS amount")
    )
    min_threshold = ranks.agg(F.min("min_payment_threshold")).scalar()
    return as_of_join(
        materialize(spending), rank_ranges, ["ladder"], "amount", "threshold"
    ).select(
        "member_id",
        "user_id",
        "spent_sum",
        "rank_id",
        "rank_name",
        "bonus_percent",
        when(isnull("rank_id"), min_threshold)
        .otherwise(col("above"))
        .alias("next_threshold"),
    )


def bonus_statements(detail: DetailView) -> DataFrame:
    """Compute each user's running bonus balance after every order, and flag overdrafts."""
    orders = get_paid_orders(detail).select(
        "order_key",
        "user_id",
        "order_ts",
        to_money_total(col("bonus_grant")).alias("granted"),
        to_money_total(col("bonus_payment")).alias("redeemed"),
    )
    balance_change = col("granted") - col("redeemed")
    return (
        build_ordered_frame(orders, by=["order_ts", "order_key"], within=["user_id"])
        .sum_before(opening=balance_change)
        .rows()
        .select(
            *orders.columns,
            to_money_total(col("opening") + balance_change).alias("balance"),
            expr("redeemed > 0 AND redeemed > opening AS overdrawn"),
        )
    )
