"""Courier reports: payout tier transitions, shifts and delivery times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, percentile_approx

from tiffin.functions.money import to_money_total
from tiffin.functions.tariff import STANDARD_TARIFF, Tariff
from tiffin.functions.times import (
    month_start,
    seconds_between,
    truncate_to_interval,
    truncate_to_second,
)
from tiffin.plans.detail import candidates
from tiffin.plans.detail.tables import DM_DELIVERIES
from tiffin.plans.detail.views import DetailView, get_latest_valid_records
from tiffin.plans.marts import ledger
from tiffin.reports.scopes import SCOPE_COLUMNS, explode_scopes
from tiffin.storage.scratch import materialize

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
_QUANTILE_RANK_ERROR = 0.001


def tier_moves(detail: DetailView, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Count couriers per month and payout tier transition. Tier 0 means inactive."""
    monthly_earnings = materialize(
        ledger.earnings_by_order(detail.order_totals, tariff).selectExpr(
            "courier_id",
            "make_date(settlement_year, settlement_month, 1) AS worked",
            "payout_percent",
            "courier_reward_sum",
        )
    )
    # Each active month emits two rows: the "to" side of its own transition and the "from" side
    # of the next month's.
    transition_sides = monthly_earnings.selectExpr(
        "courier_id",
        """stack(2, worked, 0, payout_percent, courier_reward_sum,
                    add_months(worked, 1), payout_percent, 0, -courier_reward_sum)
           AS (month_start, from_percent, to_percent, reward_change)""",
    )
    return (
        transition_sides.where(
            col("month_start") <= monthly_earnings.agg(F.max("worked")).scalar()
        )
        .groupBy("courier_id", "month_start")
        .agg(
            F.max("from_percent").alias("from_percent"),
            F.max("to_percent").alias("to_percent"),
            F.sum("reward_change").alias("reward_change"),
        )
        .groupBy("month_start", "from_percent", "to_percent")
        .agg(
            count("*").alias("couriers"),
            to_money_total(F.sum("reward_change")).alias("reward_change"),
        )
    )


def sessionize_shifts(
    delivery_pages: DataFrame, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Sessionize each courier's deliveries into shifts, splitting on gaps longer than ``max_gap``.

    Deliveries are pre-aggregated into time buckets of that length, which cannot contain a shift
    boundary. This limits the window to a few rows per courier and day, even with skewed data.
    """
    gap_seconds = int(max_gap.total_seconds())
    buckets = (
        get_latest_valid_records(candidates.deliveries(delivery_pages), DM_DELIVERIES)
        .where("courier_id IS NOT NULL")
        .groupBy(
            "courier_id", truncate_to_interval("delivery_ts", gap_seconds).alias("slot")
        )
        .agg(
            F.min("delivery_ts").alias("first_ts"),
            F.max("delivery_ts").alias("last_ts"),
            count("*").alias("deliveries"),
            F.sum("tip_sum").alias("tips"),
            F.sum("rate").alias("rate_sum"),
        )
    )
    courier_window = Window.partitionBy("courier_id").orderBy("slot")
    gap = col("first_ts") - lag("last_ts").over(courier_window)
    boundary_count = count_if(gap > expr(f"INTERVAL {gap_seconds} SECONDS")).over(
        courier_window
    )
    return (
        buckets.withColumn("shift_no", boundary_count + 1)
        .groupBy("courier_id", "shift_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("deliveries").alias("deliveries"),
            to_money_total(F.sum("tips")).alias("tips_sum"),
            (F.sum("rate_sum") / F.sum("deliveries")).alias("rate_avg"),
        )
    )


def with_delivery_seconds(delivered_orders: DataFrame) -> DataFrame:
    """Add the order-to-delivery duration in whole ``seconds``. Clock skew can make it negative."""
    elapsed = seconds_between(col("order_ts"), truncate_to_second("delivery_ts"))
    return delivered_orders.withColumn("seconds", elapsed)


def delivery_time_quantiles(detail: DetailView) -> DataFrame:
    """Estimate monthly p50, p90 and p99 delivery times, per restaurant and overall."""
    durations = with_delivery_seconds(detail.delivered_orders).where("seconds >= 0")
    accuracy = round(1 / _QUANTILE_RANK_ERROR)
    estimates = percentile_approx("seconds", list(_QUANTILES.values()), accuracy)
    return (
        explode_scopes(durations)
        .groupBy(*SCOPE_COLUMNS, month_start("order_ts").alias("month_start"))
        .agg(
            count("*").alias("deliveries"),
            *(
                estimates[index].cast("double").alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )
