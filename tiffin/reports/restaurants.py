"""Restaurant revenue and order status duration reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from tiffin.functions.money import to_money_total, coalesce_zero
from tiffin.functions.times import (
    format_year_month,
    seconds_between,
    truncate_to_second,
)
from tiffin.operators.ordered import build_ordered_frame
from tiffin.operators.quantiles import compute_group_stats
from tiffin.plans.detail.tables import ORDER_SUMS
from tiffin.plans.detail.views import DetailView
from tiffin.reports.scopes import SCOPE_COLUMNS, explode_scopes
from tiffin.sources.records import flatten_order_versions

# Possible lengths, in days, of a one-calendar-month lookback.
_MONTH_LENGTHS = (28, 29, 30, 31)


def revenue_by_period(detail: DetailView) -> DataFrame:
    """Aggregate orders, customers and revenue by month, year and all time.

    Each period is reported per restaurant and across all restaurants.
    """
    period_expr = "explode(array(month, left(month, 4), 'all')) AS period"
    sum_exprs = [F.sum(name).alias(name) for name in ("orders", *ORDER_SUMS)]
    # Pre-aggregate per customer before exploding each row into six scope/period combinations.
    customer_monthly_df = (
        detail.order_totals.withColumn("orders", lit(1))
        .groupBy(
            "restaurant_id", format_year_month("order_ts").alias("month"), "user_id"
        )
        .agg(*sum_exprs)
    )
    return (
        explode_scopes(customer_monthly_df)
        .selectExpr("*", period_expr)
        .groupBy(*SCOPE_COLUMNS, "period")
        .agg(
            F.sum("orders").alias("orders"),
            count_distinct("user_id").alias("users"),
            to_money_total(F.sum("total_sum")).alias("total_sum"),
            to_money_total(F.sum("bonus_payment")).alias("bonus_payment_sum"),
            to_money_total(F.sum("bonus_grant")).alias("bonus_grant_sum"),
        )
    )


def trailing_revenue(detail: DetailView) -> DataFrame:
    """Compute trailing-month sales per restaurant for each day from its first sale to its last."""
    window = Window.partitionBy("restaurant_id").orderBy("as_of")
    daily_df = detail.order_totals.groupBy(
        "restaurant_id", to_date("order_ts").alias("as_of")
    ).agg(F.sum("total_sum").alias("revenue"), count("*").alias("orders"))
    gap_days = coalesce_zero(datediff(lead("as_of").over(window), "as_of") - 1)
    gap_filled_df = (
        daily_df.withColumn("idle_days", gap_days)
        .selectExpr("*", "explode(sequence(0, idle_days)) AS later")
        .selectExpr(
            "restaurant_id",
            "date_add(as_of, later) AS as_of",
            "if(later = 0, revenue, 0) AS revenue",
            "if(later = 0, orders, 0) AS orders",
        )
        .withColumn("days_back", datediff("as_of", add_months("as_of", -1)))
    )

    def sum_trailing_month(column: str) -> Column:
        window_sums = (
            when(
                col("days_back") == length,
                F.sum(column).over(window.rowsBetween(-length, 0)),
            )
            for length in _MONTH_LENGTHS
        )
        return coalesce(*window_sums)

    return gap_filled_df.select(
        "restaurant_id",
        "as_of",
        to_money_total(col("revenue")).alias("day_sum"),
        to_money_total(sum_trailing_month("revenue")).alias("trailing_sum"),
        sum_trailing_month("orders").alias("trailing_orders"),
    )


def compute_status_durations(order_docs: DataFrame) -> DataFrame:
    """Compute the count and duration statistics of each order status transition per restaurant."""
    versions_df = flatten_order_versions(order_docs).select(
        "order_key", "update_ts", "seq", "final_status", "restaurant_id"
    )
    version = struct("update_ts", "seq", "final_status")
    duration = seconds_between(
        truncate_to_second("entered.update_ts"), truncate_to_second("update_ts")
    )
    transitions_df = (
        build_ordered_frame(
            versions_df.dropna().distinct(),
            by=["update_ts", "seq"],
            within=["order_key"],
        )
        .max_before(previous=version)
        .where("final_status IS DISTINCT FROM previous.final_status")
        .max_before(entered=version)
        .rows()
        .where("entered IS NOT NULL")
        .select(
            "restaurant_id",
            expr("entered.final_status AS from_status"),
            expr("final_status AS to_status"),
            duration.alias("seconds"),
        )
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    group_cols = ["restaurant_id", "from_status", "to_status"]
    stats_df = compute_group_stats(transitions_df, group_cols, "seconds", percentiles)
    return stats_df.withColumnsRenamed({"count": "moves", "mean": "mean_seconds"})
