"""Product reports: best sellers, market basket analysis and frequent items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, row_number

from tiffin.functions.money import to_money_total
from tiffin.functions.times import month_start
from tiffin.operators.joins import lookup
from tiffin.operators.pairs import find_frequent_pairs
from tiffin.operators.rules import filter_valid
from tiffin.plans.detail import candidates
from tiffin.plans.detail.views import DetailView
from tiffin.sources.records import CLOSED
from tiffin.storage.scratch import materialize


def best_sellers(detail: DetailView, top_n: int = 5) -> DataFrame:
    """Return the top products by revenue per restaurant and month, from closed, delivered orders.

    Each line is attributed only to the order's restaurant, so shared products are counted once.
    """
    group_keys = ["restaurant_id", "month_start"]
    orders = detail.delivered_orders.where(col("order_status") == CLOSED).select(
        "order_key", "restaurant_id", month_start("order_ts").alias("month_start")
    )
    sales = (
        lookup(detail.current_lines, orders, "order_key")
        .groupBy(*group_keys, "product_id")
        .agg(
            F.sum("count").alias("units"),
            to_money_total(F.sum("total_sum")).alias("revenue"),
        )
    )
    product_names = detail.products.select(
        "restaurant_id", "product_id", "product_name"
    )
    sales = materialize(lookup(sales, product_names, ["restaurant_id", "product_id"]))

    revenue_window = Window.partitionBy(*group_keys).orderBy(
        desc("revenue"), "product_id"
    )
    top_products = sales.withColumn("place", row_number().over(revenue_window)).where(
        col("place") <= top_n
    )
    totals = sales.groupBy(*group_keys).agg(F.sum("revenue").alias("month_revenue"))
    return top_products.join(totals, group_keys).selectExpr(
        *group_keys,
        "place",
        "product_id",
        "product_name",
        "units",
        "revenue",
        "try_divide(double(revenue), double(month_revenue)) AS revenue_share",
    )


def bought_together(detail: DetailView, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    lines = detail.current_lines
    basket_items = materialize(
        lines.selectExpr("order_key AS basket", "product_id AS item")
    )
    total_orders = basket_items.agg(count_distinct("basket")).scalar()
    return (
        find_frequent_pairs(basket_items, min_orders)
        .withColumn("all_orders", total_orders)
        .selectExpr(
            "item_a AS product_a",
            "item_b AS product_b",
            "support AS orders_both",
            "support_a AS orders_a",
            "support_b AS orders_b",
            "double(support) * all_orders / (double(support_a) * support_b) AS lift",
        )
    )


def frequent_products(outbox: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Find products in at least ``1 / support_denominator`` of a month's payment lines.

    The counts are exact. Map-side partial aggregation makes the shuffle cheap compared with
    parsing the payments, so a sketch would lose accuracy for very little gain.
    """
    counts = materialize(
        filter_valid(candidates.lines(outbox))
        .groupBy(month_start("event_ts").alias("month_start"), "product_id")
        .agg(count("*").alias("lines_estimate"))
    )
    totals = counts.groupBy("month_start").agg(
        F.sum("lines_estimate").alias("month_lines")
    )
    is_frequent = f"lines_estimate * {support_denominator} >= month_lines"
    return lookup(counts, totals, "month_start").where(is_frequent)
