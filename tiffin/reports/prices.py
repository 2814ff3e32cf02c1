"""Menu price history, which the product dimension does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, when

from tiffin.functions.money import to_money_total
from tiffin.functions.times import timestamp_literal
from tiffin.operators.joins import lookup
from tiffin.operators.merge import latest
from tiffin.operators.ordered import as_of_join, build_ordered_frame
from tiffin.plans.detail.tables import OPEN_END_TIMESTAMP
from tiffin.plans.detail.views import LINE_KEY, DetailView

_LISTING_KEY = ("restaurant_id", "product_id")


def find_price_changes(restaurant_docs: DataFrame) -> DataFrame:
    """Return price change events. A null ``price`` means the product was removed from the menu."""
    valid_docs = restaurant_docs.where("update_ts IS NOT NULL AND menu IS NOT NULL")
    menus = latest(valid_docs, ["object_id", "update_ts"], ["seq"]).selectExpr(
        "object_id AS restaurant_id", "update_ts", "menu"
    )
    menu_entries = (
        build_ordered_frame(menus, by=[desc("update_ts")], within=["restaurant_id"])
        .min_before(replaced_ts=col("update_ts"))
        .rows()
        .selectExpr(
            "restaurant_id",
            "update_ts",
            "replaced_ts",
            "posexplode(menu) AS (item_no, entry)",
        )
        .where("entry._id IS NOT NULL AND entry.price >= 0")
    )
    # Each entry is valid from its menu version until the next. A boundary counts as a change only
    # if the old and new prices differ.
    boundaries = menu_entries.selectExpr(
        "restaurant_id",
        "entry._id AS product_id",
        "entry.price",
        "item_no",
        "stack(2, update_ts, true, replaced_ts, false) AS (active_from, begins)",
    )
    return (
        boundaries.where("active_from IS NOT NULL")
        .groupBy(*_LISTING_KEY, "active_from")
        .agg(
            expr("max_by(price, item_no) FILTER (WHERE begins) AS price"),
            expr("max_by(price, item_no) FILTER (WHERE NOT begins) AS old_price"),
        )
        .where("price IS DISTINCT FROM old_price")
        .drop("old_price")
    )


def build_price_periods(restaurant_docs: DataFrame) -> DataFrame:
    """Build SCD Type 2 price history: one row per restaurant, product and constant-price period."""
    return (
        build_ordered_frame(
            find_price_changes(restaurant_docs),
            by=[desc("active_from")],
            within=_LISTING_KEY,
        )
        .min_before(next_change=col("active_from"))
        .rows()
        .where("price IS NOT NULL")
        .select(
            *_LISTING_KEY,
            "active_from",
            coalesce("next_change", timestamp_literal(OPEN_END_TIMESTAMP)).alias(
                "active_to"
            ),
            "price",
        )
    )


def find_mispriced_lines(detail: DetailView, restaurant_docs: DataFrame) -> DataFrame:
    """Find payment lines whose price differs from the menu price as of the order time."""
    lines = lookup(detail.current_lines, detail.orders, "order_key").selectExpr(
        *LINE_KEY, "restaurant_id", "order_ts", "count", "price AS paid_price"
    )
    price_changes = find_price_changes(restaurant_docs).withColumnRenamed(
        "price", "menu_price"
    )
    is_before_open_end = col("order_ts") < timestamp_literal(OPEN_END_TIMESTAMP)
    price_diff = col("paid_price") - col("menu_price")
    finding = (
        when(price_diff > 0, "above_menu")
        .when(price_diff < 0, "below_menu")
        .otherwise("not_on_menu")
    )
    return (
        as_of_join(
            lines, price_changes, on=_LISTING_KEY, at="order_ts", since="active_from"
        )
        .withColumn("menu_price", when(is_before_open_end, col("menu_price")))
        .where("paid_price IS DISTINCT FROM menu_price")
        .select(
            *LINE_KEY,
            "restaurant_id",
            "paid_price",
            "menu_price",
            to_money_total(price_diff * col("count")).alias("overcharge"),
            finding.alias("finding"),
        )
    )
