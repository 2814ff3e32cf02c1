"""Transform source rows into candidate rows for the detail tables.

Candidates use warehouse column names but still carry source ids, and a key may have several. Each
has a rejection ``reason``, which is null if it is valid; a rejected JSON record also keeps its
``raw_json``. Batch loads, streams and direct reports all build on these functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, day, expr, month, to_date, year

from tiffin.functions.times import (
    format_time_of_day,
    timestamp_literal,
    truncate_to_second,
)
from tiffin.operators.merge import latest
from tiffin.operators.rules import Rule, not_null_rules, with_rejection_reason
from tiffin.plans.detail import tables
from tiffin.sources import records

# Payment line fields that are renamed in the warehouse.
LINE_COLUMN_NAMES = {"quantity": "count", "product_cost": "total_sum"}

# Keeps rejected versions distinct during deduplication, so that each one is quarantined.
_SEQ_IF_REJECTED = "if(reason IS NULL, NULL, seq)"

_ORDER_DATE_RULES = (
    *not_null_rules("order_date"),
    tables.year_range_rule("order_date"),
)
LINK_RULES = not_null_rules("order_key", "delivery_id", "courier_id")
LINE_RULES = (
    *not_null_rules("order_key"),
    Rule("line_no IS NOT NULL", "payment has no lines"),
    *not_null_rules("product_id", *tables.LINE_MEASURES),
    *tables.FCT_PRODUCT_SALES.checks,
)


def users(user_docs: DataFrame) -> DataFrame:
    """Return one candidate per user version."""
    versions_df = records.filter_history_window(user_docs).selectExpr(
        "object_id AS user_id",
        "name AS user_name",
        "login AS user_login",
        "update_ts",
        "seq",
    )
    return with_rejection_reason(versions_df, tables.DM_USERS.rules)


def restaurants(restaurant_docs: DataFrame) -> DataFrame:
    """Return one candidate per restaurant version, active from ``update_ts`` in whole seconds."""
    versions_df = records.filter_history_window(restaurant_docs).select(
        expr("object_id AS restaurant_id"),
        expr("name AS restaurant_name"),
        truncate_to_second("update_ts").alias("active_from"),
        timestamp_literal(tables.OPEN_END_TIMESTAMP).alias("active_to"),
        "update_ts",
        "seq",
    )
    return with_rejection_reason(versions_df, tables.DM_RESTAURANTS.rules)


def products(restaurant_docs: DataFrame) -> DataFrame:
    """Return one candidate per entry of every menu version, so delisted products are retained."""
    entries_df = records.explode_menu_entries(
        records.filter_history_window(restaurant_docs)
    ).withColumns(
        {
            "active_from": col("update_ts"),
            "active_to": timestamp_literal(tables.OPEN_END_TIMESTAMP),
        }
    )
    required_rules = not_null_rules("product_id", "product_name", "product_price")
    return with_rejection_reason(entries_df, required_rules + tables.DM_PRODUCTS.checks)


def build_timestamp_candidates(order_docs: DataFrame) -> DataFrame:
    """Return one candidate per finished order version, with its order time ``ts`` to the second."""
    finished_df = records.filter_history_window(order_docs).where(records.IS_FINISHED)
    validated_df = with_rejection_reason(finished_df, _ORDER_DATE_RULES)
    return validated_df.select(
        truncate_to_second("order_date").alias("ts"), "seq", "reason"
    )


def timestamps(order_docs: DataFrame) -> DataFrame:
    """Return the distinct order timestamps with their date and time parts."""
    timestamps_df = build_timestamp_candidates(order_docs).selectExpr(
        "ts", "reason", f"{_SEQ_IF_REJECTED} AS seq"
    )
    return timestamps_df.distinct().withColumns(
        {
            "year": year("ts"),
            "month": month("ts"),
            "day": day("ts"),
            "date": to_date("ts"),
            "time": format_time_of_day("ts"),
        }
    )


def orders(order_docs: DataFrame) -> DataFrame:
    """Return one candidate per order, user, restaurant and order time, regardless of status.

    Versions that share these values resolve to the same foreign keys, so only the latest is needed.
    """
    versions_df = records.flatten_order_versions(
        records.filter_history_window(order_docs)
    )
    required_rules = not_null_rules(
        "order_key", "final_status", "user_id", "restaurant_id"
    )
    validated_df = (
        with_rejection_reason(versions_df, required_rules + _ORDER_DATE_RULES)
        .withColumn("order_date", truncate_to_second("order_date"))
        .withColumnsRenamed({"final_status": "order_status", "order_date": "order_ts"})
    )
    dedup_key = ("order_key", "user_id", "restaurant_id", "order_ts", _SEQ_IF_REJECTED)
    return latest(validated_df, dedup_key, tables.DM_ORDERS.version)


def couriers(courier_pages: DataFrame) -> DataFrame:
    """Return one candidate per courier feed item."""
    items_df = records.parse_courier_items(courier_pages)
    renamed_df = items_df.withColumnsRenamed(
        {"_id": "courier_id", "name": "courier_name"}
    )
    return validate_records(renamed_df, tables.DM_COURIERS.rules)


def deliveries(delivery_pages: DataFrame) -> DataFrame:
    """Return one candidate per delivery feed item. Its order and courier may be unknown or null."""
    items_df = records.parse_delivery_items(delivery_pages).withColumnRenamed(
        "order_id", "order_key"
    )
    return validate_records(items_df, tables.DM_DELIVERIES.rules)


def links(delivery_pages: DataFrame) -> DataFrame:
    """Return one link candidate per delivery feed item. Only its three ids are validated."""
    items_df = records.parse_delivery_items(
        delivery_pages, "order_id", "delivery_id", "courier_id"
    )
    renamed_df = items_df.withColumnRenamed("order_id", "order_key").drop("fetched_at")
    return validate_records(renamed_df, LINK_RULES)


def lines(outbox: DataFrame) -> DataFrame:
    """Return one candidate per payment line, and a rejected one for each payment without lines."""
    return build_line_candidates(records.parse_payments(outbox))


def build_line_candidates(payments_df: DataFrame) -> DataFrame:
    """Build the same candidates as :func:`lines` from already parsed payments."""
    lines_df = records.explode_payment_lines(payments_df).withColumnsRenamed(
        {"order_id": "order_key", **LINE_COLUMN_NAMES}
    )
    is_object_rule = Rule("is_object", "payload is not a JSON object")
    return validate_records(lines_df, (is_object_rule, *LINE_RULES)).drop("is_object")


def validate_records(records_df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add the rejection ``reason``, and keep the ``raw`` values of invalid records as JSON."""
    raw_json_sql = "if(reason IS NULL, NULL, to_json(raw)) AS raw_json"
    return (
        with_rejection_reason(records_df, rules)
        .selectExpr("*", raw_json_sql)
        .drop("raw")
    )
