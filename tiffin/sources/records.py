"""Parse the records nested in source rows: page items, payment lines and menu entries.

Each record keeps its parent row's id and its zero-based array position, which counts null elements.
No validation is done here. Records parsed from JSON have a ``raw`` struct of their original values,
which is null if the element is not an object.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tiffin.functions.json_values import (
    Reader,
    read_integer,
    read_money,
    read_text,
    read_time,
    get_raw_number_keys,
)
from tiffin.functions.times import parse_http_date
from tiffin.operators.json_rows import (
    json_object_schema,
    parse_json,
    extract_typed_fields,
)
from tiffin.operators.merge import latest
from tiffin.sources.schemas import HISTORY_START
from tiffin.storage.files import get_file_size

PAYMENT_EVENT = "bonus_transaction"
CLOSED = "CLOSED"
CANCELLED = "CANCELLED"
IS_FINISHED = f"final_status IN ('{CLOSED}', '{CANCELLED}')"

# Minimum file size worth repartitioning, and maximum input size per task.
_SMALL_FILE_BYTES = 1 << 20
_TASK_BYTES = 128 << 20

# The JSON keys of each record type, mapped to their value readers.
COURIER_FIELDS: Mapping[str, Reader] = {"_id": read_text, "name": read_text}
DELIVERY_FIELDS: Mapping[str, Reader] = {
    "order_id": read_text,
    "delivery_id": read_text,
    "courier_id": read_text,
    "address": read_text,
    "delivery_ts": read_time,
    "rate": read_integer,
    "sum": read_money,
    "tip_sum": read_money,
}
PAYMENT_LINE_FIELDS: Mapping[str, Reader] = {
    "product_id": read_text,
    "quantity": read_integer,
    "price": read_money,
    "product_cost": read_money,
    "bonus_payment": read_money,
    "bonus_grant": read_money,
}


def repartition_small_input(df: DataFrame, key: str = "id") -> DataFrame:
    """Repartition input that comes from only a few files, so that parsing uses every core.

    Spark cannot split a Parquet row group. Input that already uses all cores is not shuffled.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < 2 * len(files) <= num_cores:
        return df
    file_size = get_file_size(spark, files[0])
    should_repartition = (
        file_size > _SMALL_FILE_BYTES
        and file_size * len(files) < num_cores * _TASK_BYTES
    )
    return df.repartition(num_cores, key) if should_repartition else df


def filter_history_window(documents_df: DataFrame) -> DataFrame:
    """Keep only document versions updated after ``HISTORY_START``."""
    return documents_df.where(f"update_ts > TIMESTAMP_NTZ '{HISTORY_START}'")


def with_items(pages_df: DataFrame, fields: Mapping[str, Reader]) -> DataFrame:
    """Add ``items`` with the raw values of ``fields``, or null if the response is not an array."""
    schema = f"array<{json_object_schema(fields)}>"
    return parse_json(
        pages_df, "response", schema, "items", as_written=get_raw_number_keys(fields)
    )


def parse_pages(
    pages_df: DataFrame, fields: Mapping[str, Reader] | None = None
) -> DataFrame:
    """Add each page's ``fetched_at`` timestamp and parsed ``items``; see :func:`with_items`."""
    parsed_df = with_items(repartition_small_input(pages_df), fields or {})
    return parsed_df.withColumn("fetched_at", parse_http_date("request_date"))


def explode_page_items(pages_df: DataFrame, fields: Mapping[str, Reader]) -> DataFrame:
    """Explode pages into one row per item, with ``page_id``, ``item_no`` and the typed fields."""
    items_df = parse_pages(pages_df, fields).selectExpr(
        "id AS page_id", "fetched_at", "posexplode(items) AS (item_no, raw)"
    )
    return extract_typed_fields(items_df, "raw", fields)


def parse_courier_items(pages_df: DataFrame) -> DataFrame:
    """Parse courier feed pages into one row per item."""
    return explode_page_items(pages_df, COURIER_FIELDS)


def parse_delivery_items(pages_df: DataFrame, *keys: str) -> DataFrame:
    """Parse delivery feed pages into one row per item, with the given fields (default: all)."""
    return explode_page_items(
        pages_df, {key: DELIVERY_FIELDS[key] for key in keys or DELIVERY_FIELDS}
    )


def parse_payments(outbox_df: DataFrame, *line_keys: str) -> DataFrame:
    """Parse the outbox into one row per payment event, with its ``order_id`` and raw ``lines``.

    ``is_object`` is false if the payload is not a well-formed JSON object. ``line_keys`` selects
    the fields kept for each line (default: all known fields).
    """
    line_schema = json_object_schema(line_keys or PAYMENT_LINE_FIELDS)
    events_df = repartition_small_input(
        outbox_df.where(col("event_type") == PAYMENT_EVENT)
    )
    payload_schema = (
        f"struct<order_id: variant, product_payments: array<{line_schema}>>"
    )
    raw_number_keys = ["order_id", *get_raw_number_keys(PAYMENT_LINE_FIELDS)]
    return parse_json(
        events_df, "event_value", payload_schema, "payload", raw_number_keys
    ).select(
        expr("id AS event_id"),
        "event_ts",
        expr("payload IS NOT NULL AS is_object"),
        read_text("payload.order_id").alias("order_id"),
        expr("payload.product_payments AS lines"),
    )


def parse_payment_lines(outbox_df: DataFrame, *keys: str) -> DataFrame:
    """Parse the outbox into one row per payment line, with the given fields (default: all).

    A payment with no lines produces one row with a null ``line_no``.
    """
    return explode_payment_lines(parse_payments(outbox_df, *keys), *keys)


def explode_payment_lines(payments_df: DataFrame, *keys: str) -> DataFrame:
    """Explode :func:`parse_payments` output into lines; see :func:`parse_payment_lines`."""
    lines_df = payments_df.selectExpr("*", "posexplode_outer(lines) AS (line_no, raw)")
    fields = {key: PAYMENT_LINE_FIELDS[key] for key in keys or PAYMENT_LINE_FIELDS}
    return extract_typed_fields(lines_df.drop("lines"), "raw", fields)


def explode_menu_entries(restaurant_docs: DataFrame) -> DataFrame:
    """Explode each menu version into one row per entry."""
    return restaurant_docs.selectExpr(
        "seq", "object_id", "update_ts", "posexplode(menu) AS (item_no, entry)"
    ).selectExpr(
        "object_id AS restaurant_id",
        "entry._id AS product_id",
        "entry.name AS product_name",
        "entry.price AS product_price",
        "update_ts",
        "seq",
        "item_no",
    )


def flatten_order_versions(order_docs: DataFrame) -> DataFrame:
    """Flatten the nested restaurant and user references in order document versions."""
    return order_docs.selectExpr(
        "object_id AS order_key",
        "final_status",
        "order_date",
        "restaurant.id AS restaurant_id",
        "order_user.id AS user_id",
        "update_ts",
        "seq",
    )


def current_orders(order_docs: DataFrame) -> DataFrame:
    """Return the latest version of each order with a non-null ``update_ts``, even if incomplete."""
    versions_df = flatten_order_versions(order_docs).where("update_ts IS NOT NULL")
    return latest(versions_df, ["order_key"], ["update_ts", "seq"])
