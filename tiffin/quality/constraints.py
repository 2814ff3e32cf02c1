"""Validate the sources against the detail layer's constraints before upserts mask violations.

All versions of a document are checked, but rows sharing a ``seq`` are duplicates and count once.
Each check reads and parses each source once, regardless of how many rules apply to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
    year,
)

from tiffin.functions.json_values import is_missing_or_null
from tiffin.functions.money import to_money
from tiffin.operators.merge import union_all
from tiffin.operators.rules import find_orphan_keys, find_duplicate_keys
from tiffin.plans.detail.tables import FIRST_YEAR, HIGHEST_RATE, LAST_YEAR, LOWEST_RATE
from tiffin.sources import records, schemas
from tiffin.sources.folder import SourceFolder
from tiffin.sources.schemas import Source
from tiffin.storage.scratch import materialize

_ROW_LEVEL_ITEM_NO_SQL = "-1 AS item_no"
_LINE_AMOUNTS = ("quantity", "price", "product_cost", "bonus_payment", "bonus_grant")

# Required fields per document source. Page items and payment lines require all known fields.
_REQUIRED_DOCUMENT_FIELDS = {
    schemas.USER_DOCS: ("name", "login", "update_ts"),
    schemas.RESTAURANT_DOCS: ("name", "update_ts"),
    schemas.ORDER_DOCS: (
        "order_date",
        "final_status",
        "restaurant.id",
        "order_user.id",
        "update_ts",
    ),
}
_REQUIRED_MENU_FIELDS = ("menu._id", "menu.name", "menu.price")


def find_missing_values(sources: SourceFolder) -> DataFrame:
    """Return one row per null or absent required value. Unparseable values and empty text pass."""

    def check_document_fields(
        source: Source, df: DataFrame, fields: Iterable[str]
    ) -> DataFrame:
        return _collect_violations(
            source, df, {field: isnull(field) for field in fields}
        ).distinct()

    def check_json_fields(
        source: Source, df: DataFrame, fields: Iterable[str]
    ) -> DataFrame:
        return _collect_violations(
            source, df, {field: is_missing_or_null(f"raw.{field}") for field in fields}
        )

    violations = [
        check_document_fields(source, _read_documents(sources, source), fields)
        for source, fields in _REQUIRED_DOCUMENT_FIELDS.items()
    ]
    violations.append(
        check_document_fields(
            schemas.RESTAURANT_DOCS, _read_menu_items(sources), _REQUIRED_MENU_FIELDS
        )
    )
    for source, fields in (
        (schemas.COURIER_PAGES, records.COURIER_FIELDS),
        (schemas.DELIVERY_PAGES, records.DELIVERY_FIELDS),
    ):
        items = records.parse_pages(sources.read(source), fields).selectExpr(
            "id AS source_id", "posexplode(items) AS (item_no, raw)"
        )
        violations.append(check_json_fields(source, items, fields))
    lines = records.parse_payments(sources.read(schemas.BONUS_OUTBOX)).selectExpr(
        "event_id AS source_id", "posexplode(lines) AS (item_no, raw)"
    )
    violations.append(
        check_json_fields(schemas.BONUS_OUTBOX, lines, records.PAYMENT_LINE_FIELDS)
    )
    return union_all(violations)


def find_out_of_range_values(sources: SourceFolder) -> DataFrame:
    """Return one row per out-of-range value, in ``found``. Null and unparseable values pass."""

    def check_ranges(
        source: Source, df: DataFrame, ranges: Mapping[str, tuple[int, int | None]]
    ) -> DataFrame:
        conditions = {
            field: (col(field) < low) | (col(field) > lit(high))
            for field, (low, high) in ranges.items()
        }
        return _collect_violations(source, df, conditions, with_values=True)

    non_negative = (0, None)
    order_years = _read_documents(sources, schemas.ORDER_DOCS).withColumn(
        "order_date", year("order_date")
    )
    item_ranges = {
        "rate": (LOWEST_RATE, HIGHEST_RATE),
        "sum": non_negative,
        "tip_sum": non_negative,
    }
    items = records.parse_delivery_items(
        sources.read(schemas.DELIVERY_PAGES), *item_ranges
    )
    lines = records.parse_payment_lines(
        sources.read(schemas.BONUS_OUTBOX), *_LINE_AMOUNTS
    )
    items = items.withColumnRenamed("page_id", "source_id")
    lines = lines.withColumnsRenamed({"event_id": "source_id", "line_no": "item_no"})
    return union_all(
        [
            check_ranges(
                schemas.ORDER_DOCS, order_years, {"order_date": (FIRST_YEAR, LAST_YEAR)}
            ).distinct(),
            check_ranges(
                schemas.RESTAURANT_DOCS,
                _read_menu_items(sources),
                {"menu.price": non_negative},
            ).distinct(),
            check_ranges(schemas.DELIVERY_PAGES, items, item_ranges),
            check_ranges(
                schemas.BONUS_OUTBOX, lines, dict.fromkeys(_LINE_AMOUNTS, non_negative)
            ),
        ]
    )


def find_duplicate_natural_keys(sources: SourceFolder) -> DataFrame:
    """Return one row per ``rule`` and natural key that violates a uniqueness constraint."""
    members = sources.read(schemas.BONUS_USERS)
    menu_entries = records.explode_menu_entries(sources.read(schemas.RESTAURANT_DOCS))
    couriers = records.parse_courier_items(sources.read(schemas.COURIER_PAGES))
    items = records.parse_delivery_items(
        sources.read(schemas.DELIVERY_PAGES), "order_id", "delivery_id"
    )
    items = materialize(items.select("order_id", "delivery_id"))
    payments = records.parse_payments(sources.read(schemas.BONUS_OUTBOX), "product_id")
    keys = (
        _unpivot_keys(members, member_user="order_user_id"),
        _unpivot_keys(
            menu_entries.select("product_id", "restaurant_id").distinct(),
            product_restaurant="product_id",
        ),
        _unpivot_keys(couriers, courier_listing="_id"),
        _unpivot_keys(items, delivery_listing="delivery_id"),
        _unpivot_keys(items.dropna().distinct(), order_delivery="order_id"),
        _unpivot_keys(payments, order_payment="order_id"),
    )
    return find_duplicate_keys(
        union_all(keys).toDF("rule", "key_value"), ["rule", "key_value"]
    )


def find_dangling_references(sources: SourceFolder) -> DataFrame:
    """Return one row per ``relation`` and foreign key with no parent record, valid or invalid."""
    orders = records.flatten_order_versions(sources.read(schemas.ORDER_DOCS))
    restaurants = sources.read(schemas.RESTAURANT_DOCS)
    items = records.parse_delivery_items(
        sources.read(schemas.DELIVERY_PAGES), "order_id", "courier_id"
    )
    lines = records.parse_payment_lines(
        sources.read(schemas.BONUS_OUTBOX), "product_id"
    )
    foreign_keys = (
        _unpivot_keys(
            orders.select("seq", "user_id", "restaurant_id").distinct(),
            order_user="user_id",
            order_restaurant="restaurant_id",
        ),
        _unpivot_keys(sources.read(schemas.BONUS_USERS), member_user="order_user_id"),
        # Count the order reference once per payment, not once per line.
        _unpivot_keys(
            lines,
            payment_order="if(line_no > 0, NULL, order_id)",
            payment_product="product_id",
        ),
        _unpivot_keys(items, delivery_order="order_id", delivery_courier="courier_id"),
    )
    parent_keys = (
        _unpivot_keys(
            sources.read(schemas.USER_DOCS),
            order_user="object_id",
            member_user="object_id",
        ),
        _unpivot_keys(restaurants, order_restaurant="object_id"),
        _unpivot_keys(
            records.explode_menu_entries(restaurants), payment_product="product_id"
        ),
        _unpivot_keys(orders, payment_order="order_key", delivery_order="order_key"),
        _unpivot_keys(
            records.parse_courier_items(sources.read(schemas.COURIER_PAGES)),
            delivery_courier="_id",
        ),
    )
    join_key = ("relation", "missing_key")
    return find_orphan_keys(
        union_all(foreign_keys).toDF(*join_key),
        union_all(parent_keys).toDF(*join_key),
        join_key,
    )


def _read_documents(sources: SourceFolder, source: Source) -> DataFrame:
    return sources.read(source).selectExpr(
        "*", "seq AS source_id", _ROW_LEVEL_ITEM_NO_SQL
    )


def _read_menu_items(sources: SourceFolder) -> DataFrame:
    restaurants = sources.read(schemas.RESTAURANT_DOCS)
    return restaurants.selectExpr(
        "seq AS source_id", "posexplode(menu) AS (item_no, menu)"
    )


def _collect_violations(
    source: Source,
    df: DataFrame,
    conditions: Mapping[str, Column],
    with_values: bool = False,
) -> DataFrame:
    """Return one row per record and ``field`` whose violation condition is true."""
    violation_exprs = []
    for field, condition in conditions.items():
        value_columns = [to_money(col(field)).alias("found")] if with_values else []
        violation_exprs.append(
            when(condition, struct(lit(field).alias("field"), *value_columns))
        )
    return (
        df.where(coalesce(*violation_exprs).isNotNull())
        .select(
            lit(source.name).alias("source_table"),
            "source_id",
            "item_no",
            inline(array(*violation_exprs)),
        )
        .where("field IS NOT NULL")
    )


def _unpivot_keys(df: DataFrame, **key_exprs: str) -> DataFrame:
    """Unpivot each row into one (``label``, ``key``) row per named SQL expression."""
    stack_args = ", ".join(f"'{label}', {expr}" for label, expr in key_exprs.items())
    return df.selectExpr(f"stack({len(key_exprs)}, {stack_args}) AS (label, key)")
