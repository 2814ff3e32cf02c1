"""Table definitions for the detail layer.

``*_id`` and ``order_key`` are natural keys from the source systems. ``*_ref`` is a foreign key to
another table's surrogate ``id``. Each row is versioned by the position of its source record, so an
older record never overwrites a newer one, regardless of arrival order.

Surrogate keys increase in arrival order, so each id range covers a period of time and rows never
move between partitions. Delivery links and sales use the same id ranges as their orders.
"""

from __future__ import annotations

from dataclasses import replace

from tiffin.functions.money import MONEY_TYPE
from tiffin.operators.rules import Rule, between, non_negative_rules
from tiffin.storage.partitioning import IdRangePartitioning, MonthPartitioning
from tiffin.storage.table import Table

# Valid order years, the rating scale, and the sentinel end of an open-ended validity period.
FIRST_YEAR, LAST_YEAR = 2022, 2499
LOWEST_RATE, HIGHEST_RATE = 1, 5
OPEN_END_TIMESTAMP = "2099-12-31 00:00:00"

LINE_MEASURES = {
    "count": "int",
    "price": MONEY_TYPE,
    "total_sum": MONEY_TYPE,
    "bonus_payment": MONEY_TYPE,
    "bonus_grant": MONEY_TYPE,
}
ORDER_SUMS = dict.fromkeys(
    ("total_sum", "bonus_payment", "bonus_grant"), "decimal(24,2)"
)

_DOCUMENT_VERSION_COLUMNS = {"update_ts": "timestamp_ntz", "seq": "bigint"}
_MENU_VERSION_COLUMNS = {**_DOCUMENT_VERSION_COLUMNS, "item_no": "int"}
_ITEM_VERSION_COLUMNS = {"page_id": "bigint", "item_no": "int"}
_LINE_VERSION_COLUMNS = {"event_id": "bigint", "line_no": "int"}
_VALIDITY_COLUMNS = {"active_from": "timestamp_ntz", "active_to": "timestamp_ntz"}


def year_range_rule(column: str) -> Rule:
    """Return a rule requiring a date or timestamp column to be within the supported years."""
    return between(f"year({column})", FIRST_YEAR, LAST_YEAR)


DM_USERS = Table(
    "detail",
    "dm_users",
    {
        "user_id": "string",
        "user_name": "string",
        "user_login": "string",
        **_DOCUMENT_VERSION_COLUMNS,
    },
    key=("user_id",),
    arrival="seq",
    sql_name="dds.dm_users",
    version=tuple(_DOCUMENT_VERSION_COLUMNS),
)

DM_RESTAURANTS = Table(
    "detail",
    "dm_restaurants",
    {
        "restaurant_id": "string",
        "restaurant_name": "string",
        **_VALIDITY_COLUMNS,
        **_DOCUMENT_VERSION_COLUMNS,
    },
    key=("restaurant_id",),
    arrival="seq",
    sql_name="dds.dm_restaurants",
    version=tuple(_DOCUMENT_VERSION_COLUMNS),
)

DM_TIMESTAMPS = Table(
    "detail",
    "dm_timestamps",
    {
        "ts": "timestamp_ntz",
        "year": "smallint",
        "month": "smallint",
        "day": "smallint",
        "date": "date",
        "time": "string",
    },
    key=("ts",),
    arrival="seq",
    sql_name="dds.dm_timestamps",
    grows_with_facts=True,
    checks=(
        between("year", FIRST_YEAR, LAST_YEAR),
        between("month", 1, 12),
        between("day", 1, 31),
    ),
)

DM_COURIERS = Table(
    "detail",
    "dm_couriers",
    {"courier_id": "string", "courier_name": "string", **_ITEM_VERSION_COLUMNS},
    key=("courier_id",),
    arrival="page_id",
    sql_name="dds.dm_couriers",
    version=tuple(_ITEM_VERSION_COLUMNS),
)

DM_DELIVERIES = Table(
    "detail",
    "dm_deliveries",
    {
        "delivery_id": "string",
        "delivery_ts": "timestamp_ntz",
        "rate": "int",
        "sum": MONEY_TYPE,
        "tip_sum": MONEY_TYPE,
        "address": "string",
        **_ITEM_VERSION_COLUMNS,
    },
    key=("delivery_id",),
    arrival="page_id",
    sql_name="dds.dm_deliveries",
    grows_with_facts=True,
    version=tuple(_ITEM_VERSION_COLUMNS),
    checks=(
        between("rate", LOWEST_RATE, HIGHEST_RATE),
        *non_negative_rules("sum", "tip_sum"),
    ),
)

DM_PRODUCTS = Table(
    "detail",
    "dm_products",
    {
        "restaurant_ref": "bigint",
        "product_id": "string",
        "product_name": "string",
        "product_price": MONEY_TYPE,
        **_VALIDITY_COLUMNS,
        **_MENU_VERSION_COLUMNS,
    },
    key=("restaurant_ref", "product_id"),
    arrival="seq",
    sql_name="dds.dm_products",
    version=tuple(_MENU_VERSION_COLUMNS),
    checks=non_negative_rules("product_price"),
    references={"restaurant_ref": DM_RESTAURANTS},
)

DM_ORDERS = Table(
    "detail",
    "dm_orders",
    {
        "order_key": "string",
        "order_status": "string",
        "user_ref": "bigint",
        "restaurant_ref": "bigint",
        "timestamp_ref": "bigint",
        **_DOCUMENT_VERSION_COLUMNS,
    },
    key=("order_key",),
    arrival="seq",
    sql_name="dds.dm_orders",
    grows_with_facts=True,
    version=tuple(_DOCUMENT_VERSION_COLUMNS),
    references={
        "user_ref": DM_USERS,
        "restaurant_ref": DM_RESTAURANTS,
        "timestamp_ref": DM_TIMESTAMPS,
    },
)

DELIVERY_LINKS = Table(
    "detail",
    "delivery_links",
    {
        "order_ref": "bigint",
        "delivery_ref": "bigint",
        "courier_ref": "bigint",
        **_ITEM_VERSION_COLUMNS,
    },
    key=("order_ref",),
    partitioning=IdRangePartitioning("order_ref"),
    arrival="page_id",
    sql_name="dds.fct_orders_delivery",
    grows_with_facts=True,
    version=tuple(_ITEM_VERSION_COLUMNS),
    references={
        "order_ref": DM_ORDERS,
        "delivery_ref": DM_DELIVERIES,
        "courier_ref": DM_COURIERS,
    },
)

# Legacy schema of the sales fact table, from before the delivery feed was added.
LEGACY_PRODUCT_SALES = Table(
    "detail",
    "fct_product_sales",
    {
        "order_ref": "bigint",
        "product_ref": "bigint",
        **LINE_MEASURES,
        **_LINE_VERSION_COLUMNS,
    },
    key=("order_ref", "product_ref"),
    partitioning=IdRangePartitioning("order_ref"),
    arrival="event_id",
    sql_name="dds.fct_product_sales",
    version=tuple(_LINE_VERSION_COLUMNS),
    checks=non_negative_rules(*LINE_MEASURES),
    references={"order_ref": DM_ORDERS, "product_ref": DM_PRODUCTS},
)

# The delivery and courier foreign keys can be null only for sales migrated from the legacy schema.
LINK_REFERENCES = {"delivery_ref": DM_DELIVERIES, "courier_ref": DM_COURIERS}
FCT_PRODUCT_SALES = replace(
    LEGACY_PRODUCT_SALES,
    columns={
        **LEGACY_PRODUCT_SALES.columns,
        **dict.fromkeys(LINK_REFERENCES, "bigint"),
    },
    nullable=tuple(LINK_REFERENCES),
    references={**LEGACY_PRODUCT_SALES.references, **LINK_REFERENCES},
)

# Sales aggregated per order and joined to their dimensions. All marts aggregate this table.
FCT_ORDER_TOTALS = Table(
    "detail",
    "fct_order_totals",
    {
        "order_key": "string",
        "order_status": "string",
        "user_id": "string",
        "restaurant_id": "string",
        "order_ts": "timestamp_ntz",
        "courier_id": "string",
        "rate": "int",
        "tip_sum": MONEY_TYPE,
        "lines": "bigint",
        **ORDER_SUMS,
    },
    key=("order_key",),
    has_surrogate=False,
    nullable=("courier_id", "rate", "tip_sum"),
    partitioning=MonthPartitioning("order_ts"),
)

STAR_TABLES = (
    DM_USERS,
    DM_RESTAURANTS,
    DM_TIMESTAMPS,
    DM_COURIERS,
    DM_DELIVERIES,
    DM_PRODUCTS,
    DM_ORDERS,
    FCT_PRODUCT_SALES,
)
DETAIL_TABLES = (*STAR_TABLES, DELIVERY_LINKS, FCT_ORDER_TOTALS)
