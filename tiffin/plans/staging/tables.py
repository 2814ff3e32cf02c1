"""Staging table definitions, one per source."""

from __future__ import annotations

from tiffin.operators.rules import Rule
from tiffin.sources import schemas
from tiffin.storage.partitioning import LoadPartitioning
from tiffin.storage.table import Table


def _replica_table(
    name: str, sql_name: str, columns: dict[str, str], *checks: Rule
) -> Table:
    return Table(
        "staging",
        name,
        {"id": "bigint", **columns},
        key=("id",),
        has_surrogate=False,
        checks=checks,
        partitioning=LoadPartitioning("id"),
        arrival="id",
        sql_name=sql_name,
    )


def _document_table(name: str, sql_name: str) -> Table:
    return Table(
        "staging",
        name,
        {
            "object_id": "string",
            "object_value": "string",
            "update_ts": "timestamp_ntz",
            "seq": "bigint",
        },
        key=("object_id",),
        version=("update_ts", "seq"),
        arrival="seq",
        sql_name=sql_name,
    )


def _page_table(name: str, sql_name: str) -> Table:
    return Table(
        "staging",
        name,
        {
            "body_digest": "string",
            "first_page_id": "bigint",
            "last_page_id": "bigint",
            "request_id": "string",
            "request_date": "timestamp_ntz",
            "item_count": "int",
            "response": "string",
        },
        key=("body_digest",),
        write_once=("first_page_id",),
        nullable=("request_date",),
        arrival="last_page_id",
        sql_name=sql_name,
    )


STG_BONUS_RANKS = _replica_table(
    "stg_bonus_ranks",
    "stg.bonussystem_ranks",
    {
        "name": "string",
        "bonus_percent": "decimal(19,5)",
        "min_payment_threshold": "decimal(19,5)",
    },
    Rule("char_length(name) <= 2048", "name is longer than 2048 characters"),
)
STG_BONUS_USERS = _replica_table(
    "stg_bonus_users", "stg.bonussystem_users", {"order_user_id": "string"}
)
STG_BONUS_EVENTS = _replica_table(
    "stg_bonus_events",
    "stg.bonussystem_events",
    {"event_ts": "timestamp_ntz", "event_type": "string", "event_value": "string"},
)
STG_USERS = _document_table("stg_users", "stg.ordersystem_users")
STG_RESTAURANTS = _document_table("stg_restaurants", "stg.ordersystem_restaurants")
STG_ORDERS = _document_table("stg_orders", "stg.ordersystem_orders")
STG_COURIERS = _page_table("stg_couriers", "stg.deliverysystem_couriers")
STG_DELIVERIES = _page_table("stg_deliveries", "stg.deliverysystem_deliveries")

STAGING_TABLES = {
    schemas.BONUS_RANKS: STG_BONUS_RANKS,
    schemas.BONUS_USERS: STG_BONUS_USERS,
    schemas.BONUS_OUTBOX: STG_BONUS_EVENTS,
    schemas.USER_DOCS: STG_USERS,
    schemas.RESTAURANT_DOCS: STG_RESTAURANTS,
    schemas.ORDER_DOCS: STG_ORDERS,
    schemas.COURIER_PAGES: STG_COURIERS,
    schemas.DELIVERY_PAGES: STG_DELIVERIES,
}
