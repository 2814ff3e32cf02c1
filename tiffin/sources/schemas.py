"""Schemas of the eight source tables.

The loyalty database provides relational rows. The order system provides logs of document versions,
with ``seq`` recording arrival order. The delivery service provides logs of HTTP responses.
"""

from __future__ import annotations

from dataclasses import dataclass

from tiffin.functions.money import MONEY_TYPE

# Documents last updated at or before this timestamp predate the warehouse and are never loaded.
HISTORY_START = "2022-01-01 00:00:00"

# Maps column names to the order system's document keys, where they differ.
DOCUMENT_KEYS = {"object_id": "_id", "order_date": "date", "order_user": "user"}


@dataclass(frozen=True)
class Source:
    """A source table definition.

    Attributes:
        schema: the table schema as a DDL string.
        arrival: the monotonically increasing column that records arrival order.
        clock: the column that records when a row became available, if any.
    """

    name: str
    schema: str
    arrival: str = "id"
    clock: str | None = None


def _document_source(name: str, fields_ddl: str) -> Source:
    schema = f"seq bigint, object_id string, {fields_ddl}, update_ts timestamp_ntz"
    return Source(name, schema, arrival="seq", clock="update_ts")


def _page_source(name: str) -> Source:
    schema = "id bigint, request_id string, request_date string, response string"
    return Source(name, schema, clock="request_date")


BONUS_RANKS = Source(
    "bonus_ranks",
    "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)",
)
BONUS_USERS = Source("bonus_users", "id bigint, order_user_id string")
BONUS_OUTBOX = Source(
    "bonus_outbox",
    "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    clock="event_ts",
)
USER_DOCS = _document_source("user_docs", "name string, login string")
RESTAURANT_DOCS = _document_source(
    "restaurant_docs",
    f"name string, menu array<struct<_id: string, name: string, price: {MONEY_TYPE}>>",
)
ORDER_DOCS = _document_source(
    "order_docs",
    "order_date timestamp_ntz, final_status string, "
    "restaurant struct<id: string>, order_user struct<id: string>",
)
COURIER_PAGES = _page_source("courier_pages")
DELIVERY_PAGES = _page_source("delivery_pages")

RELATIONAL_SOURCES = (BONUS_RANKS, BONUS_USERS, BONUS_OUTBOX)
DOCUMENT_SOURCES = (USER_DOCS, RESTAURANT_DOCS, ORDER_DOCS)
PAGE_SOURCES = (COURIER_PAGES, DELIVERY_PAGES)
ALL_SOURCES = RELATIONAL_SOURCES + DOCUMENT_SOURCES + PAGE_SOURCES
