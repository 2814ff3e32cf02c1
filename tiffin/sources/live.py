"""A single staging extractor for the three live source systems."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tiffin.sources.documents import DocumentStore
from tiffin.sources.feed_client import Fetch, HttpFeed
from tiffin.sources.paged_feed import read_feed
from tiffin.sources.relational import Database
from tiffin.sources.schemas import (
    DOCUMENT_SOURCES,
    PAGE_SOURCES,
    RELATIONAL_SOURCES,
    Source,
)
from tiffin.storage.snapshot import Cursor

# Maps each source to its upstream table, collection or endpoint name.
REMOTE_NAMES = {
    "bonus_ranks": "ranks",
    "bonus_users": "users",
    "bonus_outbox": "outbox",
    "user_docs": "users",
    "restaurant_docs": "restaurants",
    "order_docs": "orders",
    "courier_pages": "couriers",
    "delivery_pages": "deliveries",
}

# Delivery service pagination. Saved offsets are valid only while these parameters are unchanged.
PAGE_SIZES = {"courier_pages": 50, "delivery_pages": 10}
_FEED_SORT_PARAMETERS = {"sort_field": "_id", "sort_direction": "asc"}
FEED_PARAMETERS = {
    "courier_pages": _FEED_SORT_PARAMETERS,
    "delivery_pages": {**_FEED_SORT_PARAMETERS, "from": "2023-07-30 00:00:00"},
}


@dataclass(frozen=True)
class LiveSources:
    """Extracts incrementally from the loyalty database, order store and feeds."""

    spark: SparkSession
    loyalty: Database
    orders: DocumentStore
    feeds: Mapping[str, Fetch]
    feed_connections: int = 8
    remote_names: Mapping[str, str] = field(default_factory=REMOTE_NAMES.copy)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> LiveSources:
        """Load connection settings from a TOML file, expanding ``${NAME}`` environment variables."""
        with open(path, "rb") as file:
            settings = _expand_env_vars(tomllib.load(file))
        remote_names = {**REMOTE_NAMES, **settings.get("names", {})}
        feed_settings = dict(settings["deliveries"])
        base_url = feed_settings.pop("url").rstrip("/")
        connections = feed_settings.pop("connections", 8)
        feeds = {
            source.name: HttpFeed(
                f"{base_url}/{remote_names[source.name]}",
                parameters=FEED_PARAMETERS[source.name],
                **feed_settings,
            )
            for source in PAGE_SOURCES
        }
        loyalty = Database(**settings["loyalty"])
        orders = DocumentStore(**settings["orders"])
        return cls(spark, loyalty, orders, feeds, connections, remote_names)

    def extract(self, source: Source, cursor: Cursor) -> DataFrame:
        """Read the source's rows after a staging cursor, in parallel on the executors."""
        remote_name = self.remote_names[source.name]
        if source in RELATIONAL_SOURCES:
            last_id = cursor["last_loaded_id"]
            return self.loyalty.rows_after(
                self.spark, remote_name, source.schema, last_id
            )
        if source in DOCUMENT_SOURCES:
            return self.orders.versions_since(
                self.spark,
                remote_name,
                source,
                cursor["last_loaded_ts"],
                cursor["last_seq"],
            )
        offset = cursor["last_loaded_offset"]
        pages_df, _ = read_feed(
            self.spark,
            self.feeds[source.name],
            PAGE_SIZES[source.name],
            offset,
            self.feed_connections,
        )
        page_id_expr = f"page_offset - {offset}L + {cursor['last_page_id'] + 1}L AS id"
        return pages_df.selectExpr(
            page_id_expr, "request_id", "request_date", "response"
        )


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return Template(value).substitute(os.environ) if isinstance(value, str) else value
