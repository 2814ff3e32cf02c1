"""Streaming replication of individual sources into warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, to_date
from pyspark.sql.streaming import StreamingQuery

from tiffin.plans.staging.loads import replicate
from tiffin.plans.staging.tables import STG_BONUS_EVENTS
from tiffin.sources.records import filter_history_window, flatten_order_versions
from tiffin.sources.schemas import BONUS_OUTBOX, ORDER_DOCS
from tiffin.storage.partitioning import MonthPartitioning
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.runner import LandingZone, MicroBatch, start_stream

CURRENT_ORDERS = Table(
    "replicas",
    "current_orders",
    {
        "order_key": "string",
        "final_status": "string",
        "order_date": "timestamp_ntz",
        "restaurant_id": "string",
        "user_id": "string",
        "update_ts": "timestamp_ntz",
        "seq": "bigint",
    },
    key=("order_key",),
    version=("update_ts", "seq"),
    has_surrogate=False,
    nullable=("final_status", "order_date", "restaurant_id", "user_id"),
    partitioning=MonthPartitioning("update_ts"),
)


def stage_outbox(
    warehouse: Warehouse, landing: LandingZone, every: str | None = None
) -> StreamingQuery:
    """Stream the loyalty outbox into staging, storing or quarantining each event exactly once."""

    def process_batch(batch: MicroBatch) -> None:
        batch.load_once(
            warehouse, STG_BONUS_EVENTS, lambda load: replicate(load, batch.rows)
        )

    events_df = landing.stream(BONUS_OUTBOX)
    return start_stream(
        events_df, warehouse, STG_BONUS_EVENTS.name, process_batch, every
    )


def staged_events_by_day(warehouse: Warehouse) -> DataFrame:
    """Return staged outbox control totals per day and event type, for source reconciliation."""
    return (
        warehouse.read(STG_BONUS_EVENTS)
        .rows()
        .groupBy(to_date("event_ts").alias("event_date"), "event_type")
        .agg(
            count("*").alias("events"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.sum(octet_length("event_value")).alias("payload_bytes"),
        )
    )


def keep_current_orders(
    warehouse: Warehouse, landing: LandingZone, every: str | None = None
) -> StreamingQuery:
    """Upsert each order's latest version. A late-arriving older version never overwrites it."""

    def process_batch(batch: MicroBatch) -> None:
        batch.load_once(warehouse, CURRENT_ORDERS, lambda load: load.upsert(batch.rows))

    versions_df = flatten_order_versions(
        filter_history_window(landing.stream(ORDER_DOCS))
    )
    return start_stream(
        versions_df, warehouse, CURRENT_ORDERS.name, process_batch, every
    )
