"""Streaming order metrics and overdue order detection, exact even with late-arriving data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.times import truncate_to_quarter_hour
from tiffin.operators.joins import lookup
from tiffin.operators.merge import union_all
from tiffin.sources.records import CANCELLED, CLOSED, IS_FINISHED
from tiffin.sources.schemas import ORDER_DOCS
from tiffin.storage.partitioning import MonthPartitioning
from tiffin.storage.scratch import materialize_and_measure
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.runner import LandingZone, MicroBatch, start_stream

# All distinct updates received so far, used to deduplicate across micro-batches.
ORDER_UPDATES = Table(
    "live",
    "order_updates",
    {"object_id": "string", "update_ts": "timestamp_ntz", "final_status": "string"},
    key=("object_id", "update_ts", "final_status"),
    has_surrogate=False,
    nullable=("final_status",),
    partitioning=MonthPartitioning("update_ts"),
)

ORDER_WINDOWS = Table(
    "live",
    "order_windows",
    {
        "window_start": "timestamp_ntz",
        **dict.fromkeys(
            ("updates", "orders", "closed_orders", "cancelled_orders"), "bigint"
        ),
    },
    key=("window_start",),
    has_surrogate=False,
    partitioning=MonthPartitioning("window_start"),
)

# The state column is null if the order finished on time or its deadline has not passed yet.
WATCHED_ORDERS = Table(
    "live",
    "watched_orders",
    {
        "order_key": "string",
        "placed_ts": "timestamp_ntz",
        "finished_ts": "timestamp_ntz",
        "state": "string",
    },
    key=("order_key",),
    has_surrogate=False,
    nullable=("finished_ts", "state"),
    partitioning=MonthPartitioning("placed_ts"),
)


def keep_order_windows(
    warehouse: Warehouse, landing: LandingZone, every: str | None = None
) -> StreamingQuery:
    """Count distinct updates, orders, closures and cancellations per 15-minute window.

    Streaming aggregations do not support distinct counts, and their state could never expire here.
    Instead, deduplicated updates are stored in a table, and windows with new updates are recomputed
    from it.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.load_once(
            warehouse, ORDER_UPDATES, lambda load: load.upsert(batch.rows.distinct())
        )
        _recompute_window_counts(warehouse)

    timestamped_df = landing.stream(ORDER_DOCS).where("update_ts IS NOT NULL")
    updates_df = timestamped_df.select(*ORDER_UPDATES.columns)
    return start_stream(updates_df, warehouse, ORDER_WINDOWS.name, process_batch, every)


def watch_overdue_orders(
    warehouse: Warehouse,
    landing: LandingZone,
    every: str | None = None,
    allowed: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Flag the orders that are not finished within the ``allowed`` time of being placed.

    Deadlines are checked against the stream's maximum event time (``update_ts``), so orders that
    receive no further updates are also flagged as it advances. A late-arriving version that shows
    an order finished on time clears the flag, so the streaming state never expires. It is stored in
    RocksDB by default.
    """
    order_progress_df = (
        landing.stream(ORDER_DOCS)
        .where("update_ts IS NOT NULL")
        .groupBy(col("object_id").alias("order_key"))
        .agg(
            F.min("order_date").alias("placed_ts"),
            expr(f"min(if({IS_FINISHED}, update_ts, NULL)) AS finished_ts"),
            F.max("update_ts").alias("last_ts"),
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        _update_watched_orders(warehouse, batch.rows, allowed)

    return start_stream(
        order_progress_df, warehouse, WATCHED_ORDERS.name, process_batch, every
    )


def overdue_orders(warehouse: Warehouse) -> DataFrame:
    """Return the overdue orders, whose ``state`` is ``finished_late`` or ``still_open``."""
    watched_df = warehouse.read(WATCHED_ORDERS).rows()
    return watched_df.where("state IS NOT NULL").select(*WATCHED_ORDERS.columns)


def _recompute_window_counts(warehouse: Warehouse) -> None:
    with warehouse.load(ORDER_WINDOWS) as load:
        updates = warehouse.read(ORDER_UPDATES)
        last_load_no = load.stored.cursor.get(ORDER_UPDATES.name, 0)
        if not (months := updates.partitions(changed_since=last_load_no)):
            return
        window_start = truncate_to_quarter_hour("update_ts").alias("window_start")
        changed_windows_df = (
            updates.changed_since(last_load_no).select(window_start).distinct()
        )
        per_order_df = (
            lookup(
                updates.rows(months).select("*", window_start),
                changed_windows_df,
                "window_start",
                "left_semi",
            )
            .groupBy("window_start", "object_id")
            .agg(
                count("*").alias("updates"),
                bool_or(col("final_status") == CLOSED).alias("closed"),
                bool_or(col("final_status") == CANCELLED).alias("cancelled"),
            )
        )
        load.upsert(
            per_order_df.groupBy("window_start").agg(
                F.sum("updates").alias("updates"),
                count("*").alias("orders"),
                count_if("closed").alias("closed_orders"),
                count_if("cancelled").alias("cancelled_orders"),
            )
        )
        load.commit({ORDER_UPDATES.name: updates.number})


def _update_watched_orders(
    warehouse: Warehouse, changed_df: DataFrame, allowed: timedelta
) -> None:
    with warehouse.load(WATCHED_ORDERS) as load:
        previous_max_event_time = lit(load.stored.cursor.get("clock")).cast(
            "timestamp_ntz"
        )
        changed_df, cursor = materialize_and_measure(
            changed_df,
            load.temporary_path(),
            clock=greatest(F.max("last_ts"), previous_max_event_time).cast("string"),
        )
        max_event_time = lit(cursor["clock"]).cast("timestamp_ntz")

        deadline = expr(f"placed_ts + INTERVAL {int(allowed.total_seconds())} SECONDS")
        is_finished_late = col("finished_ts") > deadline
        is_timed_out = isnull("finished_ts") & (max_event_time > deadline)
        timed_out_df = load.stored.rows().where(isnull("state") & is_timed_out)
        orders_df = union_all(
            [changed_df, timed_out_df.join(changed_df, "order_key", "left_anti")]
        )
        state = when(is_finished_late, "finished_late").when(is_timed_out, "still_open")
        load.upsert(orders_df.where(deadline.isNotNull()).withColumn("state", state))
        load.commit(cursor)
