"""Streaming courier ratings, tips and payout tiers, computed from the delivery feed only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE
from tiffin.functions.tariff import STANDARD_TARIFF
from tiffin.functions.times import month_start
from tiffin.plans.detail import candidates
from tiffin.sources.schemas import DELIVERY_PAGES
from tiffin.storage.partitioning import MonthPartitioning
from tiffin.storage.summaries import Summary
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.runner import LandingZone, MicroBatch, start_stream

RATED_DELIVERIES = Table(
    "live",
    "rated_deliveries",
    {
        "delivery_id": "string",
        "courier_id": "string",
        "delivery_ts": "timestamp_ntz",
        "rate": "int",
        "tip_sum": MONEY_TYPE,
        "page_id": "bigint",
        "item_no": "int",
    },
    key=("delivery_id",),
    version=("page_id", "item_no"),
    has_surrogate=False,
    nullable=("courier_id",),
    partitioning=MonthPartitioning("delivery_ts"),
    arrival="page_id",
)

COURIER_RATINGS = Table(
    "live",
    "courier_ratings",
    {
        "courier_id": "string",
        "month_start": "date",
        "deliveries": "bigint",
        "rate_avg": "double",
        "tips_sum": MONEY_TOTAL_TYPE,
        "payout_percent": "int",
    },
    key=("courier_id", "month_start"),
    has_surrogate=False,
    partitioning=MonthPartitioning("month_start"),
)


def keep_courier_ratings(
    warehouse: Warehouse, landing: LandingZone, every: str | None = None
) -> StreamingQuery:
    """Maintain rating, tip and payout metrics per courier and delivery month.

    Only the latest valid record of each delivery counts. When a newer record replaces it, the
    aggregates for both the old and the new courier and month are recomputed.
    """
    ratings_summary = Summary(
        COURIER_RATINGS, RATED_DELIVERIES, _aggregate_monthly_ratings
    )

    def process_batch(batch: MicroBatch) -> None:
        deliveries_df = candidates.deliveries(batch.rows)
        batch.load_once(
            warehouse, RATED_DELIVERIES, lambda load: load.upsert(deliveries_df)
        )
        ratings_summary.refresh(warehouse)

    pages_df = landing.stream(DELIVERY_PAGES)
    return start_stream(pages_df, warehouse, COURIER_RATINGS.name, process_batch, every)


def _aggregate_monthly_ratings(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.where("courier_id IS NOT NULL")
        .groupBy("courier_id", month_start("delivery_ts").alias("month_start"))
        .agg(
            count("*").alias("deliveries"),
            F.sum("rate").alias("rate_sum"),
            F.sum("tip_sum").alias("tips_sum"),
        )
        .withColumn("rate_avg", expr("rate_sum / deliveries"))
        .withColumn("payout_percent", STANDARD_TARIFF.percent("rate_sum", "deliveries"))
    )
