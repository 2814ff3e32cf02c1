"""Fail-fast loading of deliveries, for teams that prefer to stop rather than skip invalid items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from tiffin.functions.times import (
    parse_http_date,
    truncate_to_quarter_hour,
    timestamp_literal,
)
from tiffin.plans.detail import candidates
from tiffin.plans.detail.tables import DM_DELIVERIES
from tiffin.storage.scratch import materialize_and_measure
from tiffin.storage.warehouse import Warehouse


def load_deliveries_strictly(
    warehouse: Warehouse, delivery_pages: DataFrame
) -> DataFrame:
    """Load pages in 15-minute batches by fetch time, stopping at the first invalid batch.

    The first batch with an invalid item is marked ``failed``: its invalid items are quarantined and
    none of its items are loaded. Earlier batches are ``committed`` atomically, and the cursor
    advances to the last of them. Later batches are ``blocked`` until the feed is fixed.

    Returns one row per batch from the saved cursor onward. The last committed batch is reprocessed
    because it may have received more pages.
    """
    with warehouse.load(DM_DELIVERIES) as load:
        saved_cursor = load.stored.cursor
        fetched_at = parse_http_date("request_date")
        resume_at = saved_cursor.get("last_committed_batch")
        is_pending = (
            fetched_at >= timestamp_literal(resume_at)
            if resume_at
            else fetched_at.isNotNull()
        )
        items_df = candidates.deliveries(delivery_pages.where(is_pending))
        items_df = load.materialize(
            items_df.withColumn("batch_start", truncate_to_quarter_hour("fetched_at"))
        )

        batches_df, metrics = materialize_and_measure(
            items_df.groupBy("batch_start").agg(
                expr("count_if(item_no = 0) AS pages"),
                count("*").alias("items"),
                count("reason").alias("bad_items"),
            ),
            failed=expr("string(min(if(bad_items > 0, batch_start, NULL)))"),
        )
        failed_batch_start = lit(metrics["failed"]).cast("timestamp_ntz")
        state = (
            when(col("batch_start") > failed_batch_start, "blocked")
            .when(col("batch_start") == failed_batch_start, "failed")
            .otherwise("committed")
        )

        should_quarantine = (state == "failed") & col("reason").isNotNull()
        load.upsert(items_df.where((state == "committed") | should_quarantine))
        last_committed_df = batches_df.where(state == "committed").selectExpr(
            "string(max(batch_start))"
        )
        resume_at = last_committed_df.first()[0] or resume_at
        load.commit(
            {
                **saved_cursor,
                "last_committed_batch": resume_at,
                "failed_batch": metrics["failed"],
            }
        )
    return batches_df.withColumn("state", state)
