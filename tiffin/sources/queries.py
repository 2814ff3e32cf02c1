"""Batch plans for backfilling the largest table of each source system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from tiffin.operators.merge import union_all
from tiffin.sources.batches import (
    BATCH_SIZE,
    compute_high_water_marks,
    batch_by_id,
    batch_pages,
    batch_by_time,
)
from tiffin.sources.folder import SourceFolder
from tiffin.sources.schemas import BONUS_OUTBOX, DELIVERY_PAGES, ORDER_DOCS


def scan_id_cursor(
    spark: SparkSession, source_dir: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Split the loyalty outbox into batches by id, each with its row count and end cursor."""
    return batch_by_id(SourceFolder(spark, source_dir).read(BONUS_OUTBOX), size)


def scan_ts_cursor(
    spark: SparkSession, source_dir: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Split order versions into batches by update time, preserving ties across batch boundaries."""
    return batch_by_time(SourceFolder(spark, source_dir).read(ORDER_DOCS), size)


def page_batch_limit(
    spark: SparkSession, source_dir: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Split the delivery feed into batches of about ``size`` items, keeping pages whole."""
    return batch_pages(SourceFolder(spark, source_dir).read(DELIVERY_PAGES), size)


def batch_high_water_mark(
    spark: SparkSession, source_dir: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Summarize the three batch plans with a row count and end cursor per source and batch.

    For orders, the cursor combines ``last_loaded_ts``, ``last_object_id`` and ``last_loaded_id``.
    """
    marks_by_source = {
        BONUS_OUTBOX: compute_high_water_marks(
            scan_id_cursor(spark, source_dir, size), last_loaded_id=F.max("id")
        ),
        ORDER_DOCS: compute_high_water_marks(
            scan_ts_cursor(spark, source_dir, size),
            last_loaded_id=max_by("seq", "batch_position"),
            last_loaded_ts=F.max("update_ts"),
            last_object_id=max_by("object_id", "batch_position"),
        ),
        DELIVERY_PAGES: compute_high_water_marks(
            page_batch_limit(spark, source_dir, size),
            last_loaded_id=F.max("page_id"),
            last_loaded_offset=expr("max(items_before + item_count)"),
        ),
    }
    return union_all(
        df.selectExpr(f"'{source.name}' AS source_table", "*")
        for source, df in marks_by_source.items()
    )
