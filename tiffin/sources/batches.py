"""Split a backlog into ordered batches, each with the cursor to save once it is loaded.

Batch plans allow a backfill to run in bounded steps. Each plan is computed for the whole backlog in
one distributed pass, rather than by reading batches sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tiffin.functions.times import timestamp_literal
from tiffin.operators.ordered import build_ordered_frame, with_position
from tiffin.sources.records import filter_history_window, parse_pages

BATCH_SIZE = 10_000


class VersionCursor(NamedTuple):
    """The last document version read. ``object_id`` and ``seq`` break timestamp ties."""

    update_ts: datetime | str
    object_id: str
    seq: int


def get_first_batch(
    df: DataFrame, arrival_col: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Return all rows with the ``size`` lowest distinct values of ``arrival_col``.

    Only those values are gathered in a single task. The rows themselves are still read in parallel.
    """
    lowest_df = df.select(arrival_col).distinct().orderBy(arrival_col).limit(size)
    return df.where(
        col(arrival_col) <= lit(lowest_df.agg(F.max(arrival_col)).first()[0])
    )


def batch_by_id(df: DataFrame, size: int = BATCH_SIZE, cursor: int = -1) -> DataFrame:
    """Assign each id above the cursor to a batch, with its row count and start and end cursors."""
    batched_df = _assign_batches(
        df.select("id").where(col("id") > cursor), ["id"], size
    )
    marks_df = compute_high_water_marks(batched_df, last_loaded_id=F.max("id"))
    previous_df = marks_df.selectExpr(
        "batch_no + 1 AS batch_no", "last_loaded_id AS cursor_before"
    )
    return batched_df.join(
        marks_df.join(previous_df, "batch_no", "left"), "batch_no"
    ).select(
        "id",
        "batch_no",
        "batch_position",
        col("batch_rows").cast("int"),
        coalesce("cursor_before", lit(cursor)).alias("cursor_before"),
        "last_loaded_id",
    )


def compute_high_water_marks(batched_df: DataFrame, **cursor_aggs: Column) -> DataFrame:
    """Compute each batch's row count and the aggregates that form its end cursor."""
    cursor_cols = (expr.alias(name) for name, expr in cursor_aggs.items())
    return batched_df.groupBy("batch_no").agg(
        count("*").alias("batch_rows"), *cursor_cols
    )


def batch_by_time(
    documents_df: DataFrame, size: int = BATCH_SIZE, cursor: VersionCursor | None = None
) -> DataFrame:
    """Assign each version after the cursor to a batch, and flag the last row of each batch.

    That row's timestamp, id and seq form the next cursor, so versions with the same timestamp can
    span a batch boundary without being skipped or read twice.
    """
    sort_cols = VersionCursor._fields
    versions_df = filter_history_window(documents_df).select(*sort_cols)
    if cursor:
        cursor_values = (
            timestamp_literal(cursor.update_ts),
            lit(cursor.object_id),
            lit(cursor.seq),
        )
        cursor_cols = (
            value.alias(name)
            for name, value in zip(sort_cols, cursor_values, strict=True)
        )
        versions_df = versions_df.where(struct(*sort_cols) > struct(*cursor_cols))
    batched_df = _assign_batches(versions_df.distinct(), sort_cols, size)
    is_last_row = col("position") == batched_df.agg(F.max("position")).scalar()
    is_batch_end = (col("batch_position") == size) | is_last_row
    return batched_df.select(
        "seq",
        "object_id",
        "update_ts",
        "batch_no",
        "batch_position",
        is_batch_end.alias("ends_batch"),
    )


def batch_pages(pages_df: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Assign whole pages to batches of about ``size`` items, by the offset of their first item."""
    counts_df = parse_pages(pages_df).selectExpr(
        "id AS page_id", "array_size(items) AS item_count"
    )
    batch_window = Window.partitionBy("batch_no")
    return (
        build_ordered_frame(counts_df.where("item_count > 0"), by=["page_id"])
        .sum_before(items_before=col("item_count"))
        .rows()
        .selectExpr(
            "page_id",
            "item_count",
            "items_before",
            f"items_before DIV {size} + 1 AS batch_no",
        )
        .withColumn("batch_items", F.sum("item_count").over(batch_window))
        .withColumn("last_loaded_id", F.max("page_id").over(batch_window))
    )


def _assign_batches(df: DataFrame, sort_cols: Sequence[str], size: int) -> DataFrame:
    return with_position(df, sort_cols, "position").selectExpr(
        "*",
        f"position DIV {size} + 1 AS batch_no",
        f"int(position % {size}) + 1 AS batch_position",
    )
