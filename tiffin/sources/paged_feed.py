"""Parallel reader for offset-paginated feeds of unknown length."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.functions.json_values import Reader
from tiffin.operators.json_rows import extract_typed_fields
from tiffin.operators.merge import union_all
from tiffin.sources.feed_client import PAGE_SCHEMA, Fetch, fetch_ranges
from tiffin.sources.records import with_items
from tiffin.storage.partitioning import LoadPartitioning
from tiffin.storage.scratch import materialize_and_measure
from tiffin.storage.snapshot import Snapshot
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

_MAX_DEFAULT_CONNECTIONS = 64
_PAGES_PER_RANGE = 32
_INITIAL_RANGES_PER_TASK = 8
_MAX_RANGES_PER_TASK = 1024


def read_feed(
    spark: SparkSession,
    fetch: Fetch,
    page_size: int,
    start_offset: int = 0,
    connections: int | None = None,
) -> tuple[DataFrame, int]:
    """Fetch all pages from ``start_offset`` and return them with the offset to resume from.

    Executors fetch batches of offset ranges, with ``connections`` concurrent requests, until a task
    gets an empty page. Each task reads a contiguous section of the feed and makes at most one
    request past the end of the feed. Batches double in size up to a cap, and each is materialized
    before use, so losing an executor retries only that executor's requests.

    The feed may grow during the read. Pages after the earliest empty page would leave a gap, so
    they are deferred to the next read.
    """
    num_tasks = connections or min(
        spark.sparkContext.defaultParallelism, _MAX_DEFAULT_CONNECTIONS
    )
    range_size = page_size * _PAGES_PER_RANGE
    fetch_partition = partial(fetch_ranges, fetch, page_size, range_size)

    batch_dfs = []
    ranges_per_task = _INITIAL_RANGES_PER_TASK
    end_offset = None
    while end_offset is None:
        next_start = start_offset + range_size * ranges_per_task * num_tasks
        offsets_df = spark.range(start_offset, next_start, range_size, num_tasks)
        batch_df, metrics = materialize_and_measure(
            offsets_df.mapInArrow(fetch_partition, from_arrow_schema(PAGE_SCHEMA)),
            end=expr("min(if(item_count = 0, page_offset, NULL))"),
        )
        batch_dfs.append(batch_df)
        start_offset = next_start
        end_offset = metrics["end"]
        ranges_per_task = min(2 * ranges_per_task, _MAX_RANGES_PER_TASK)
    return union_all(batch_dfs).where(col("page_offset") < end_offset), end_offset


def define_feed_table(name: str) -> Table:
    """Define a replica table for a feed's pages, keyed by offset."""
    schema = from_arrow_schema(PAGE_SCHEMA)
    columns = {column.name: column.dataType.simpleString() for column in schema}
    return Table(
        "replicas",
        name,
        columns,
        key=("page_offset",),
        has_surrogate=False,
        nullable=("request_date",),
        partitioning=LoadPartitioning("page_offset"),
    )


def copy_feed(
    warehouse: Warehouse,
    table: Table,
    fetch: Fetch,
    page_size: int,
    start_offset: int = 0,
) -> Snapshot:
    """Upsert new pages into a feed's replica. ``start_offset`` applies until an offset is saved."""
    with warehouse.load(table) as load:
        offset = load.stored.cursor.get("last_loaded_offset", start_offset)
        pages_df, next_offset = read_feed(warehouse.spark, fetch, page_size, offset)
        if next_offset == offset:
            return load.stored
        load.upsert(pages_df)
        return load.commit({"last_loaded_offset": next_offset})


def parse_items_with_offsets(
    pages_df: DataFrame, fields: Mapping[str, Reader]
) -> DataFrame:
    """Parse fetched pages into typed items with their item, page and next-page offsets."""
    items_df = with_items(pages_df, fields).selectExpr(
        "page_offset", "item_count", "posexplode(items) AS (item_no, raw)"
    )
    return extract_typed_fields(items_df, "raw", fields).selectExpr(
        "page_offset + item_no AS item_offset",
        "page_offset",
        "page_offset + item_count AS next_offset",
        *fields,
    )
