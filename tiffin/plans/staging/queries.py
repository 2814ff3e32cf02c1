"""Standalone staging loads.

Each takes the folder of source exports, loads new records, and returns the stored table. If
``warehouse_dir`` is not given, a new warehouse is created in scratch space.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiffin.defaults import YEAR_START
from tiffin.plans.staging.loads import DataFrameExtractor, load_staging, stage
from tiffin.plans.staging.status import count_rows_per_source, get_staging_status
from tiffin.sources import schemas
from tiffin.sources.folder import SourceFolder
from tiffin.sources.schemas import Source
from tiffin.storage.warehouse import Warehouse

_DOCUMENT_COLUMNS = ("id", "object_id", "object_value", "update_ts")
_PAGE_COLUMNS = (
    "first_page_id",
    "last_page_id",
    "request_id",
    "request_date",
    "item_count",
    "response",
)


def stg_bonus_ranks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally replicate the loyalty ranks by id."""
    return _stage_and_read(spark, source_dir, warehouse_dir, schemas.BONUS_RANKS)


def stg_bonus_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally replicate the mapping of loyalty members to order-system users by id."""
    return _stage_and_read(spark, source_dir, warehouse_dir, schemas.BONUS_USERS)


def stg_bonus_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally replicate the loyalty outbox by id, leaving payloads unchanged."""
    return _stage_and_read(spark, source_dir, warehouse_dir, schemas.BONUS_OUTBOX)


def stg_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the latest version of each user document as canonical JSON."""
    return _stage_and_read(spark, source_dir, warehouse_dir, schemas.USER_DOCS).select(
        *_DOCUMENT_COLUMNS
    )


def stg_restaurants(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the latest version of each restaurant document, with its menu, as canonical JSON."""
    staged = _stage_and_read(spark, source_dir, warehouse_dir, schemas.RESTAURANT_DOCS)
    return staged.select(*_DOCUMENT_COLUMNS)


def stg_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the latest version of each order document, regardless of status, as canonical JSON."""
    return _stage_and_read(spark, source_dir, warehouse_dir, schemas.ORDER_DOCS).select(
        *_DOCUMENT_COLUMNS
    )


def stg_deliveries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the delivery feed: one row per distinct page, with its latest request's headers."""
    return _stage_and_read(
        spark, source_dir, warehouse_dir, schemas.DELIVERY_PAGES
    ).select(*_PAGE_COLUMNS)


def stg_couriers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the courier feed: one row per distinct page, with its latest request's headers."""
    return _stage_and_read(
        spark, source_dir, warehouse_dir, schemas.COURIER_PAGES
    ).select(*_PAGE_COLUMNS)


def upsert_pages(
    spark: SparkSession, source_dir: str, since: date = YEAR_START
) -> DataFrame:
    """Upsert delivery pages fetched from ``since`` onward into the earlier ones, in scratch space.

    Each distinct body's ``action`` is ``inserted``, ``kept`` (unchanged) or ``updated`` (the feed
    returned it again, so its headers were replaced with those of the new request).
    """
    sources = SourceFolder(spark, source_dir)
    warehouse = Warehouse.open(spark)
    feed = schemas.DELIVERY_PAGES
    cutoff_id = sources.known_before(since).read(feed).agg(F.max("id")).first()[0]
    initial_pages = sources.read(feed).where(col("id") <= lit(cutoff_id))
    initial_snapshot = stage(warehouse, DataFrameExtractor(initial_pages), feed)
    action_expr = f"if(load_no > {initial_snapshot.number}, action, 'kept') AS action"
    merged = stage(warehouse, sources, feed).rows()
    return merged.selectExpr(*_PAGE_COLUMNS, action_expr).drop("response")


def staging_layer_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage all eight sources, and return the row counts and saved cursor for each."""
    folder = SourceFolder(spark, source_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    load_staging(warehouse, folder)
    exports = {source: folder.read(source) for source in schemas.ALL_SOURCES}
    input_counts = count_rows_per_source(exports, "rows_in")
    return input_counts.join(get_staging_status(warehouse), "source_table")


def _stage_and_read(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, source: Source
) -> DataFrame:
    snapshot = stage(
        Warehouse.open(spark, warehouse_dir), SourceFolder(spark, source_dir), source
    )
    return snapshot.rows().drop("load_no", "action")
