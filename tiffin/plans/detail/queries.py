"""Standalone entry points for the detail loads.

Each takes the source export directory, loads its table and that table's dependencies, and returns
the stored rows keyed by source id. Without a ``warehouse_dir`` it uses a new scratch warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans.detail import tables
from tiffin.plans.detail.audit import compute_control_totals
from tiffin.plans.detail.inputs import SourceInput, StagedInput
from tiffin.plans.detail.line_history import load_line_history
from tiffin.plans.detail.loads import DETAIL_SOURCES, load_tables
from tiffin.plans.detail.strict import load_deliveries_strictly
from tiffin.plans.detail.views import LINE_COLUMNS, StoredDetailView
from tiffin.plans.health import count_unloaded_records
from tiffin.plans.staging.loads import load_staging
from tiffin.sources.folder import SourceFolder
from tiffin.sources.schemas import DELIVERY_PAGES
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse


def dm_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest complete version of each user."""
    return _load_detail_table(spark, source_dir, warehouse_dir, tables.DM_USERS).users


def dm_restaurants(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each restaurant from its latest version that has a name."""
    return _load_detail_table(
        spark, source_dir, warehouse_dir, tables.DM_RESTAURANTS
    ).restaurants


def dm_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each restaurant's products, including those removed from its menu."""
    return _load_detail_table(
        spark, source_dir, warehouse_dir, tables.DM_PRODUCTS
    ).products


def dm_timestamps(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the time dimension: one row per second in which a finished order was placed."""
    return _load_detail_table(
        spark, source_dir, warehouse_dir, tables.DM_TIMESTAMPS
    ).timestamps


def dm_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the orders whose user, restaurant and timestamp keys can be resolved."""
    return _load_detail_table(spark, source_dir, warehouse_dir, tables.DM_ORDERS).orders


def dm_couriers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each courier with its latest name."""
    return _load_detail_table(
        spark, source_dir, warehouse_dir, tables.DM_COURIERS
    ).couriers


def dm_deliveries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest valid record for each delivery."""
    return _load_detail_table(
        spark, source_dir, warehouse_dir, tables.DM_DELIVERIES
    ).deliveries


def delivery_links(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the bridge table that maps each order to its latest delivery and courier."""
    return _load_detail_table(
        spark, source_dir, warehouse_dir, tables.DELIVERY_LINKS
    ).links


def fct_product_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sales fact: one row per delivered order and listing of a purchased product."""
    return _load_detail_table(
        spark, source_dir, warehouse_dir, tables.FCT_PRODUCT_SALES
    ).sales


def payment_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every valid payment line, including those superseded by later payments."""
    source_input = SourceInput(SourceFolder(spark, source_dir))
    snapshot = load_line_history(Warehouse.open(spark, warehouse_dir), source_input)
    return snapshot.rows().select(*LINE_COLUMNS)


def detail_layer_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the sources, load the star schema from staging, and return its control totals."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    load_staging(warehouse, SourceFolder(spark, source_dir), DETAIL_SOURCES)
    load_tables(warehouse, StagedInput(warehouse), tables.STAR_TABLES, check_keys=True)
    return compute_control_totals(warehouse)


def unloaded_input(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the detail layer, and count rejected and pending records by table and cause."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    load_tables(
        warehouse, SourceInput(SourceFolder(spark, source_dir)), tables.STAR_TABLES
    )
    return count_unloaded_records(warehouse, tables.DETAIL_TABLES)


def strict_batch_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load deliveries in 15-minute batches until an item is invalid; return each batch's state."""
    pages_df = SourceFolder(spark, source_dir).read(DELIVERY_PAGES)
    return load_deliveries_strictly(Warehouse.open(spark, warehouse_dir), pages_df)


def _load_detail_table(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, table: Table
) -> StoredDetailView:
    warehouse = Warehouse.open(spark, warehouse_dir)
    load_tables(warehouse, SourceInput(SourceFolder(spark, source_dir)), [table])
    return StoredDetailView(warehouse)
