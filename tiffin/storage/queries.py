"""Standalone queries that show how an incremental load affects previously loaded rows.

Both queries split a source at a cutoff date, load the two batches in order into scratch space, and
return the resulting table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffin.defaults import YEAR_START
from tiffin.functions.times import parse_http_date, timestamp_literal
from tiffin.sources.folder import SourceFolder
from tiffin.sources.records import parse_delivery_items
from tiffin.sources.schemas import DELIVERY_PAGES, USER_DOCS
from tiffin.storage.key_map import extend_key_map, define_key_map
from tiffin.storage.partitioning import MonthPartitioning
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

USER_PROFILES = Table(
    "replicas",
    "user_profiles",
    {
        "object_id": "string",
        "name": "string",
        "login": "string",
        "update_ts": "timestamp_ntz",
        "seq": "bigint",
    },
    key=("object_id",),
    version=("update_ts", "seq"),
    has_surrogate=False,
    nullable=("name", "login"),
    partitioning=MonthPartitioning("update_ts"),
)
DELIVERY_KEYS = define_key_map("delivery_keys", delivery_id="string")


def upsert_by_key(
    spark: SparkSession, source_dir: str, since: date = YEAR_START
) -> DataFrame:
    """Upsert user versions from ``since`` on into earlier ones and report each key's ``action``."""
    versions = SourceFolder(spark, source_dir).read(USER_DOCS)
    is_before_cutoff = col("update_ts") < timestamp_literal(since)
    warehouse = Warehouse.open(spark)
    warehouse.upsert(USER_PROFILES, versions.where(is_before_cutoff))
    snapshot = warehouse.upsert(USER_PROFILES, versions.where(~is_before_cutoff))
    action_sql = f"if(load_no = {snapshot.number}, action, 'kept') AS action"
    return snapshot.rows().selectExpr(
        "object_id", "name", "login", "update_ts", action_sql
    )


def assign_surrogate_keys(
    spark: SparkSession, source_dir: str, since: date = YEAR_START
) -> DataFrame:
    """Assign surrogate keys to the delivery ids fetched before ``since``, then to the rest.

    The result includes the number of the load that assigned each key.
    """
    pages = SourceFolder(spark, source_dir).read(DELIVERY_PAGES)
    is_before_cutoff = (
        parse_http_date("request_date") < timestamp_literal(since)
    ).eqNullSafe(True)
    warehouse = Warehouse.open(spark)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        extend_key_map(
            warehouse,
            DELIVERY_KEYS,
            parse_delivery_items(pages.where(batch_filter), "delivery_id"),
        )
    keys = warehouse.read(DELIVERY_KEYS).rows()
    return keys.selectExpr("delivery_id", "id", "int(load_no) AS load_no")
