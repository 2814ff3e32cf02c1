"""Row counts and saved cursors of the staging tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tiffin.operators.merge import union_all
from tiffin.plans.staging.loads import get_saved_cursor
from tiffin.plans.staging.tables import STAGING_TABLES
from tiffin.sources.schemas import Source
from tiffin.storage.warehouse import Warehouse

CURSOR_TYPES = {
    "last_loaded_id": "bigint",
    "last_loaded_ts": "timestamp_ntz",
    "last_loaded_offset": "bigint",
}


def get_staging_status(warehouse: Warehouse) -> DataFrame:
    """Return ``rows_staged`` and the cursor per ``source_table``. Unused cursor fields are null."""
    snapshots = {
        source: warehouse.read(table) for source, table in STAGING_TABLES.items()
    }
    staged_dfs = {source: snapshot.rows() for source, snapshot in snapshots.items()}
    status = count_rows_per_source(staged_dfs, "rows_staged")
    cursors = {
        source.name: get_saved_cursor(snapshot, source)
        for source, snapshot in snapshots.items()
    }
    for field, data_type in CURSOR_TYPES.items():
        cursor_values = (
            when(col("source_table") == name, cursor[field])
            for name, cursor in cursors.items()
            if field in cursor
        )
        status = status.withColumn(field, coalesce(*cursor_values).cast(data_type))
    return status


def count_rows_per_source(
    tables: Mapping[Source, DataFrame], count_column: str
) -> DataFrame:
    """Return the row count of each ``source_table`` as ``count_column``, including empty tables."""
    return union_all(
        df.selectExpr(f"'{source.name}' AS source_table", f"count(*) AS {count_column}")
        for source, df in tables.items()
    )
