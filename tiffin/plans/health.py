"""Warehouse health reporting: load progress and counts of records that were not loaded."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tiffin.operators.merge import union_all
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse


def format_load_progress(warehouse: Warehouse, tables: Iterable[Table]) -> list[str]:
    """Return one status line per loaded table, showing its load count and cursor."""
    return [
        f"{snapshot.table.name}: load {snapshot.number} {json.dumps(snapshot.cursor)}"
        for snapshot in map(warehouse.read, tables)
        if snapshot.number
    ]


def count_unloaded_records(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Count ``rejected`` and ``waiting`` records by table and ``cause``."""
    empty_query = "SELECT '' AS table_name, '' AS state, '' AS cause WHERE false"
    unloaded_dfs = [warehouse.spark.sql(empty_query)]
    for snapshot in map(warehouse.read, tables):
        for state, df, cause_expr in (
            ("rejected", snapshot.rejected(), "reason"),
            ("waiting", snapshot.waiting(), "'unknown ' || waiting_for"),
        ):
            if df is not None:
                label_exprs = (
                    f"'{snapshot.table.name}' AS table_name",
                    f"'{state}' AS state",
                )
                unloaded_dfs.append(
                    df.selectExpr(*label_exprs, f"{cause_expr} AS cause")
                )
    grouped_by_cause = union_all(unloaded_dfs).groupBy("table_name", "state", "cause")
    return grouped_by_cause.agg(count("*").alias("records"))
