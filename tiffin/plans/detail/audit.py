"""Control totals for stored tables, computed directly from their rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    collect_set,
    count,
    count_if,
    explode,
    lit,
)

from tiffin.functions.money import to_money_total, coalesce_zero
from tiffin.operators.joins import lookup
from tiffin.operators.merge import union_all
from tiffin.operators.rules import bitmap_position_sql, find_dangling_ids
from tiffin.plans.detail import tables
from tiffin.storage.scratch import materialize_and_measure
from tiffin.storage.snapshot import Snapshot
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

# The column used for the control sum, for tables that have an amount.
_CONTROL_AMOUNTS = {
    tables.DM_PRODUCTS: "product_price",
    tables.DM_DELIVERIES: "tip_sum",
    tables.FCT_PRODUCT_SALES: "total_sum",
}


def compute_control_totals(
    warehouse: Warehouse, audited_tables: Sequence[Table] = tables.STAR_TABLES
) -> DataFrame:
    """Return each table's row count, distinct id count, dangling row count and control sum."""
    parent_tables = [
        parent for table in audited_tables for parent in table.references.values()
    ]
    snapshots = warehouse.read_together([*audited_tables, *parent_tables])

    audit_dfs = (
        _with_dangling_flag(snapshots, table).selectExpr(
            f"'{table.name}' AS table_name",
            *bitmap_position_sql("id"),
            "is_dangling",
            f"{_CONTROL_AMOUNTS.get(table, 0)} AS amount",
        )
        for table in audited_tables
    )
    block_totals_df = (
        union_all(audit_dfs)
        .groupBy("table_name", "block")
        .agg(
            bit_count(bit_or("bit")).alias("ids"),
            count("*").alias("rows"),
            count_if("is_dangling").alias("dangling"),
            F.sum("amount").alias("amount"),
        )
    )
    # Add a placeholder row of nulls per table so that empty tables are reported too.
    table_name_col = explode(lit([table.name for table in audited_tables])).alias(
        "table_name"
    )
    return (
        union_all([block_totals_df, warehouse.spark.range(1).select(table_name_col)])
        .groupBy("table_name")
        .agg(
            coalesce_zero(F.sum("rows")).alias("row_count"),
            coalesce_zero(F.sum("ids")).alias("distinct_ids"),
            coalesce_zero(F.sum("dangling")).alias("dangling_rows"),
            to_money_total(coalesce_zero(F.sum("amount"))).alias("control_sum"),
        )
    )


def _with_dangling_flag(snapshots: Mapping[Table, Snapshot], table: Table) -> DataFrame:
    """Add ``is_dangling`` to a table's rows, joining only to dangling ids, not full parents."""
    df = snapshots[table].rows()
    conditions = ["false"]
    if parent_ids := {
        name: snapshots[parent].rows() for name, parent in table.references.items()
    }:
        dangling_df, metrics = materialize_and_measure(
            find_dangling_ids(df, parent_ids), references=collect_set("reference")
        )
        for name in metrics["references"]:
            ids_df = dangling_df.where(f"reference = '{name}'").selectExpr(
                f"id AS {name}", f"1 AS no_{name}"
            )
            df = lookup(df, ids_df, name, "left")
            conditions.append(f"no_{name} IS NOT NULL")
    return df.selectExpr("*", f"{' OR '.join(conditions)} AS is_dangling")
