"""Incremental refresh of the per-order aggregate of the sales fact."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr

from tiffin.operators.joins import lookup
from tiffin.operators.merge import union_all
from tiffin.plans.detail import tables
from tiffin.storage.scratch import materialize_and_measure
from tiffin.storage.snapshot import Cursor, Snapshot
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

# Fact-to-dimension joins, as (foreign key, dimension, selected columns).
# The largest dimensions come first, so that rows are shuffled while they are still narrow.
_DIMENSION_JOINS = (
    ("delivery_ref", tables.DM_DELIVERIES, ("rate", "tip_sum")),
    (
        "order_ref",
        tables.DM_ORDERS,
        ("order_key", "order_status", *tables.DM_ORDERS.references),
    ),
    ("timestamp_ref", tables.DM_TIMESTAMPS, ("ts AS order_ts",)),
    ("user_ref", tables.DM_USERS, ("user_id",)),
    ("restaurant_ref", tables.DM_RESTAURANTS, ("restaurant_id",)),
    ("courier_ref", tables.DM_COURIERS, ("courier_id",)),
)

# The tables whose changes can affect an order's row. The others only provide immutable keys.
_UPSTREAM_TABLES = (tables.FCT_PRODUCT_SALES, tables.DM_ORDERS, tables.DM_DELIVERIES)


def refresh_order_totals(warehouse: Warehouse) -> Snapshot:
    """Recompute the orders whose sales, header or delivery changed since the last refresh.

    Only the fact partitions containing those orders are read, and only their months are rewritten.
    """
    with warehouse.load(tables.FCT_ORDER_TOTALS) as load:
        snapshots = warehouse.read_together(
            [*tables.STAR_TABLES, tables.DELIVERY_LINKS]
        )
        sales = snapshots[tables.FCT_PRODUCT_SALES]
        cursor = {table.name: snapshots[table].number for table in _UPSTREAM_TABLES}
        if sales.is_empty or cursor == load.stored.cursor:
            return load.stored

        lines_df, partitions, changed_count, key_filters = sales.rows(), None, None, {}
        if saved_cursor := load.stored.cursor:
            changed_orders_df, metrics = materialize_and_measure(
                _find_changed_orders(snapshots, saved_cursor),
                load.temporary_path(),
                ranges=collect_set(expr(sales.table.partitioning.number)),
                count=count("*"),
            )
            partitions, changed_count = metrics["ranges"], metrics["count"]
            lines_df, orders = sales.rows(partitions), snapshots[tables.DM_ORDERS]
            if orders.is_small or orders.are_few(changed_count):
                lines_df = lines_df.join(
                    changed_orders_df.hint("broadcast"), "order_ref", "left_semi"
                )
                order_refs_df = orders.lend(
                    ("order_ref", "id"),
                    orders.table.references,
                    partitions,
                    changed_orders_df,
                )
                key_filters = dict.fromkeys(lines_df.columns, lines_df) | dict.fromkeys(
                    order_refs_df.columns, order_refs_df
                )
        totals_df = lines_df.groupBy("order_ref", "delivery_ref", "courier_ref").agg(
            count("*").alias("lines"),
            *(F.sum(name).alias(name) for name in tables.ORDER_SUMS),
        )
        if saved_cursor and not key_filters:
            totals_df = lookup(
                totals_df, changed_orders_df.hint("merge"), "order_ref", "left_semi"
            )
        for foreign_key, dimension, columns in _DIMENSION_JOINS:
            partition_filter = partitions if dimension is tables.DM_ORDERS else None
            key_filter_df = key_filters.get(foreign_key)
            totals_df = snapshots[dimension].attach(
                totals_df, (foreign_key, "id"), columns, partition_filter, key_filter_df
            )
        is_small_update = changed_count is not None and snapshots[
            tables.DM_ORDERS
        ].are_few(changed_count)
        load.upsert(totals_df, key_count=changed_count if is_small_update else None)
        return load.commit(cursor)


def _find_changed_orders(
    snapshots: Mapping[Table, Snapshot], saved_cursor: Cursor
) -> DataFrame:
    sales_df, orders_df, deliveries_df = (
        snapshots[table].changed_since(saved_cursor[table.name])
        for table in _UPSTREAM_TABLES
    )
    delivery_refs_df = deliveries_df.selectExpr("id AS delivery_ref")
    affected_links_df = lookup(
        snapshots[tables.DELIVERY_LINKS].rows(),
        delivery_refs_df,
        "delivery_ref",
        "left_semi",
    )
    changed_dfs = (sales_df, affected_links_df, orders_df.selectExpr("id AS order_ref"))
    return union_all(df.select("order_ref") for df in changed_dfs).distinct()
