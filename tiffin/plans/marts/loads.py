"""Load and refresh the mart tables.

Every write is validated against the mart's rules and committed atomically, so a failed refresh
leaves the mart unchanged. Restated rows keep their surrogate keys.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tiffin.concurrency import run_concurrently
from tiffin.functions.tariff import STANDARD_TARIFF, Tariff
from tiffin.operators.rules import with_rejection_reason
from tiffin.plans.detail.tables import DM_COURIERS, DM_RESTAURANTS, FCT_ORDER_TOTALS
from tiffin.plans.detail.views import DetailView
from tiffin.plans.marts import ledger, settlement, tables
from tiffin.storage.partitioning import PartitionScope, get_month_partitions
from tiffin.storage.snapshot import Cursor, Snapshot
from tiffin.storage.summaries import Summary
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

_LEDGER_METHODS = {
    tables.COURIER_LEDGER: ledger.earnings_by_line,
    tables.COURIER_LEDGER_PER_ORDER: ledger.earnings_by_order,
}


def restate_ledger(
    warehouse: Warehouse,
    table: Table = tables.COURIER_LEDGER,
    tariff: Tariff = STANDARD_TARIFF,
) -> Snapshot:
    """Incrementally recompute the monthly ledger rows affected by changes in the detail layer."""

    def aggregate(order_totals_df: DataFrame, couriers_df: DataFrame) -> DataFrame:
        return ledger.build_ledger_rows(
            _LEDGER_METHODS[table](order_totals_df, tariff), couriers_df
        )

    return Summary(table, FCT_ORDER_TOTALS, aggregate, DM_COURIERS).refresh(warehouse)


def restate_both_ledgers(
    warehouse: Warehouse, tariff: Tariff = STANDARD_TARIFF
) -> None:
    """Refresh the per-line and per-order ledgers concurrently."""
    jobs = {
        table.name: partial(restate_ledger, warehouse, table, tariff)
        for table in _LEDGER_METHODS
    }
    run_concurrently(warehouse.spark, jobs)


def rebuild_ledger(
    warehouse: Warehouse,
    detail: DetailView,
    table: Table = tables.COURIER_LEDGER,
    tariff: Tariff = STANDARD_TARIFF,
) -> Snapshot:
    """Recompute the full history and merge it into the ledger, deleting months with no orders."""
    ledger_df = ledger.build_ledger_rows(
        _LEDGER_METHODS[table](detail.order_totals, tariff), detail.couriers
    )
    return warehouse.overwrite(table, ledger_df)


def get_ledger_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Diff two ledger snapshots, returning the change type and rewards per courier and month."""
    join_keys = list(after.table.key)
    old_df = before.rows().selectExpr(
        *join_keys, "courier_name AS old_name", "courier_reward_sum AS old_reward_sum"
    )
    return old_df.join(after.rows(), join_keys, "full").selectExpr(
        *join_keys,
        "coalesce(courier_name, old_name) AS courier_name",
        f"""CASE WHEN old_name IS NULL THEN 'inserted'
                 WHEN courier_name IS NULL THEN 'deleted'
                 WHEN load_no > {before.number} THEN 'updated'
                 ELSE 'unchanged' END AS change""",
        "old_reward_sum",
        "courier_reward_sum AS new_reward_sum",
    )


def compare_ledger_pay(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare order count, order value and reward per courier and month across two snapshots."""

    def select_amounts(snapshot: Snapshot, prefix: str) -> DataFrame:
        return snapshot.rows().selectExpr(
            *ledger.COURIER_MONTH_KEY,
            f"orders_count AS {prefix}_orders",
            f"orders_total_sum AS {prefix}_total_sum",
            f"courier_reward_sum AS {prefix}_reward_sum",
        )

    join_keys = list(ledger.COURIER_MONTH_KEY)
    return (
        select_amounts(before, "old")
        .join(select_amounts(after, "new"), join_keys, "full")
        .fillna(0)
    )


def restate_daily_settlements(
    warehouse: Warehouse, tariff: Tariff = STANDARD_TARIFF
) -> Snapshot:
    """Recompute daily restaurant settlements affected by detail changes, regardless of age."""

    def aggregate(order_totals_df: DataFrame, restaurants_df: DataFrame) -> DataFrame:
        return settlement.compute_settlements(
            order_totals_df, restaurants_df, tariff=tariff
        )

    summary = Summary(
        tables.DAILY_SETTLEMENTS, FCT_ORDER_TOTALS, aggregate, DM_RESTAURANTS
    )
    return summary.refresh(warehouse)


def advance_settlement_report(
    warehouse: Warehouse, as_of: date, tariff: Tariff = STANDARD_TARIFF
) -> Snapshot:
    """Recompute the report's trailing month if ``as_of`` or the input tables have changed."""
    totals_snapshot = warehouse.read(FCT_ORDER_TOTALS)
    restaurants_snapshot = warehouse.read(DM_RESTAURANTS)
    cursor = {
        "as_of": as_of.isoformat(),
        totals_snapshot.table.name: totals_snapshot.number,
        restaurants_snapshot.table.name: restaurants_snapshot.number,
    }
    if (report_snapshot := warehouse.read(tables.SETTLEMENT_REPORT)).cursor == cursor:
        return report_snapshot
    partitions = get_month_partitions(*settlement.get_trailing_month_bounds(as_of))
    settlements_df = settlement.compute_settlements(
        totals_snapshot.rows(partitions), restaurants_snapshot.rows(), as_of, tariff
    )
    return store_settlement_report(warehouse, settlements_df, as_of, cursor)


def store_settlement_report(
    warehouse: Warehouse,
    settlements_df: DataFrame,
    as_of: date,
    cursor: Cursor | None = None,
) -> Snapshot:
    """Overwrite the report's trailing month ending on ``as_of``, leaving older rows unchanged.

    Rows with a negative reward cannot be paid out, so they are quarantined instead of stored.
    """
    partitions = get_month_partitions(*settlement.get_trailing_month_bounds(as_of))
    overwrite_scope = PartitionScope(partitions, settlement.in_trailing_month(as_of))
    with warehouse.load(tables.SETTLEMENT_REPORT) as load:
        load.upsert(
            with_rejection_reason(settlements_df, load.table.rules),
            replacing=overwrite_scope,
        )
        return load.commit(cursor or {})
