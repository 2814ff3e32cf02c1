"""Standalone mart jobs that run directly on a folder of source exports.

If no ``warehouse_dir`` is given, the mart is written to a new warehouse in scratch space.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, lit, row_number

from tiffin.defaults import CLOSING_DAY, MONTH_START, PAY_DAY
from tiffin.operators.merge import union_all
from tiffin.plans.detail.views import DerivedDetailView
from tiffin.plans.marts import loads, payouts, settlement, tables
from tiffin.sources.folder import SourceFolder
from tiffin.storage.partitioning import get_month_partitions
from tiffin.storage.scratch import materialize_and_measure
from tiffin.storage.warehouse import Warehouse


def courier_ledger(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write monthly courier payouts by product line, applying the minimum pay once per month."""
    detail = DerivedDetailView.of_folder(spark, source_dir)
    snapshot = loads.rebuild_ledger(Warehouse.open(spark, warehouse_dir), detail)
    return snapshot.rows().select(*snapshot.table.columns)


def courier_ledger_per_order(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write monthly courier payouts, applying the minimum per order and counting each tip once."""
    detail = DerivedDetailView.of_folder(spark, source_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    snapshot = loads.rebuild_ledger(warehouse, detail, tables.COURIER_LEDGER_PER_ORDER)
    return snapshot.rows().select(*snapshot.table.columns)


def refresh_courier_ledger(
    spark: SparkSession, source_dir: str, since: date = MONTH_START
) -> DataFrame:
    """Report which ledger rows are restated by data that arrived on or after ``since``.

    The ledger is built in scratch space as of that date and then refreshed with all available data.
    """
    sources = SourceFolder(spark, source_dir)
    warehouse = Warehouse.open(spark)
    before = loads.rebuild_ledger(
        warehouse, DerivedDetailView(sources.known_before(since))
    )
    after = loads.rebuild_ledger(warehouse, DerivedDetailView(sources))
    return loads.get_ledger_changes(before, after)


def courier_payout_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pay_day: date = PAY_DAY,
) -> DataFrame:
    """Write the previous month's payouts as of ``pay_day`` and return the adjustments due."""
    sources = SourceFolder(spark, source_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    pay_day_view = DerivedDetailView(sources.known_before(pay_day))
    current_view = DerivedDetailView(sources)
    payouts_df = payouts.write_payout_list(warehouse, pay_day_view, pay_day)
    return payouts.compute_adjustments(
        payouts_df, payouts.compute_earnings_due(current_view, pay_day)
    )


def settlement_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = CLOSING_DAY,
) -> DataFrame:
    """Write daily restaurant settlements for the trailing month.

    The result also includes rows with a negative reward, which are quarantined instead of stored.
    """
    settlements_df = _compute_trailing_month_settlements(
        SourceFolder(spark, source_dir), as_of
    )
    snapshot = loads.store_settlement_report(
        Warehouse.open(spark, warehouse_dir), settlements_df, as_of
    )
    report_dfs = (
        snapshot.rows(
            get_month_partitions(*settlement.get_trailing_month_bounds(as_of))
        ),
        snapshot.rejected(),
    )
    settlements_df = union_all(
        df.select(*snapshot.table.columns) for df in report_dfs if df is not None
    )
    return settlements_df.where(settlement.in_trailing_month(as_of))


def refresh_settlement_report(
    spark: SparkSession, source_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Return the report after two runs: one at the previous month end and one on ``as_of``.

    Rows dated before the second run's window keep their values from the first run.
    """
    sources = SourceFolder(spark, source_dir)
    warehouse = Warehouse.open(spark)
    month_start = as_of.replace(day=1)
    previous_month_end = month_start - timedelta(days=1)
    previous_df = _compute_trailing_month_settlements(
        sources.known_before(month_start), previous_month_end
    )
    loads.store_settlement_report(warehouse, previous_df, previous_month_end)
    snapshot = loads.store_settlement_report(
        warehouse, _compute_trailing_month_settlements(sources, as_of), as_of
    )
    return snapshot.rows().select(*snapshot.table.columns)


def settlement_top_n(
    spark: SparkSession, source_dir: str, as_of: date = CLOSING_DAY, limit: int = 10_000
) -> DataFrame:
    """Return the first ``limit`` settlements by restaurant and date, with the omitted row count."""
    sort_keys = settlement.RESTAURANT_DAY_KEY
    settlements_df = _compute_trailing_month_settlements(
        SourceFolder(spark, source_dir), as_of
    )
    settlements_df, metrics = materialize_and_measure(
        settlements_df.select(*sort_keys, "orders_count", "restaurant_reward_sum"),
        count=count("*"),
    )
    return (
        settlements_df.orderBy(*sort_keys)
        .limit(limit)
        .select(
            row_number()
            .over(Window.orderBy(*sort_keys))
            .cast("bigint")
            .alias("row_no"),
            "*",
            lit(max(metrics["count"] - limit, 0)).cast("bigint").alias("rows_cut"),
        )
    )


def _compute_trailing_month_settlements(
    sources: SourceFolder, as_of: date
) -> DataFrame:
    detail = DerivedDetailView(sources)
    order_totals_df = detail.totals_between(
        *settlement.get_trailing_month_bounds(as_of)
    )
    return settlement.compute_settlements(order_totals_df, detail.restaurants, as_of)
