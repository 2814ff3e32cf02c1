"""Monthly courier payouts, payout adjustments, and amounts owed to couriers and restaurants."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tiffin.functions.money import to_money, coalesce_zero
from tiffin.operators.merge import union_all
from tiffin.plans.detail.views import DetailView
from tiffin.plans.marts import ledger
from tiffin.plans.marts.tables import COURIER_LEDGER, COURIER_PAYOUTS, SETTLEMENT_REPORT
from tiffin.storage.partitioning import PartitionScope, get_month_partitions
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse


def get_payout_month(pay_day: date) -> date:
    """Return the first day of the month preceding ``pay_day``."""
    return (pay_day.replace(day=1) - timedelta(days=1)).replace(day=1)


def compute_earnings_due(detail: DetailView, pay_day: date) -> DataFrame:
    """Compute courier earnings for the month preceding ``pay_day``, using the per-order method."""
    month_end = pay_day.replace(day=1) - timedelta(days=1)
    return ledger.earnings_by_order(
        detail.totals_between(get_payout_month(pay_day), month_end)
    )


def write_payout_list(
    warehouse: Warehouse, detail: DetailView, pay_day: date
) -> DataFrame:
    """Write and return the previous month's payout list, based on the data in ``detail``.

    The list records payments already sent, so it is written only once. Later calls return the
    stored list unchanged; use :func:`compute_adjustments` to find subsequent changes.
    """
    payout_month = get_payout_month(pay_day)
    with warehouse.load(COURIER_PAYOUTS) as load:
        snapshot, paid_months = load.stored, load.stored.cursor.get("paid_months", [])
        if str(payout_month) not in paid_months:
            earnings_df = ledger.build_ledger_rows(
                compute_earnings_due(detail, pay_day), detail.couriers
            )
            payouts_df = earnings_df.withColumns(
                {
                    "month_start": lit(payout_month),
                    "pay_day": lit(pay_day),
                    "paid_orders": col("orders_count"),
                    "paid_sum": col("courier_reward_sum"),
                }
            )
            load.upsert(
                payouts_df,
                PartitionScope(get_month_partitions(payout_month, payout_month)),
            )
            snapshot = load.commit(
                {"paid_months": sorted([*paid_months, str(payout_month)])}
            )
    return snapshot.rows(get_month_partitions(payout_month, payout_month)).select(
        *COURIER_PAYOUTS.columns
    )


def compute_adjustments(payouts_df: DataFrame, earnings_df: DataFrame) -> DataFrame:
    """Reconcile a month's payouts with current earnings, returning each courier's adjustment."""
    paid_sum = coalesce_zero("paid_sum")
    owed_sum = coalesce_zero("courier_reward_sum")
    return payouts_df.join(earnings_df, "courier_id", "full").select(
        "courier_id",
        coalesce_zero("paid_orders").alias("paid_orders"),
        to_money(paid_sum).alias("paid_sum"),
        coalesce_zero("orders_count").alias("owed_orders"),
        to_money(owed_sum).alias("owed_sum"),
        to_money(owed_sum - paid_sum).alias("adjustment"),
    )


def amounts_owed(
    warehouse: Warehouse, ledgers: Iterable[Table] = (COURIER_LEDGER,)
) -> DataFrame:
    """Union the stored courier ledgers and settlement report into a common payee/period schema."""

    def read_payables(
        mart: Table, payee_type: str, period_start_expr: str
    ) -> DataFrame:
        return (
            warehouse.read(mart)
            .rows()
            .selectExpr(
                f"'{mart.name}' AS mart",
                f"{payee_type}_id AS payee_id",
                f"{payee_type}_name AS payee_name",
                f"{period_start_expr} AS period_start",
                "orders_count",
                "orders_total_sum",
                "order_processing_fee",
                f"{payee_type}_reward_sum AS reward_sum",
            )
        )

    month_start_expr = "make_date(settlement_year, settlement_month, 1)"
    courier_dfs = (read_payables(mart, "courier", month_start_expr) for mart in ledgers)
    return union_all(
        [
            *courier_dfs,
            read_payables(SETTLEMENT_REPORT, "restaurant", "settlement_date"),
        ]
    )
