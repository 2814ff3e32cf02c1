"""Incremental loads read and rewrite only the affected data, and reruns are idempotent."""

from __future__ import annotations

import json
from concurrent.futures import wait
from datetime import date, datetime
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.example import add_corrections, build_ten_order_exports
from tests.support.exports import SourceExports, make_delivery_item, make_payment_line
from tests.support.frames import (
    make_arrow_table,
    assert_matches_reference,
    get_reference_rows,
    collect_sorted_tuples,
)
from tiffin.concurrency import start
from tiffin.plans import queries
from tiffin.plans.detail import tables
from tiffin.plans.detail.release import release_quarantine
from tiffin.plans.detail.views import StoredDetailView
from tiffin.plans.jobs import load_warehouse
from tiffin.plans.marts import loads, payouts
from tiffin.plans.marts import tables as marts
from tiffin.plans.marts.queries import settlement_report
from tiffin.plans.named_tables import NAMED_TABLES, compute_published_totals
from tiffin.plans.staging.loads import stage
from tiffin.sources.folder import SourceFolder
from tiffin.sources.schemas import DELIVERY_PAGES, ORDER_DOCS
from tiffin.storage.load import Load
from tiffin.storage.snapshot import STORED, Snapshot

AS_OF = date(2023, 8, 31)


def corrupt_partitions(snapshot: Snapshot, partitions: set[int]) -> None:
    """Corrupt the data files of the given partitions so that any read of them fails."""
    partition_dirs = map(Path, snapshot.paths(STORED, partitions))
    files = [
        file
        for partition_dir in partition_dirs
        for file in partition_dir.glob("part-*")
    ]
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def collect_courier_rewards(spark, table_name: str) -> list[str]:
    rows = collect_sorted_tuples(
        spark.sql(f"SELECT courier_id, courier_reward_sum FROM {table_name}")
    )
    return [f"{courier_id} {reward}" for courier_id, reward in rows]


def test_incremental_load_does_not_read_or_rewrite_other_partitions(
    spark, warehouse, narrow_ranges, tmp_path
):
    exports = build_ten_order_exports()
    load_warehouse(warehouse, SourceFolder(spark, exports.write(tmp_path)), AS_OF)
    sales = warehouse.read(tables.FCT_PRODUCT_SALES)
    corrupt_partitions(sales, sales.partitions() - {max(sales.partitions())})
    monthly_tables = (
        tables.FCT_ORDER_TOTALS,
        marts.COURIER_LEDGER,
        marts.SETTLEMENT_REPORT,
    )
    snapshots_before = {table: warehouse.read(table) for table in monthly_tables}
    for table in monthly_tables[1:]:
        corrupt_partitions(snapshots_before[table], {202307, 202308})

    exports.order("o11", "u1", "r1", "2023-11-05 12:00:00")
    exports.payment("o11", make_payment_line("p1", 1000))
    exports.deliveries(make_delivery_item("o11", "d11", "c1"))
    load_warehouse(
        warehouse, SourceFolder(spark, exports.write(tmp_path)), date(2023, 11, 5)
    )
    for table, before in snapshots_before.items():
        after = warehouse.read(table)
        assert after.paths(STORED, {202307, 202308}) == before.paths(STORED)
        assert after.rows({202311}).count() == 1

    corrupt_partitions(warehouse.read(tables.FCT_ORDER_TOTALS), {202307, 202308})
    assert (
        loads.advance_settlement_report(warehouse, date(2023, 11, 6))
        .rows({202311})
        .count()
        == 1
    )
    earnings_due_df = payouts.compute_earnings_due(
        StoredDetailView(warehouse), date(2023, 12, 10)
    )
    assert collect_sorted_tuples(
        earnings_due_df, "courier_id", "courier_reward_sum"
    ) == [("c1", 200)]


def test_document_cursor_skips_already_loaded_row_groups(
    spark, warehouse, tmp_path, monkeypatch
):
    def write_order_docs(count: int) -> SourceFolder:
        rows = [
            (n, f"o{n}", None, None, None, None, datetime(2023, 8, 1))
            for n in range(count)
        ]
        table = make_arrow_table(ORDER_DOCS.schema, rows)
        pq.write_table(table, tmp_path / "order_docs.parquet", row_group_size=100)
        return SourceFolder(spark, str(tmp_path))

    def spy_keep_input(load, df, original=Load.keep_input, **metrics):
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_counts.append(scan.metrics().apply("numOutputRows").value())
        return original(load, df, **metrics)

    scanned_counts = []
    monkeypatch.setattr(Load, "keep_input", spy_keep_input)
    for count in (5000, 5030):
        staged = stage(warehouse, write_order_docs(count), ORDER_DOCS)
    assert (scanned_counts, staged.rows().count()) == ([5000, 30], 5030)


def test_negative_daily_settlement_is_quarantined_once_until_corrected(
    spark, warehouse, tmp_path
):
    def load_and_collect_rejected(exports: SourceExports) -> list[tuple] | None:
        report_df = settlement_report(
            spark, exports.write(tmp_path), warehouse.root, AS_OF
        )
        assert report_df.count() == 5
        rejected_df = warehouse.read(marts.SETTLEMENT_REPORT).rejected()
        return rejected_df and collect_sorted_tuples(
            rejected_df, "restaurant_id", "settlement_date", "load_no"
        )

    exports = build_ten_order_exports()
    exports.payment("o3", make_payment_line("p3", 3000, 2900))
    assert (
        load_and_collect_rejected(exports)
        == load_and_collect_rejected(exports)
        == [("r2", date(2023, 8, 1), 1)]
    )
    exports.payment("o3", make_payment_line("p3", 3000))
    assert load_and_collect_rejected(exports) is None


def test_published_tables_are_queryable_by_name_across_loads(
    spark, warehouse, tmp_path
):
    warehouse.publish_names(NAMED_TABLES, "named_")
    assert (
        collect_sorted_tuples(
            compute_published_totals(spark, "named_"), "row_count", "control_sum"
        )
        == [(0, 0)] * 20
    )

    exports = build_ten_order_exports()
    load_warehouse(warehouse, SourceFolder(spark, exports.write(tmp_path)), AS_OF)
    per_line_table = "named_cdm.dm_courier_ledger"
    per_order_table = "named_cdm.dm_courier_ledger_per_order"
    assert collect_courier_rewards(spark, per_line_table) == [
        "c1 390.08",
        "c2 309.60",
        "c3 350.53",
        "c4 150.00",
    ]
    assert collect_courier_rewards(spark, per_order_table) == [
        "c1 445.00",
        "c2 309.60",
        "c3 456.54",
        "c4 150.00",
    ]
    original_payouts = collect_sorted_tuples(
        payouts.write_payout_list(
            warehouse, StoredDetailView(warehouse), date(2023, 9, 10)
        )
    )

    exports.deliveries(
        make_delivery_item("o6", "d6", "c5", 4),
        make_delivery_item("o1", "d1", "c1", 9),
        at="2023-09-20",
    )
    source_dir = exports.write(tmp_path)
    totals_df = queries.sql_named_tables(
        spark, source_dir, warehouse.root, AS_OF, "again_"
    )
    assert (
        collect_courier_rewards(spark.newSession(), per_order_table)[-1] == "c5 150.00"
    )
    positive_totals_df = totals_df.where("control_sum > 0")
    assert collect_sorted_tuples(
        positive_totals_df, "table_name", "row_count", "int(control_sum)"
    ) == [
        ("dm_courier_ledger", 4, 1200),
        ("dm_courier_ledger_per_order", 4, 1361),
        ("dm_settlement_report", 5, 8401),
        ("fct_product_sales", 8, 12002),
    ]
    for table in NAMED_TABLES:
        assert spark.table(f"again_{table.sql_name}").dtypes == list(
            table.public_columns.items()
        )

    # The late-arriving delivery reassigned an order, but issued payouts must not change.
    rerun_payouts_df = payouts.write_payout_list(
        warehouse, StoredDetailView(warehouse), date(2023, 9, 20)
    )
    assert collect_sorted_tuples(rerun_payouts_df) == original_payouts


def test_scheduled_runs_refresh_all_three_marts(spark, tmp_path):
    exports = build_ten_order_exports()
    initial_dir = exports.write(tmp_path)
    add_corrections(exports).couriers(c1="Courier 1")
    # Out-of-order event: dated before the first run, but arrives after a newer row.
    exports.payment("o5", make_payment_line("p3", 2000))
    updated_dir = exports.write(tmp_path)
    runs_df = queries.scheduled_warehouse_run(
        spark, updated_dir, [AS_OF, date(2023, 9, 2)]
    )

    for run_no, source_dir in enumerate((initial_dir, updated_dir), start=1):
        for mart in ("courier_ledger", "courier_ledger_per_order"):
            mart_df = runs_df.where(f"run_no = {run_no} AND mart = '{mart}'")
            expected = map(
                itemgetter("courier_id", "courier_reward_sum"),
                get_reference_rows(mart, source_dir),
            )
            assert collect_sorted_tuples(mart_df, "payee_id", "reward_sum") == sorted(
                expected
            )
    report_df = runs_df.where("run_no = 2 AND mart = 'settlement_report'")
    assert collect_sorted_tuples(report_df, "payee_name", "day(period_start)") == [
        ("Plov", 3),
        ("Plov", 31),
        ("Wok", 1),
        ("Wok & Roll", 2),
        ("Wok & Roll", 10),
    ]


def test_reader_sees_only_committed_loads_during_concurrent_jobs_and_ingestion(
    spark, warehouse, tmp_path
):
    exports = build_ten_order_exports()
    exports.payment("o2", make_payment_line("p1", 2000), at="2023-09-05")
    exports.payment("o3", make_payment_line("p3", 4000), at="2023-09-05")
    args = (exports.write(tmp_path), warehouse.root, AS_OF, date(2023, 9, 1))
    future = start(spark, lambda: queries.overlapping_layer_runs(spark, *args))
    totals_by_load = {}
    while wait([future], timeout=0.05).not_done:
        if (
            sales := warehouse.read(tables.FCT_PRODUCT_SALES)
        ).number not in totals_by_load:
            totals_by_load[sales.number] = collect_sorted_tuples(
                sales.rows(), "count(*)", "sum(total_sum)"
            )
    ledger_df = future.result().where("mart = 'courier_ledger'")
    assert_matches_reference(ledger_df, "amounts_owed", args[0])
    assert list(totals_by_load.values()) == [[(0, None)], [(8, 12002)], [(8, 14002)]]


def build_malformed_exports(repaired: bool) -> SourceExports:
    """Build exports with synthetic malformed records.

    If `repaired` is true, apply the fixes that a quarantine release is expected to make.
    """

    def format_amount(text: str) -> str:
        return text.replace(",", ".") if repaired else text

    def drop_or_zero_field(key: str, record: dict) -> dict:
        return (
            {**record, key: 0}
            if repaired
            else {k: v for k, v in record.items() if k != key}
        )

    exports = build_ten_order_exports()
    exports.payment(
        "o2",
        make_payment_line("p2", format_amount("250,50")),
        make_payment_line("p1", format_amount("1,00")),
        None,
    )
    exports.payment(
        "o2",
        make_payment_line("p1", 2000),
        make_payment_line("p9", format_amount("5,00")),
    )
    exports.payment(
        "o3",
        drop_or_zero_field("bonus_grant", make_payment_line("p1", 700)),
        make_payment_line("p2", granted=None),
    )
    exports.deliveries(make_delivery_item("o7", "d7", "c5", tip=format_amount("12,50")))
    exports.deliveries(make_delivery_item("o1", "d1", "c1", tip="1,5"))
    exports.response(
        DELIVERY_PAGES,
        json.dumps([make_delivery_item("o6", "d6", "c4", 5.0, format_amount("1,00"))]),
    )
    return exports


def test_quarantine_release_matches_loading_repaired_input(
    spark, warehouse, tmp_path, monkeypatch
):
    def fail_release_commit(load, cursor=None, original=Load.commit):
        if load.table is tables.FCT_PRODUCT_SALES and load.stored.number:
            raise OSError("a stop made up for the test")
        return original(load, cursor)

    malformed_dir, repaired_dir = (
        build_malformed_exports(repaired).write(tmp_path) for repaired in (False, True)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Load, "commit", fail_release_commit)
        queries.quarantine_release(spark, malformed_dir, warehouse.root)
    before = warehouse.read(marts.COURIER_LEDGER_PER_ORDER)
    release_quarantine(warehouse)
    comparison_df = loads.compare_ledger_pay(
        before, loads.restate_ledger(warehouse, before.table)
    )

    assert [
        " ".join(map(str, row))
        for row in collect_sorted_tuples(comparison_df.drop("settlement_year"))
    ] == [
        "c1 7 2 3501.00 445.00 2 3751.50 450.04",
        "c2 8 1 3000.00 309.60 1 3700.00 379.60",
        "c3 8 2 6250.50 456.54 2 6250.50 456.54",
        "c4 8 1 250.50 150.00 1 250.50 150.00",
        "c5 8 0 0.00 0.00 1 1000.00 211.88",
    ]
    assert_matches_reference(
        StoredDetailView(warehouse).sales, "fct_product_sales", repaired_dir
    )
    sales, deliveries = map(
        warehouse.read, (tables.FCT_PRODUCT_SALES, tables.DM_DELIVERIES)
    )
    assert collect_sorted_tuples(sales.rejected(), "order_key", "line_no") == [
        ("o2", 2),
        ("o3", 1),
    ]
    assert collect_sorted_tuples(sales.waiting(), "product_id") == [("p9",)]
    assert collect_sorted_tuples(deliveries.rejected(), "delivery_id") == [
        ("d1",),
        ("d6",),
    ]

    load_numbers = [warehouse.read(table).number for table in tables.DETAIL_TABLES]
    release_quarantine(warehouse)
    assert [
        warehouse.read(table).number for table in tables.DETAIL_TABLES
    ] == load_numbers
