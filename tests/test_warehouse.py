"""Tests for the detail layer and the marts, using ten orders with hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support.example import add_corrections, build_ten_order_exports
from tests.support.exports import SourceExports, make_delivery_item, make_payment_line
from tests.support.frames import assert_matches_reference, collect_sorted_tuples
from tiffin.catalog import QUERIES, REPORTS
from tiffin.plans.detail import tables
from tiffin.plans.detail.audit import compute_control_totals
from tiffin.plans.detail.inputs import SourceInput
from tiffin.plans.detail.loads import LEGACY_SALES_LOAD, load_tables
from tiffin.plans.detail.migration import add_delivery_keys
from tiffin.plans.detail.order_totals import refresh_order_totals
from tiffin.plans.detail.queries import strict_batch_load, unloaded_input
from tiffin.plans.detail.views import DerivedDetailView, DetailView, StoredDetailView
from tiffin.plans.jobs import load_warehouse
from tiffin.plans.marts import loads, payouts, queries
from tiffin.plans.marts.tables import COURIER_LEDGER, COURIER_PAYOUTS, SETTLEMENT_REPORT
from tiffin.sources.folder import SourceFolder
from tiffin.storage.warehouse import Warehouse

AS_OF = date(2023, 8, 31)
ALL_TABLES = (*tables.DETAIL_TABLES, COURIER_LEDGER, SETTLEMENT_REPORT)


def collect_as_strings(df) -> list[str]:
    return [" ".join(map(str, row)) for row in collect_sorted_tuples(df)]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return build_ten_order_exports().write(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="module")
def corrected_dir(tmp_path_factory) -> str:
    return add_corrections(build_ten_order_exports()).write(
        tmp_path_factory.mktemp("corrected")
    )


@pytest.fixture(scope="module")
def loaded(spark, example_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    load_warehouse(warehouse, SourceFolder(spark, example_dir), AS_OF)
    return warehouse


def test_control_totals(loaded):
    assert collect_as_strings(compute_control_totals(loaded)) == [
        "dm_couriers 5 5 0 0.00",
        "dm_deliveries 6 6 0 130.10",
        "dm_orders 8 8 0 0.00",
        "dm_products 3 3 0 4250.50",
        "dm_restaurants 3 3 0 0.00",
        "dm_timestamps 8 8 0 0.00",
        "dm_users 2 2 0 0.00",
        "fct_product_sales 8 8 0 12002.00",
    ]


def test_ledger_counts_ratings_and_tips_once_per_line(loaded):
    ledger_df = loaded.read(COURIER_LEDGER).rows().select(*COURIER_LEDGER.columns)
    assert collect_as_strings(ledger_df.drop("courier_name")) == [
        f"c1 2023 7 2 2501.00 {14 / 3} 625.25 200.08 200.00 390.08",
        "c2 2023 8 1 3000.00 5.0 750.00 300.00 10.10 309.60",
        f"c3 2023 8 2 6250.50 {11 / 3} 1562.63 312.53 40.00 350.53",
        "c4 2023 8 1 250.50 4.0 62.63 150.00 0.00 150.00",
    ]


def test_per_order_ledger_applies_minimum_pay_to_each_order(spark, example_dir):
    assert collect_as_strings(
        queries.courier_ledger_per_order(spark, example_dir).drop("courier_name")
    ) == [
        "c1 2023 7 2 2501.00 4.5 625.25 350.00 100.00 445.00",
        "c2 2023 8 1 3000.00 5.0 750.00 300.00 10.10 309.60",
        "c3 2023 8 2 6250.50 4.0 1562.63 437.54 20.00 456.54",
        "c4 2023 8 1 250.50 4.0 62.63 150.00 0.00 150.00",
    ]


def test_settlement_report_groups_by_order_date(loaded):
    assert collect_as_strings(
        loaded.read(SETTLEMENT_REPORT).rows().select(*SETTLEMENT_REPORT.columns)
    ) == [
        "r1 Plov 2023-07-31 2 2501.00 100.00 125.05 625.25 1775.75",
        "r1 Plov 2023-08-02 1 3250.50 500.00 0.00 812.63 1937.88",
        "r1 Plov 2023-08-03 1 250.50 0.00 0.00 62.63 187.88",
        "r2 Wok 2023-08-01 1 3000.00 0.00 150.00 750.00 2250.00",
        "r2 Wok 2023-08-02 1 3000.00 0.00 0.00 750.00 2250.00",
    ]


def test_settlement_top_n_reports_omitted_row_count(spark, example_dir):
    assert collect_as_strings(
        queries.settlement_top_n(spark, example_dir, AS_OF, limit=3)
    ) == [
        "1 r1 2023-07-31 2 1775.75 2",
        "2 r1 2023-08-02 1 1937.88 2",
        "3 r1 2023-08-03 1 187.88 2",
    ]


def test_frequent_product_threshold_is_one_thousandth_of_monthly_lines(spark, tmp_path):
    exports = SourceExports()
    exports.payment(
        "o",
        *[make_payment_line("common")] * 2996,
        *[make_payment_line("enough")] * 3,
        make_payment_line("rare"),
    )
    frequent_df = QUERIES["approx_frequent_products"](spark, exports.write(tmp_path))
    assert collect_as_strings(frequent_df) == [
        "2023-08-01 common 2996 3000",
        "2023-08-01 enough 3 3000",
    ]


def test_rerun_creates_no_new_commits(spark, loaded, example_dir):
    load_warehouse(loaded, SourceFolder(spark, example_dir), AS_OF)
    assert {loaded.read(table).number for table in ALL_TABLES} == {1}


@pytest.mark.parametrize("view", DetailView.__annotations__)
def test_stored_detail_view_matches_derived_view(spark, loaded, example_dir, view):
    stored = StoredDetailView(loaded)
    derived = DerivedDetailView.of_folder(spark, example_dir)
    assert collect_sorted_tuples(
        getattr(stored, view).drop("id")
    ) == collect_sorted_tuples(getattr(derived, view))


@pytest.mark.parametrize("name", REPORTS)
def test_report_from_warehouse_matches_report_from_sources(
    spark, loaded, example_dir, name
):
    report_df = REPORTS[name](StoredDetailView(loaded))
    if name in (
        "settlement_orders",
        "approx_delivery_time_quantiles",
        "linked_accounts",
    ):
        assert collect_sorted_tuples(report_df) == collect_sorted_tuples(
            REPORTS[name](DerivedDetailView.of_folder(spark, example_dir))
        )
    else:
        assert_matches_reference(report_df, name, example_dir)


def test_unloaded_input_is_counted_by_reason(spark, tmp_path):
    exports = build_ten_order_exports()
    exports.user("u3", login=None)
    exports.restaurant("r4", "Also sells p1", [("p1", "1000")])
    exports.payment(
        "o1",
        make_payment_line("p1", -1),
        make_payment_line("p9"),
        make_payment_line("p8"),
    )
    exports.deliveries(make_delivery_item("o1", "d9", "c1", rate=6))
    assert collect_sorted_tuples(unloaded_input(spark, exports.write(tmp_path))) == [
        ("delivery_links", "waiting", "unknown delivery", 1),
        ("dm_deliveries", "rejected", "rate is not from 1 to 5", 1),
        ("dm_orders", "waiting", "unknown timestamp", 1),
        ("dm_orders", "waiting", "unknown user", 1),
        ("dm_users", "rejected", "no readable user_login", 1),
        ("fct_product_sales", "rejected", "price is negative", 1),
        ("fct_product_sales", "waiting", "unknown delivery", 1),
        ("fct_product_sales", "waiting", "unknown product", 2),
    ]


def test_ledger_refresh_reports_change_type_per_row(spark, tmp_path):
    exports = build_ten_order_exports()
    exports.deliveries(
        make_delivery_item("o6", "d6", "c5", 4),
        make_delivery_item("o3", "d3", "c2", 3),
        at="2023-09-01",
    )
    changes_df = queries.refresh_courier_ledger(
        spark, exports.write(tmp_path), date(2023, 9, 1)
    )
    assert collect_as_strings(changes_df) == [
        "c1 2023 7 Courier 1 unchanged 390.08 390.08",
        "c2 2023 8 Courier 2 updated 309.60 150.00",
        "c3 2023 8 Courier 3 unchanged 350.53 350.53",
        "c4 2023 8 Courier 4 deleted 150.00 None",
        "c5 2023 8 Courier 5 inserted None 150.00",
    ]


def test_settlement_refresh_preserves_days_before_window(spark, corrected_dir):
    report_df = queries.refresh_settlement_report(
        spark, corrected_dir, as_of=date(2023, 9, 2)
    )
    assert collect_as_strings(
        report_df.select("restaurant_name", "settlement_date", "orders_total_sum")
    ) == [
        "Plov 2023-07-31 2501.00",
        "Plov 2023-08-03 1501.00",
        "Wok 2023-08-01 3000.00",
        "Wok & Roll 2023-08-02 3000.00",
        "Wok & Roll 2023-08-10 1000.00",
    ]


def test_payout_run_reports_adjustments_for_late_corrections(spark, tmp_path):
    exports = build_ten_order_exports()
    exports.deliveries(
        make_delivery_item("o6", "d6", "c5", 4), at="2023-09-10 00:00:00"
    )
    payouts_df = queries.courier_payout_run(
        spark, exports.write(tmp_path), pay_day=date(2023, 9, 10)
    )
    assert collect_as_strings(payouts_df) == [
        "c2 1 309.60 1 309.60 0.00",
        "c3 2 456.54 2 456.54 0.00",
        "c4 1 150.00 0 0.00 -150.00",
        "c5 0 0.00 1 150.00 150.00",
    ]


def test_payout_write_is_idempotent_and_preserves_other_months(loaded):
    for pay_day in (date(2023, 8, 10), date(2023, 9, 10), date(2023, 9, 10)):
        payouts.write_payout_list(loaded, StoredDetailView(loaded), pay_day)
    totals_df = (
        loaded.read(COURIER_PAYOUTS).rows().groupBy("month_start").sum("paid_sum")
    )
    assert collect_as_strings(totals_df) == ["2023-07-01 445.00", "2023-08-01 916.14"]


def test_migration_preserves_ids_and_sales_without_delivery(
    spark, warehouse, example_dir
):
    source_input = SourceInput(SourceFolder(spark, example_dir))
    load_tables(warehouse, source_input, [tables.DM_PRODUCTS, tables.DELIVERY_LINKS])
    legacy = LEGACY_SALES_LOAD.run(warehouse, source_input)
    assert "courier_ref" not in legacy.rows().columns

    warehouse.add_columns(tables.FCT_PRODUCT_SALES)
    migrated = add_delivery_keys(warehouse)
    assert add_delivery_keys(warehouse).number == migrated.number
    assert collect_sorted_tuples(
        migrated.rows(), "id", "total_sum"
    ) == collect_sorted_tuples(legacy.rows(), "id", "total_sum")

    sales_df = StoredDetailView(warehouse).sales
    assert collect_sorted_tuples(
        sales_df.where("courier_id IS NULL"), "order_key", "delivery_id"
    ) == [("o7", None)]
    assert_matches_reference(
        sales_df.where("courier_id IS NOT NULL"), "fct_product_sales", example_dir
    )

    refresh_order_totals(warehouse)
    assert collect_sorted_tuples(
        loads.restate_daily_settlements(warehouse).rows(), "sum(orders_count)"
    ) == [(7,)]
    assert collect_sorted_tuples(
        loads.restate_ledger(warehouse).rows(), "sum(orders_count)"
    ) == [(6,)]


def test_strict_load_blocks_on_invalid_batch_until_corrected(
    spark, warehouse, tmp_path
):
    def run_strict_load(rate: int) -> list[str]:
        exports = SourceExports()
        exports.deliveries(
            make_delivery_item("o", "first", "c"), at="2023-08-01 12:14:59"
        )
        exports.deliveries(
            make_delivery_item("o", "good", "c"), at="2023-08-01 12:15:00"
        )
        exports.deliveries(
            make_delivery_item("o", "doubtful", "c", rate), at="2023-08-01 12:29:59"
        )
        exports.deliveries(
            make_delivery_item("o", "last", "c"), at="2023-08-01 12:30:00"
        )
        batches_df = strict_batch_load(spark, exports.write(tmp_path), warehouse.root)
        return [state for *_, state in collect_sorted_tuples(batches_df)]

    for _ in range(2):
        assert run_strict_load(rate=0) == ["committed", "failed", "blocked"]
    snapshot = warehouse.read(tables.DM_DELIVERIES)
    assert collect_sorted_tuples(snapshot.rows(), "delivery_id") == [("first",)]
    assert snapshot.cursor["last_committed_batch"] == str(datetime(2023, 8, 1, 12))
    assert collect_sorted_tuples(snapshot.rejected(), "delivery_id") == [("doubtful",)]

    assert run_strict_load(rate=1) == ["committed"] * 3
    assert warehouse.read(tables.DM_DELIVERIES).rows().count() == 4


def test_load_warehouse_handles_empty_sources(spark, warehouse, tmp_path):
    load_warehouse(
        warehouse, SourceFolder(spark, SourceExports().write(tmp_path)), AS_OF
    )
    assert payouts.amounts_owed(warehouse).isEmpty()
    assert (
        collect_sorted_tuples(
            compute_control_totals(warehouse), "row_count", "control_sum"
        )
        == [(0, 0)] * 8
    )
