"""Tests that each query matches its reference SQL on the sample data plus edge-case rows."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support.frames import assert_tables_equal, run_duckdb_sql
from tiffin.catalog import QUERIES
from tiffin.sql_definitions import build_sql_definition

DIMENSIONS = (
    "dm_users",
    "dm_restaurants",
    "dm_products",
    "dm_timestamps",
    "dm_orders",
    "dm_couriers",
    "dm_deliveries",
)

SAME_NAME_DEFINITIONS = (
    "stg_bonus_ranks",
    "stg_bonus_users",
    "stg_bonus_events",
    "payment_lines",
    "delivery_links",
    "fct_product_sales",
    "detail_layer_load",
    "strict_batch_load",
    "courier_ledger",
    "courier_ledger_per_order",
    "settlement_report",
    "settlement_top_n",
    "scan_id_cursor",
    "scan_ts_cursor",
    "page_batch_limit",
    "batch_high_water_mark",
    "upsert_by_key",
    "assign_surrogate_keys",
    "check_not_null",
    "check_ranges",
    "check_unique",
    "check_foreign_keys",
    "check_negative_settlements",
    "conform_types",
    "column_defaults",
    "payload_schema_drift",
    "cursor_missed_documents",
    "feed_lag_profile",
    "feed_health",
    "ledger_variance",
    "unsettled_revenue",
    "delivery_sum_reconciliation",
    "cancelled_order_payouts",
    "shared_product_overcount",
    "order_margin",
    "product_price_history",
    "price_at_order_audit",
    "loyalty_rank_assignment",
    "bonus_running_balance",
    "tiered_payout",
    "ledger_orders",
    "settlement_orders",
    "courier_tier_moves",
    "courier_shifts",
    "top_products_per_restaurant",
    "product_pairs",
    "revenue_rollup",
    "restaurant_trailing_revenue",
    "order_status_durations",
    "user_cohort_retention",
)

DEFINITIONS = {
    **{name: name for name in SAME_NAME_DEFINITIONS},
    "approx_frequent_products": "frequent_products",
    "warehouse_full_load": "amounts_owed",
    "overlapping_layer_runs": "amounts_owed",
}


@pytest.fixture(scope="module")
def results(request, spark, messy_dir) -> Iterator[dict[str, Future[pa.Table]]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, messy_dir).toArrow()

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DIMENSIONS)
def test_dimension_matches_reference_sql_and_has_unique_ids(results, messy_dir, name):
    table = results[name].result()
    assert_tables_equal(
        table.drop_columns("id"), run_duckdb_sql(build_sql_definition(name), messy_dir)
    )
    assert len(table["id"].drop_null().unique()) == len(table)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_reference_sql(results, messy_dir, name):
    assert_tables_equal(
        results[name].result(),
        run_duckdb_sql(build_sql_definition(DEFINITIONS[name]), messy_dir),
    )
