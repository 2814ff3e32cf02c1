"""Test that streams match a full batch load regardless of arrival order, restarts and replays."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.example import build_ten_order_exports
from tests.support.exports import SourceExports, make_delivery_item
from tests.support.frames import assert_matches_reference, collect_sorted_tuples
from tiffin.catalog import STREAMS
from tiffin.plans.detail.tables import FCT_PRODUCT_SALES
from tiffin.plans.marts.tables import (
    COURIER_LEDGER,
    COURIER_LEDGER_PER_ORDER,
    DAILY_SETTLEMENTS,
)
from tiffin.plans.staging.tables import STG_BONUS_EVENTS
from tiffin.sources.schemas import BONUS_OUTBOX
from tiffin.storage.load import Load
from tiffin.streaming import orders, ratings, replicas
from tiffin.streaming.runner import LandingZone


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to the landing zone and run a stream until it has processed them all."""

    def land_and_run(exports: SourceExports, job, warehouse):
        exports.land(tmp_path / "landing")
        query = job(warehouse, LandingZone(spark, str(tmp_path / "landing")))
        query.awaitTermination()
        return query

    return land_and_run


@pytest.fixture
def replay(deliver, messy_exports, warehouse, monkeypatch):
    """Run a stream over three random batches, failing the first run right after a table commit."""

    def commit_then_fail(load, cursor=None, original_commit=Load.commit):
        original_commit(load, cursor)
        raise OSError("a stop made up for the test")

    def run_with_restart(job):
        first_batch, *remaining_batches = messy_exports.dealt(3)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Load, "commit", commit_then_fail)
            deliver(first_batch, job, warehouse)
        for batch in remaining_batches:
            deliver(batch, job, warehouse)

    return run_with_restart


def read_table_rows(warehouse, table):
    return warehouse.read(table).rows().select(*table.columns)


def test_each_event_is_stored_or_quarantined_exactly_once(
    replay, deliver, warehouse, messy_dir, messy_exports
):
    replay(replicas.stage_outbox)
    idle_query = deliver(SourceExports(), replicas.stage_outbox, warehouse)
    assert sum(progress.numInputRows for progress in idle_query.recentProgress) == 0
    assert_matches_reference(
        read_table_rows(warehouse, STG_BONUS_EVENTS), "stg_bonus_events", messy_dir
    )
    assert_matches_reference(
        replicas.staged_events_by_day(warehouse), "staged_events_by_day", messy_dir
    )
    null_payload_ids = [
        (row[0],) for row in messy_exports.rows[BONUS_OUTBOX] if row[-1] is None
    ]
    assert (
        collect_sorted_tuples(warehouse.read(STG_BONUS_EVENTS).rejected(), "id")
        == null_payload_ids
    )


def test_older_order_version_does_not_overwrite_newer_version(
    replay, warehouse, messy_dir
):
    replay(replicas.keep_current_orders)
    assert_matches_reference(
        read_table_rows(warehouse, replicas.CURRENT_ORDERS), "current_orders", messy_dir
    )


@pytest.mark.parametrize(
    ("name", "table", "amount", "expected"),
    [
        ("sales", FCT_PRODUCT_SALES, "total_sum", "12002.00"),
        ("courier-ledger", COURIER_LEDGER, "courier_reward_sum", "1200.21"),
        ("daily-settlements", DAILY_SETTLEMENTS, "restaurant_reward_sum", "8401.51"),
    ],
)
def test_each_stream_populates_its_target_table(
    deliver, warehouse, name, table, amount, expected
):
    deliver(build_ten_order_exports(), STREAMS[name], warehouse)
    assert collect_sorted_tuples(
        read_table_rows(warehouse, table), f"string(sum({amount}))"
    ) == [(expected,)]


def test_courier_ratings_use_latest_valid_delivery_record(replay, warehouse, messy_dir):
    replay(ratings.keep_courier_ratings)
    assert_matches_reference(
        read_table_rows(warehouse, ratings.COURIER_RATINGS),
        "courier_ratings",
        messy_dir,
    )


def test_reassigned_delivery_is_removed_from_previous_courier(deliver, warehouse):
    exports = SourceExports()
    for item in (
        make_delivery_item("o", "d", "old", 5, 10),
        make_delivery_item("o", "d", "new", 3, 1),
    ):
        exports.deliveries(item)
        deliver(exports, ratings.keep_courier_ratings, warehouse)
    ratings_df = read_table_rows(warehouse, ratings.COURIER_RATINGS).drop("month_start")
    assert collect_sorted_tuples(ratings_df) == [("new", 1, 3.0, 1, 5)]


def test_order_window_counts_are_exact_with_late_and_duplicate_versions(
    replay, warehouse, messy_dir
):
    replay(orders.keep_order_windows)
    assert_matches_reference(
        read_table_rows(warehouse, orders.ORDER_WINDOWS), "order_windows", messy_dir
    )


def test_overdue_orders_are_independent_of_arrival_order(replay, warehouse, messy_dir):
    replay(orders.watch_overdue_orders)
    assert_matches_reference(
        orders.overdue_orders(warehouse), "overdue_orders", messy_dir
    )
    assert (
        "RocksDB"
        in Path(warehouse.root, "_streams/watched_orders/offsets/0").read_text()
    )


def test_idle_order_is_flagged_as_event_time_advances_and_cleared_by_late_version(
    deliver, warehouse
):
    def ingest_and_get_overdue(
        key: str, placed_at: str, status: str, at: str
    ) -> list[tuple]:
        exports = SourceExports()
        exports.order(
            key, "u", "r", f"2023-08-01 {placed_at}", status, f"2023-08-01 {at}"
        )
        deliver(exports, orders.watch_overdue_orders, warehouse)
        return collect_sorted_tuples(
            orders.overdue_orders(warehouse), "order_key", "state"
        )

    assert ingest_and_get_overdue("silent", "12:00", "OPEN", at="14:00") == []
    assert ingest_and_get_overdue("other", "14:00", "OPEN", at="14:00:01") == [
        ("silent", "still_open")
    ]
    assert ingest_and_get_overdue("silent", "12:00", "CLOSED", at="14:00") == []
