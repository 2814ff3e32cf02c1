"""Test jobs that compare a past snapshot with the current one, using reference SQL for both."""

from __future__ import annotations

import json
import re
from datetime import date, datetime
from operator import itemgetter

import pytest

from tests.support.environment import get_sample_dir
from tests.support.exports import SourceExports
from tests.support.frames import get_reference_rows, collect_sorted_tuples
from tiffin.plans.marts import queries
from tiffin.plans.queries import quarantine_release
from tiffin.sources.schemas import BONUS_OUTBOX, DELIVERY_PAGES

COURIER_MONTH_KEY = ("courier_id", "settlement_year", "settlement_month")
AMOUNT_COLUMNS = ("orders_count", "orders_total_sum", "courier_reward_sum")


@pytest.fixture
def then_and_now(messy_exports, messy_dir, tmp_path):
    def get_snapshots(name: str, key: tuple[str, ...], cutoff: datetime) -> list[dict]:
        folders = (messy_exports.known_before(cutoff).write(tmp_path), messy_dir)
        return [
            {
                tuple(row[column] for column in key): row
                for row in get_reference_rows(name, folder)
            }
            for folder in folders
        ]

    return get_snapshots


def test_ledger_refresh(spark, messy_dir, then_and_now):
    previous, current = then_and_now(
        "courier_ledger", COURIER_MONTH_KEY, datetime(2024, 3, 1)
    )
    expected = []
    for key in sorted(previous | current):
        old, new = previous.get(key, {}), current.get(key, {})
        if old and new:
            change_type = "unchanged" if old == new else "updated"
        else:
            change_type = "deleted" if old else "inserted"
        rewards = (row.get("courier_reward_sum") for row in (old, new))
        expected.append((*key, (new or old)["courier_name"], change_type, *rewards))
    assert (
        collect_sorted_tuples(queries.refresh_courier_ledger(spark, messy_dir))
        == expected
    )


def test_payout_run(spark, messy_dir, then_and_now):
    previous, current = then_and_now(
        "courier_ledger_per_order", COURIER_MONTH_KEY, datetime(2024, 3, 10)
    )
    expected = []
    for key in sorted(key for key in previous | current if key[1:] == (2024, 2)):
        paid, owed = (
            [
                snapshot.get(key, {}).get(column, 0)
                for column in ("orders_count", "courier_reward_sum")
            ]
            for snapshot in (previous, current)
        )
        expected.append((key[0], *paid, *owed, owed[1] - paid[1]))
    assert (
        collect_sorted_tuples(queries.courier_payout_run(spark, messy_dir)) == expected
    )


def repair_payload(text: str | None) -> str | None:
    """Fix decimal commas in a payload or page, and default missing payment fields to zero.

    Floats are written back as strings, preserving their original formatting.
    """
    try:
        payload = json.loads(text, parse_float=str)
    except (TypeError, ValueError):
        return text
    amount_fields = ("price", "product_cost", "bonus_payment", "bonus_grant")
    is_payment = isinstance(payload, dict)
    records = payload.get("product_payments") if is_payment else payload
    for record in records if isinstance(records, list) else ():
        if isinstance(record, dict):
            for key in ("quantity", *amount_fields) if is_payment else ():
                record.setdefault(key, 0)
            for key in (*amount_fields, "sum", "tip_sum"):
                if re.fullmatch("[0-9]+,[0-9]{2}", str(record.get(key))):
                    record[key] = record[key].replace(",", ".")
    return json.dumps(payload)


def test_quarantine_release(spark, tmp_path):
    exports = SourceExports.read(folder := get_sample_dir("sf0.01"))
    for source in (BONUS_OUTBOX, DELIVERY_PAGES):
        exports.rows[source] = [
            (*row[:-1], repair_payload(row[-1])) for row in exports.rows[source]
        ]
    old, new = (
        {
            itemgetter(*COURIER_MONTH_KEY)(row): itemgetter(*AMOUNT_COLUMNS)(row)
            for row in get_reference_rows("courier_ledger_per_order", source_dir)
        }
        for source_dir in (folder, exports.write(tmp_path))
    )
    assert old != new
    expected = [
        key + old.get(key, (0, 0, 0)) + new.get(key, (0, 0, 0)) for key in old | new
    ]
    assert collect_sorted_tuples(quarantine_release(spark, folder)) == sorted(expected)


def test_settlement_refresh(spark, messy_dir, then_and_now):
    key = ("restaurant_id", "settlement_date")
    previous, current = then_and_now("daily_settlements", key, datetime(2024, 3, 1))
    rows = [
        row
        for (_, day), row in previous.items()
        if date(2024, 1, 29) <= day < date(2024, 2, 29)
    ]
    rows += [
        row
        for (_, day), row in current.items()
        if date(2024, 2, 29) <= day <= date(2024, 3, 31)
    ]
    expected = sorted(
        tuple(row.values()) for row in rows if row["restaurant_reward_sum"] >= 0
    )
    assert (
        collect_sorted_tuples(queries.refresh_settlement_report(spark, messy_dir))
        == expected
    )
