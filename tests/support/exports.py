"""Builders for source exports. All people, places and IDs are synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from random import Random
from typing import Any
from uuid import uuid4

import pandas as pd
import pyarrow.parquet as pq

from tests.support.frames import make_arrow_table
from tiffin.sources import schemas
from tiffin.sources.records import PAYMENT_EVENT
from tiffin.sources.schemas import ALL_SOURCES, Source

DEFAULT_TS = "2023-08-01 12:00:00"
_HTTP_DATE_FORMAT = "%a, %d %b %Y %H:%M:%S GMT"


def make_payment_line(
    product: Any, cost: Any = 100, paid: Any = 0, granted: Any = 0, **overrides: Any
) -> dict:
    """Build a payment line. ``paid`` and ``granted`` are bonus amounts."""
    return {
        "product_id": product,
        "quantity": 1,
        "price": cost,
        "product_cost": cost,
        "bonus_payment": paid,
        "bonus_grant": granted,
        **overrides,
    }


def make_delivery_item(
    order: Any,
    delivery: Any,
    courier: Any,
    rate: Any = 5,
    tip: Any = 0,
    **overrides: Any,
) -> dict:
    """Build a delivery feed item."""
    return {
        "order_id": order,
        "delivery_id": delivery,
        "courier_id": courier,
        "address": f"{delivery} Test Street",
        "delivery_ts": DEFAULT_TS,
        "rate": rate,
        "sum": 100,
        "tip_sum": tip,
        **overrides,
    }


def parse_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


class SourceExports:
    """In-memory rows for all eight sources, with auto-incrementing arrival numbers per source."""

    def __init__(self) -> None:
        self.rows: dict[Source, list[tuple]] = {source: [] for source in ALL_SOURCES}

    @classmethod
    def read(cls, source_dir: str) -> SourceExports:
        exports = cls()
        for source, rows in exports.rows.items():
            table = pq.read_table(f"{source_dir}/{source.name}.parquet").sort_by(
                source.arrival
            )
            rows.extend(tuple(row.values()) for row in table.to_pylist())
        return exports

    def write(self, base_dir: Path) -> str:
        """Write the sources as Parquet to a new subdirectory of ``base_dir`` and return its path."""
        output_dir = base_dir / uuid4().hex
        output_dir.mkdir()
        for source, rows in self.rows.items():
            pq.write_table(
                make_arrow_table(source.schema, rows),
                output_dir / f"{source.name}.parquet",
            )
        return str(output_dir)

    def land(self, landing_dir: Path) -> None:
        """Add one Parquet file per source to the landing directory."""
        for source, rows in self.rows.items():
            (landing_dir / source.name).mkdir(parents=True, exist_ok=True)
            path = landing_dir / source.name / f"{uuid4().hex}.parquet"
            pq.write_table(make_arrow_table(source.schema, rows), path)

    def dealt(self, num_batches: int) -> list[SourceExports]:
        """Split the rows randomly into batches to simulate out-of-order arrival."""
        batches = [SourceExports() for _ in range(num_batches)]
        rng = Random(7)
        for source, rows in self.rows.items():
            for row in rows:
                rng.choice(batches).rows[source].append(row)
        return batches

    def known_before(self, cutoff: datetime) -> SourceExports:
        """Return a snapshot of the rows with a valid timestamp before ``cutoff``.

        Sources without a timestamp column are included in full.
        """
        snapshot = SourceExports()
        for source, rows in self.rows.items():
            if source.clock:
                timestamps = make_arrow_table(source.schema, rows)[
                    source.clock
                ].to_pylist()
                if source in schemas.PAGE_SOURCES:
                    timestamps = pd.to_datetime(
                        timestamps, format=_HTTP_DATE_FORMAT, errors="coerce"
                    )
                rows = [
                    row
                    for row, ts in zip(rows, timestamps, strict=True)
                    if ts and ts < cutoff
                ]
            snapshot.rows[source] = rows
        return snapshot

    def add(self, source: Source, *values: Any) -> None:
        rows = self.rows[source]
        rows.append((rows[-1][0] + 1 if rows else 0, *values))

    def repeat_last(self, source: Source, times: int = 1) -> None:
        self.rows[source] += self.rows[source][-1:] * times

    def user(
        self,
        user_id: str,
        name: str | None = "Name",
        login: str | None = "",
        at: str | None = DEFAULT_TS,
    ) -> None:
        self.add(schemas.USER_DOCS, user_id, name, login, parse_timestamp(at))

    def restaurant(
        self,
        restaurant_id: str,
        name: str | None = "Name",
        menu: Iterable[tuple[str | None, str | None]] | None = (),
        at: str | None = DEFAULT_TS,
    ) -> None:
        """Add a restaurant document. ``menu`` holds ``(product_id, price)`` pairs."""
        menu_items = menu and [
            {
                "_id": product_id,
                "name": f"Dish {product_id}",
                "price": price and Decimal(price),
            }
            for product_id, price in menu
        ]
        self.add(
            schemas.RESTAURANT_DOCS,
            restaurant_id,
            name,
            menu_items,
            parse_timestamp(at),
        )

    def order(
        self,
        order_id: str,
        user_id: str | None,
        restaurant_id: str | None,
        order_ts: str | None = DEFAULT_TS,
        status: str | None = "CLOSED",
        at: str | None = DEFAULT_TS,
    ) -> None:
        references = ({"id": restaurant_id}, {"id": user_id})
        self.add(
            schemas.ORDER_DOCS,
            order_id,
            parse_timestamp(order_ts),
            status,
            *references,
            parse_timestamp(at),
        )

    def event(
        self, payload: str | None, event_type: str = PAYMENT_EVENT, at: str = DEFAULT_TS
    ) -> None:
        self.add(schemas.BONUS_OUTBOX, parse_timestamp(at), event_type, payload)

    def payment(self, order_id: Any, *lines: Any, at: str = DEFAULT_TS) -> None:
        self.event(json.dumps({"order_id": order_id, "product_payments": lines}), at=at)

    def response(
        self, feed: Source, body: str | None, at: str | None = DEFAULT_TS
    ) -> None:
        date_header = at and parse_timestamp(at).strftime(_HTTP_DATE_FORMAT)
        self.add(feed, f"request-{len(self.rows[feed])}", date_header, body)

    def couriers(self, **names: str | None) -> None:
        items = [
            {"_id": courier_id, "name": name} for courier_id, name in names.items()
        ]
        self.response(schemas.COURIER_PAGES, json.dumps(items))

    def deliveries(self, *items: Any, at: str | None = DEFAULT_TS) -> None:
        self.response(schemas.DELIVERY_PAGES, json.dumps(items), at)
