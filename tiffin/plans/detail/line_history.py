"""An optional history table of all valid payment lines, for tracing the lineage of a sale."""

from __future__ import annotations

from tiffin.plans.detail import candidates
from tiffin.plans.detail.inputs import Input
from tiffin.plans.detail.tables import FCT_PRODUCT_SALES, LINE_MEASURES
from tiffin.sources.schemas import BONUS_OUTBOX
from tiffin.storage.partitioning import LoadPartitioning
from tiffin.storage.snapshot import Snapshot
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

PAYMENT_LINES = Table(
    "detail",
    "payment_lines",
    {
        "event_id": "bigint",
        "line_no": "int",
        "event_ts": "timestamp_ntz",
        "order_key": "string",
        "product_id": "string",
        **LINE_MEASURES,
    },
    key=("event_id", "line_no"),
    has_surrogate=False,
    checks=FCT_PRODUCT_SALES.checks,
    partitioning=LoadPartitioning("event_id"),
    arrival="event_id",
)


def load_line_history(warehouse: Warehouse, source_input: Input) -> Snapshot:
    """Upsert the lines of new payments, and quarantine invalid payloads and lines."""
    with warehouse.load(PAYMENT_LINES) as load:
        saved_cursor = load.stored.cursor
        batch = source_input.after(BONUS_OUTBOX, saved_cursor.get(source_input.name))
        if not batch:
            return load.stored
        load.upsert(candidates.lines(batch.rows))
        return load.commit({**saved_cursor, source_input.name: batch.position})
