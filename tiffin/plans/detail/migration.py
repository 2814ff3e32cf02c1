"""Migration for a sales fact table that was loaded before the delivery feed existed."""

from __future__ import annotations

from tiffin.plans.detail import tables
from tiffin.storage.snapshot import Snapshot
from tiffin.storage.warehouse import Warehouse


def add_delivery_keys(warehouse: Warehouse) -> Snapshot:
    """Add the delivery and courier columns to the fact table, and backfill them from the links.

    Ids and amounts are preserved, and both columns stay null for orders without a link. Each of
    the two steps is a single commit that is skipped if already applied, so an interrupted
    migration can be resumed by rerunning it.
    """
    warehouse.add_columns(tables.FCT_PRODUCT_SALES)
    with warehouse.load(tables.FCT_PRODUCT_SALES) as load:
        parents = warehouse.read_together(
            [tables.DELIVERY_LINKS, *load.table.references.values()]
        )
        links = parents[tables.DELIVERY_LINKS]
        cursor = {**load.stored.cursor, links.table.name: links.number}
        if load.stored.is_empty or cursor == load.stored.cursor:
            return load.stored
        load.fill(links.rows().select("order_ref", *tables.LINK_REFERENCES))
        load.check_keys(parents)
        return load.commit(cursor)
