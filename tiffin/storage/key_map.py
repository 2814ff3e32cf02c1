"""A persistent mapping from natural keys to dense ids, for consumers that need contiguous ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.keys import assign_dense_ids
from tiffin.storage.snapshot import Snapshot
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse


def define_key_map(name: str, **key_types: str) -> Table:
    """Define a key map table with the given natural key columns and types."""
    columns = {**key_types, "id": "bigint"}
    return Table("keys", name, columns, key=tuple(key_types), has_surrogate=False)


def extend_key_map(warehouse: Warehouse, table: Table, df: DataFrame) -> Snapshot:
    """Assign the next ids to the new keys in ``df``, in key order. Existing ids never change."""
    with warehouse.load(table) as load:
        last_id = load.stored.cursor.get("last_id", 0)
        new_keys = assign_dense_ids(df, load.stored.rows(), table.key, last_id)
        metrics = load.upsert(new_keys, last_id=F.max("id"))
        return load.commit({"last_id": metrics["last_id"] or last_id})
