"""Incremental refresh of aggregate tables from their base tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tiffin.operators.merge import union_all
from tiffin.storage.partitioning import PartitionScope
from tiffin.storage.snapshot import Snapshot
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Summary:
    """A materialized aggregate of a base table. Both use the same monthly partitioning.

    Attributes:
        summarise: aggregates full months of base rows. Also receives the rows of ``dimension``, if
            one is set.
        dimension: a table that supplies descriptive attributes. Its key is part of the summary key.
    """

    table: Table
    base: Table
    summarise: Callable[..., DataFrame]
    dimension: Table | None = None

    def refresh(self, warehouse: Warehouse) -> Snapshot:
        """Recompute the months that changed in the base table, without reading its other months."""
        with warehouse.load(self.table) as load:
            base = warehouse.read(self.base)
            previous_cursor = load.stored.cursor
            dimensions = [warehouse.read(self.dimension)] if self.dimension else []
            cursor = {
                snapshot.table.name: snapshot.number for snapshot in (base, *dimensions)
            }
            if base.is_empty or cursor == previous_cursor:
                return load.stored

            months = base.partitions(
                changed_since=previous_cursor.get(self.base.name, 0)
            )
            if not previous_cursor:
                months |= load.stored.partitions()
            update_dfs = [
                self.summarise(base.rows(months), *(dim.rows() for dim in dimensions))
            ]
            if other_months := load.stored.partitions() - months:
                update_dfs += [
                    self._renamed(
                        load.stored.rows(other_months),
                        dim,
                        previous_cursor[dim.table.name],
                    )
                    for dim in dimensions
                    if dim.partitions(changed_since=previous_cursor[dim.table.name])
                ]
            load.upsert(
                union_all(map(self.table.conform, update_dfs)), PartitionScope(months)
            )
            return load.commit(cursor)

    def _renamed(
        self, summary_df: DataFrame, dimension: Snapshot, last_load_no: int
    ) -> DataFrame:
        """Return the summary rows with stale dimension attributes, updated to current values."""
        join_keys = list(dimension.table.key)
        attribute_cols = sorted(
            self.table.columns.keys() & dimension.table.columns.keys() - set(join_keys)
        )
        struct_expr = f"struct({', '.join(attribute_cols)})"
        changed_dim_df = dimension.changed_since(last_load_no).selectExpr(
            *join_keys, f"{struct_expr} AS lent"
        )
        stale_df = summary_df.join(changed_dim_df, join_keys).where(
            f"lent != {struct_expr}"
        )
        return stale_df.drop(*attribute_cols).select("*", "lent.*")
