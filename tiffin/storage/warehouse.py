"""Read and write the tables under a warehouse root directory."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffin.concurrency import run_concurrently
from tiffin.storage.load import Load
from tiffin.storage.partitioning import PartitionScope
from tiffin.storage.scratch import new_scratch_path
from tiffin.storage.snapshot import Snapshot
from tiffin.storage.sql_names import ViewCatalog
from tiffin.storage.table import Table


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored under ``root``, which must be accessible to all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at ``root``, or a new, empty one in scratch space if omitted."""
        return cls(spark, root.rstrip("/") if root else new_scratch_path(spark))

    def read(self, table: Table) -> Snapshot:
        """Return the table's latest committed snapshot."""
        return Snapshot.latest(
            self.spark, table, f"{self.root}/{table.layer}/{table.name}"
        )

    def read_together(self, tables: Iterable[Table]) -> dict[Table, Snapshot]:
        """Return the latest snapshots of several tables, preserving referential integrity.

        Referenced rows are never deleted, so it is enough to snapshot each child table before its
        parents.
        """
        children_first = sorted(dict.fromkeys(tables), key=lambda table: -table.depth)
        return {table: self.read(table) for table in children_first}

    def load(self, table: Table) -> Load:
        """Begin a load on top of the table's latest snapshot."""
        return Load(self.read(table), ViewCatalog(self.spark, self.root).follow)

    def upsert(
        self,
        table: Table,
        batch_df: DataFrame,
        replacing: PartitionScope = PartitionScope(()),
    ) -> Snapshot:
        """Upsert one batch and commit, leaving the cursor unchanged. See ``Load.upsert``."""
        with self.load(table) as load:
            load.upsert(batch_df, replacing)
            return load.commit()

    def overwrite(self, table: Table, df: DataFrame) -> Snapshot:
        """Replace all rows and reset the cursor. Retained keys keep their surrogate ids."""
        with self.load(table) as load:
            load.upsert(df, PartitionScope(load.stored.partitions()))
            return load.commit({})

    def reset_cursor(self, table: Table) -> Snapshot:
        """Reset the cursor so the next load reprocesses all input. Existing rows are kept."""
        with self.load(table) as load:
            return load.commit({})

    def add_columns(self, table: Table) -> Snapshot:
        """Evolve the stored schema to add newly declared columns, null for existing rows."""
        snapshot = self.read(table)
        existing_columns = snapshot.marker.columns
        if not snapshot.number or existing_columns == table.columns:
            return snapshot
        new_columns = table.columns.keys() - existing_columns.keys()
        if not (
            existing_columns.items() <= table.columns.items()
            and new_columns <= set(table.nullable)
        ):
            raise ValueError(
                f"{table.name}: only nullable columns can be added to a filled table"
            )
        return snapshot.publish(
            replace(
                snapshot.marker,
                number=snapshot.number + 1,
                columns=table.columns,
                received=None,
            )
        )

    def publish_names(self, tables: Iterable[Table], prefix: str = "") -> None:
        """Register tables as SQL views named ``<prefix><layer>.<name>``, refreshed on each load."""
        catalog = ViewCatalog(self.spark, self.root)
        catalog.choose_prefix(prefix)
        view_tasks = {
            table.name: partial(catalog.follow, self.read(table)) for table in tables
        }
        run_concurrently(self.spark, view_tasks)

    def obsolete_folders(self, tables: Iterable[Table], keep: int) -> list[str]:
        """List the partition directories not referenced by each table's last ``keep`` snapshots.

        The library itself never deletes published data.
        """
        return sorted(
            path for table in tables for path in self.read(table).obsolete_folders(keep)
        )
