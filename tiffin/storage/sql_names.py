"""Spark catalog views that make a warehouse's tables queryable by name in plain SQL."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tiffin.storage import files
from tiffin.storage.snapshot import STORED, Snapshot, empty_table_sql


@dataclass(frozen=True)
class ViewCatalog:
    """Manages the SQL views of the warehouse under ``root``.

    The view setting is persisted in the warehouse, so every load refreshes its table's view in
    whichever session it runs. With a shared metastore, all sessions see the update. Without one, a
    new session must republish the views, which reads no rows.
    """

    spark: SparkSession
    root: str

    @property
    def prefix(self) -> str | None:
        """The prefix of each layer's database name, or None if views are not enabled."""
        count = files.count_records(self.spark, self._folder)
        return files.read_record(self.spark, self._folder, count) if count else None

    def choose_prefix(self, prefix: str) -> None:
        """Enable views from now on, in databases whose names start with ``prefix``."""
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError("a prefix may only have letters, digits and underscores")
        if prefix != self.prefix:
            number = files.count_records(self.spark, self._folder) + 1
            files.publish_record(self.spark, self._folder, number, prefix)

    def follow(self, snapshot: Snapshot) -> None:
        """Atomically point the table's view at the snapshot, if a view is enabled for it."""
        if not snapshot.table.sql_name or (prefix := self.prefix) is None:
            return
        view_name = prefix + snapshot.table.sql_name
        columns = snapshot.table.public_columns
        query = empty_table_sql(columns)
        if paths := snapshot.paths(STORED):
            folders = ",".join(
                path.removeprefix(f"{snapshot.folder}/") for path in paths
            )
            source_glob = (
                f"{files.qualify_path(self.spark, snapshot.folder)}/{{{folders}}}"
            )
            query = f"SELECT {', '.join(columns)} FROM parquet.`{source_glob}`"

        database = view_name.partition(".")[0]
        location = files.qualify_path(self.spark, f"{self._folder}/{database}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location!r}"
        )
        ddl_command = "ALTER" if self.spark.catalog.tableExists(view_name) else "CREATE"
        self.spark.sql(f"{ddl_command} VIEW {view_name} AS {query}")

    @property
    def _folder(self) -> str:
        return f"{self.root}/_sql_names"
