"""Snapshot reads of a table as of its latest committed load."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.joins import broadcast_rows, lookup, split_by_keys
from tiffin.storage import files
from tiffin.storage.table import Table

Cursor = Mapping[str, Any]

# Possible outcomes for an input row.
STORED = "stored"
REJECTED = "rejected"
WAITING = "waiting"

# Broadcasts are built on the driver alone. When each row is looked up only about once, that quickly
# becomes slower than a shuffle.
_BROADCAST_SHARE_FOR_FACTS = 1 / 16


class ConcurrentLoadError(Exception):
    """Another run has committed to the table since this one read it. Retry the load."""


class Partition(NamedTuple):
    """Partition metadata: the load that last changed it, and its folder (None if emptied)."""

    outcome: str
    number: int
    load_no: int
    folder: str | None


@dataclass(frozen=True)
class CommitMarker:
    """The metadata file that atomically commits a load's partitions and cursor.

    Attributes:
        number: the load number, starting at 1. A table with no loads is at 0.
        cursor: the position up to which the load has read its input.
        columns: the table's declared schema.
        last_id: the highest surrogate id assigned so far or, for a log table, the highest position.
        set_aside_type: the schema of rejected and waiting rows, as a struct type.
        received: the folder with this load's input, if it is persisted for the downstream layer.
    """

    number: int = 0
    cursor: Cursor = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    last_id: int = 0
    partitions: Sequence[Partition] = ()
    set_aside_type: str | None = None
    received: str | None = None


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table. Later loads write to new folders and do not affect it."""

    spark: SparkSession
    table: Table
    folder: str
    marker: CommitMarker

    @classmethod
    def latest(cls, spark: SparkSession, table: Table, folder: str) -> Snapshot:
        """Return the latest snapshot of the table in ``folder``."""
        number = files.count_records(spark, f"{folder}/_markers")
        return cls(spark, table, folder, _read_commit_marker(spark, folder, number))

    @property
    def number(self) -> int:
        """The number of loads committed so far."""
        return self.marker.number

    @property
    def cursor(self) -> Cursor:
        """The cursor committed with this snapshot."""
        return self.marker.cursor

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return not self.paths(STORED)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast, based on the number of ids assigned."""
        limit_fraction = (
            _BROADCAST_SHARE_FOR_FACTS if self.table.grows_with_facts else 1
        )
        return (
            self.table.has_surrogate
            and self.marker.last_id < limit_fraction * broadcast_rows(self.spark)
        )

    def are_few(self, key_count: int) -> bool:
        """Return whether it is worth prefiltering the table to this many keys before a join."""
        return key_count < min(self.marker.last_id / 2, broadcast_rows(self.spark))

    def partitions(self, changed_since: int = 0) -> set[int]:
        """Return the partitions with inserts, updates or deletes after the given load number."""
        stored = (
            partition
            for partition in self.marker.partitions
            if partition.outcome == STORED
        )
        return {
            partition.number
            for partition in stored
            if partition.load_no > changed_since
        }

    def rows(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given partitions. No other files are opened."""
        return self._read(self.table.stored_columns, self.paths(STORED, partitions))

    def changed_since(self, number: int) -> DataFrame:
        """Return the rows inserted or updated after the given load number."""
        return self.rows(self.partitions(number)).where(f"load_no > {number}")

    def attach(
        self,
        rows: DataFrame,
        on: tuple[str, str],
        columns: Iterable[str],
        partitions: Collection[int] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Left-join ``columns`` of this table, given as SQL expressions, to ``rows``.

        ``on`` names the join key in ``rows``, then the one in this table. If there are few keys
        (see :meth:`are_few`), ``among`` can be any cheap DataFrame that contains all of them under
        the same column name. It prefilters the table so that the remaining rows are not shuffled.
        """
        return self.join(rows, self.lend(on, columns, partitions, among), on[:1])

    def lend(
        self,
        on: tuple[str, str],
        columns: Iterable[str],
        partitions: Collection[int] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Build the lookup side of the join performed by :meth:`attach`."""
        left_key, right_key = on
        lookup_df = self.rows(partitions).selectExpr(
            f"{right_key} AS {left_key}", *columns
        )
        if among is None or self.is_small:
            return lookup_df
        return split_by_keys(lookup_df, among.select(left_key).distinct(), [left_key])[
            0
        ]

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Left-join ``lookup_df``, read from this table, choosing the strategy by table size."""
        if self.is_small:
            return rows.join(lookup_df.hint("broadcast"), list(key), "left")
        return lookup(rows, lookup_df.hint("merge"), key, "left")

    def waiting(self) -> DataFrame | None:
        """Return waiting rows with their ``waiting_for`` column, or None if there are none."""
        return (
            self.set_aside(WAITING).select("set_aside.*")
            if self.paths(WAITING)
            else None
        )

    def rejected(self) -> DataFrame | None:
        """Return quarantined rows with ``reason`` and ``load_no``, or None if there are none."""
        if not self.paths(REJECTED):
            return None
        return self.set_aside(REJECTED).select("set_aside.*", "load_no")

    def set_aside(
        self, outcome: str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read rejected or waiting rows as stored: a ``set_aside`` struct and its ``load_no``."""
        columns = {"set_aside": self.marker.set_aside_type, "load_no": "bigint"}
        return self._read(columns, self.paths(outcome, partitions))

    def received_since(self, number: int) -> DataFrame | None:
        """Return the input persisted after the given load number, or None if there is none."""
        load_numbers = range(number + 1, self.number + 1)
        input_folders = (
            _read_commit_marker(self.spark, self.folder, load_no).received
            for load_no in load_numbers
        )
        paths = [f"{self.folder}/{folder}" for folder in input_folders if folder]
        return self.spark.read.parquet(*paths) if paths else None

    def paths(
        self, outcome: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the data folders for an outcome, optionally limited to the given partitions."""
        return [
            f"{self.folder}/{partition.folder}"
            for partition in self.marker.partitions
            if partition.outcome == outcome and partition.folder
            if partitions is None or partition.number in partitions
        ]

    def obsolete_folders(self, keep: int) -> list[str]:
        """Return old partition folders that none of the last ``keep`` loads reference."""
        oldest_retained = _read_commit_marker(
            self.spark, self.folder, max(self.number + 1 - keep, 0)
        )
        in_use = {partition.folder for partition in oldest_retained.partitions}
        # Folder names are prefixed with the number of the load that wrote them.
        return [
            f"{self.folder}/{folder}"
            for folder in files.glob_paths(
                self.spark, self.folder, "*/rows/outcome=*/part=*"
            )
            if int(folder.partition("-")[0]) <= oldest_retained.number
            and folder not in in_use
        ]

    def publish(self, marker: CommitMarker) -> Snapshot:
        """Commit the next load by writing its marker, and return the new snapshot."""
        marker_json = json.dumps(asdict(marker))
        if not files.publish_record(
            self.spark, f"{self.folder}/_markers", marker.number, marker_json
        ):
            raise ConcurrentLoadError(
                f"{self.table.name} already has a load {marker.number}"
            )
        return Snapshot(self.spark, self.table, self.folder, marker)

    def _read(self, columns: Mapping[str, str], paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.sql(empty_table_sql(columns))
        schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
        return self.spark.read.schema(schema).parquet(*paths)


def empty_table_sql(columns: Mapping[str, str]) -> str:
    """Build a SQL query that returns no rows and has the given column names and types."""
    null_columns = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return f"SELECT {', '.join(null_columns)} WHERE false"


def _read_commit_marker(spark: SparkSession, folder: str, number: int) -> CommitMarker:
    if number == 0:
        return CommitMarker()
    values = json.loads(files.read_record(spark, f"{folder}/_markers", number))
    return CommitMarker(
        **{
            **values,
            "partitions": [Partition(*entry) for entry in values["partitions"]],
        }
    )
