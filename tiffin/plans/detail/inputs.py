"""Incremental inputs for the detail loads.

Each detail table saves its own position in the input it was loaded from. Loads are idempotent, so
a table can switch inputs: it reads the new one from the start, and replayed rows change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiffin.operators.rules import filter_valid
from tiffin.plans.staging.envelopes import from_envelopes
from tiffin.plans.staging.tables import STAGING_TABLES
from tiffin.sources.folder import SourceFolder
from tiffin.sources.records import repartition_small_input
from tiffin.sources.schemas import DOCUMENT_SOURCES, RELATIONAL_SOURCES, Source
from tiffin.storage.warehouse import Warehouse


@dataclass(frozen=True)
class InputBatch:
    """Rows in a source's schema, and the position to save once they are loaded."""

    rows: DataFrame
    position: int


class Input(Protocol):
    """An incremental reader of source rows. Its positions are saved under its ``name``."""

    name: str

    def after(self, source: Source, position: int | None) -> InputBatch | None:
        """Return the rows after ``position`` (all rows if unset), or None if there are none."""


class EmptyInput:
    """An input with no rows, for loads that only propagate changes from other tables."""

    name = "none"

    def after(self, source: Source, position: int | None) -> None:
        return None


@dataclass(frozen=True)
class StagedInput:
    """Reads committed staging data. The position is the staging table's load number."""

    warehouse: Warehouse
    name = "staging"

    def after(self, source: Source, position: int | None) -> InputBatch | None:
        snapshot = self.warehouse.read(STAGING_TABLES[source])
        last_load_number = position or 0
        if snapshot.number == last_load_number:
            return None
        if source in RELATIONAL_SOURCES:
            return InputBatch(snapshot.changed_since(last_load_number), snapshot.number)
        if (received_df := snapshot.received_since(last_load_number)) is None:
            return None
        df = filter_valid(received_df)
        if source in DOCUMENT_SOURCES:
            df = from_envelopes(repartition_small_input(df, "seq"), source)
        return InputBatch(df, snapshot.number)


@dataclass(frozen=True)
class SourceInput:
    """Reads source exports directly, bypassing staging. The position is the arrival number."""

    folder: SourceFolder
    name = "source"

    def after(self, source: Source, position: int | None) -> InputBatch | None:
        df = self.folder.read(source)
        arrival_col = col(source.arrival)
        if position is not None:
            df = df.where(arrival_col > position)
        max_arrival = df.agg(F.max(arrival_col)).first()[0]
        return None if max_arrival is None else InputBatch(df, max_arrival)
