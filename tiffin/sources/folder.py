"""Read source tables exported to a directory, one ``<name>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiffin.functions.times import parse_http_date, timestamp_literal
from tiffin.sources.schemas import PAGE_SOURCES, Source
from tiffin.storage.files import get_file_size
from tiffin.storage.snapshot import Cursor


@dataclass(frozen=True)
class SourceFolder:
    """Reads each source with its declared schema, without schema inference."""

    spark: SparkSession
    path: str
    cutoff: date | None = None

    def known_before(self, cutoff: date) -> SourceFolder:
        """Return the sources as of ``cutoff``, excluding rows with a null or invalid timestamp."""
        return replace(self, cutoff=cutoff)

    def arrived_before(self, day: date) -> PointInTimeSources:
        """Return the sources as a load would have seen them at the start of ``day``."""
        return PointInTimeSources(self, day)

    def read(self, source: Source) -> DataFrame:
        """Read a source table, applying the cutoff if one is set."""
        df = self.spark.read.schema(source.schema).parquet(
            f"{self.path}/{source.name}.parquet"
        )
        if self.cutoff is None or source.clock is None:
            return df
        return df.where(_get_arrival_time(source) < timestamp_literal(self.cutoff))

    def size(self, source: Source) -> int:
        """Return the total size of a source's files in bytes."""
        return sum(
            get_file_size(self.spark, file) for file in self.read(source).inputFiles()
        )

    def extract(self, source: Source, cursor: Cursor) -> DataFrame:
        """Return rows for a staging load. Spark pushes the load's cursor filter down to the scan."""
        return self.read(source)


@dataclass(frozen=True)
class PointInTimeSources:
    """Reads each source in arrival order, stopping before the first row dated ``day`` or later."""

    folder: SourceFolder
    day: date

    def extract(self, source: Source, cursor: Cursor) -> DataFrame:
        """Return rows for a staging load."""
        df = self.folder.read(source)
        arrival_col = col(source.arrival)
        if source.clock is None:
            return df
        upper_bound = (
            df.where(_get_arrival_time(source) >= timestamp_literal(self.day))
            .agg(F.min(arrival_col))
            .first()[0]
        )
        return df if upper_bound is None else df.where(arrival_col < upper_bound)


def _get_arrival_time(source: Source) -> Column:
    return (
        parse_http_date(source.clock) if source in PAGE_SOURCES else col(source.clock)
    )
