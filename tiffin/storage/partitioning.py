"""Table partitioning schemes. A load rewrites only the partitions it affects."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column

# The first ranges hold about 180,000 ids each. Later ones grow to 0.3% of the preceding ids, so no
# table exceeds 10,000 partitions. A wide range spans 64 regular ranges.
_RANGES_PER_DOUBLING = 256
_IDS_IN_FIRST_DOUBLING = 1 << 26
_WIDE_RANGE_FACTOR = 64

# Large enough to avoid small files, and small enough to distribute a table evenly across tasks.
_IDS_PER_BUCKET = 1 << 16


@dataclass(frozen=True)
class IdRangePartitioning:
    """Partition by ranges of an id that increases over time, so recent rows are co-located.

    Set ``wide`` when the ids are sparse.
    """

    column: str
    wide: bool = False

    @property
    def number(self) -> str:
        """SQL expression for a row's partition number."""
        doublings = f"log2(1 + greatest({self.column}, 0) / {_IDS_IN_FIRST_DOUBLING})"
        ranges_per_doubling = _RANGES_PER_DOUBLING / (
            _WIDE_RANGE_FACTOR if self.wide else 1
        )
        return f"int({ranges_per_doubling}D * {doublings})"

    @property
    def stretch(self) -> str:
        """SQL expression for a row's id bucket. Repartitioning by it keeps the file count low."""
        return f"{self.column} DIV {_IDS_PER_BUCKET}"


@dataclass(frozen=True)
class LoadPartitioning:
    """Partition a log table by load number. Rows above the maximum ``column`` are appended."""

    column: str
    number = "int(load_no)"


@dataclass(frozen=True)
class MonthPartitioning:
    """Partition by the month of a date or timestamp, or by a year ``column`` and a ``month``."""

    column: str
    month: str | None = None

    @property
    def number(self) -> str:
        """SQL expression for a row's partition number, such as 202403."""
        if self.month:
            return f"coalesce({self.column} * 100 + {self.month}, 0)"
        return f"coalesce(year({self.column}) * 100 + month({self.column}), 0)"


@dataclass(frozen=True)
class PartitionScope:
    """The rows in a set of partitions, optionally filtered by a condition."""

    partitions: Collection[int]
    condition: Column | None = None


def get_month_partitions(first: date, last: date) -> list[int]:
    """Return the :class:`MonthPartitioning` partitions that cover an inclusive date range."""
    month_indexes = range(
        first.year * 12 + first.month - 1, last.year * 12 + last.month
    )
    return [index // 12 * 100 + index % 12 + 1 for index in month_indexes]
