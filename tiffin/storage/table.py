"""Warehouse table definitions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tiffin.operators.rules import Rule, not_null_rules
from tiffin.storage.partitioning import (
    IdRangePartitioning,
    LoadPartitioning,
    MonthPartitioning,
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    Attributes:
        layer, name: the table's location in the warehouse.
        columns: name and type of each column supplied by a load.
        key: the columns that uniquely identify a row.
        version: the ordering columns used to pick the latest row per key. If empty, a batch must
            have one row per key, which always overwrites the stored row.
        has_surrogate: whether rows also get a surrogate key, ``id``, that is stable across loads.
        write_once: columns that are never updated after insert.
        nullable: the only columns that may be null.
        checks: additional row-level validation rules.
        references: maps each foreign key column to the table whose surrogate key it holds.
        partitioning: the table's partitioning scheme.
        arrival: an input column that increases in arrival order, used to partition the
            quarantine. If unset, the quarantine uses the table's partitioning.
        grows_with_facts: whether the table has about as many rows as the tables that reference it.
        sql_name: the ``layer.name`` used to query the table in SQL.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    has_surrogate: bool = True
    write_once: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    checks: tuple[Rule, ...] = ()
    references: Mapping[str, Table] = field(default_factory=dict)
    partitioning: IdRangePartitioning | LoadPartitioning | MonthPartitioning = (
        IdRangePartitioning("id")
    )
    arrival: str | None = None
    sql_name: str | None = None
    grows_with_facts: bool = False

    @property
    def rules(self) -> tuple[Rule, ...]:
        """All validation rules that a stored row must pass."""
        return (
            not_null_rules(
                *(name for name in self.columns if name not in self.nullable)
            )
            + self.checks
        )

    @property
    def depth(self) -> int:
        """The length of the longest foreign key chain starting from this table."""
        return max((parent.depth + 1 for parent in self.references.values()), default=0)

    @property
    def is_partitioned_by_surrogate(self) -> bool:
        """Whether a row's partition is only known once its surrogate key is assigned."""
        return self.has_surrogate and self.partitioning.column == "id"

    @property
    def is_ranged_by_key(self) -> bool:
        """Whether the table is range-partitioned on one of its key columns."""
        return (
            isinstance(self.partitioning, IdRangePartitioning)
            and self.partitioning.column in self.key
        )

    @property
    def quarantine_partitioning(
        self,
    ) -> IdRangePartitioning | LoadPartitioning | MonthPartitioning:
        """The partitioning scheme for quarantined rows."""
        return (
            IdRangePartitioning(self.arrival, wide=True)
            if self.arrival
            else self.partitioning
        )

    @property
    def public_columns(self) -> dict[str, str]:
        """The declared columns, preceded by the surrogate key if there is one."""
        return (
            {"id": "bigint", **self.columns}
            if self.has_surrogate
            else dict(self.columns)
        )

    @property
    def stored_columns(self) -> dict[str, str]:
        """The columns on disk. ``load_no`` and ``action`` record a row's last change."""
        return {**self.public_columns, "load_no": "bigint", "action": "string"}

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast the declared columns in schema order, then any extra SQL expressions."""
        cast_exprs = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        return df.selectExpr(*cast_exprs, *extra_exprs)
