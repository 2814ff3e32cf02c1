"""Helpers for building small DataFrames and comparing results with each other or reference SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.sources.schemas import ALL_SOURCES
from tiffin.sql_definitions import build_sql_definition


def make_arrow_table(ddl: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(ddl: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(ddl, rows), StructType.fromDDL(ddl)
    )


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the given SQL expressions (default: all columns) as tuples, sorted nulls first."""
    rows = (tuple(row.values()) for row in collect_dicts(df.selectExpr(*exprs or "*")))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a DuckDB statement against the exports in ``source_dir`` and return the result."""
    with duckdb.connect() as connection:
        for source in ALL_SOURCES:
            connection.read_parquet(f"{source_dir}/{source.name}.parquet").create_view(
                source.name
            )
        return connection.sql(statement).to_arrow_table()


def get_reference_rows(name: str, source_dir: str) -> list[dict[str, Any]]:
    return run_duckdb_sql(build_sql_definition(name), source_dir).to_pylist()


def assert_matches_reference(df: DataFrame, name: str, source_dir: str) -> None:
    assert_tables_equal(
        df.toArrow(), run_duckdb_sql(build_sql_definition(name), source_dir)
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order.

    Floats are compared to ten significant digits.
    """
    actual_columns, expected_columns = (
        [(column.name, column.type) for column in table.schema]
        for table in (actual, expected)
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert actual_rows == expected_rows, f"extra: {extra[:3]}, missing: {missing[:3]}"


def _to_row_multiset(table: pa.Table) -> Counter[tuple]:
    return Counter(
        tuple(
            f"{value:.10g}" if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )
