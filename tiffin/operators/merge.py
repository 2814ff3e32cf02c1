"""Deduplication to the latest version of each key, and batch upserts into stored rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest(rows: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version`` (compared as a tuple).

    Spark plans this as a window group limit on both sides of the shuffle. Each task emits one row
    per key regardless of how many versions it reads, so hot keys do not cause skew.
    """
    order_by_sql = ", ".join(f"{name} DESC" for name in version)
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by_sql}) AS _rank"
    return rows.selectExpr("*", rank_sql).where("_rank = 1").drop("_rank")


def latest_beside(
    rows: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    place: str,
) -> DataFrame:
    """Deduplicate like :func:`latest` and compare with ``stored`` in the same shuffle.

    ``stored`` must have one row per key. Adds that row's ``place`` column, which is null only for
    new keys, and ``is_outdated``, which is true if the stored version is newer.
    """
    version_struct = f"struct({', '.join(version)})"
    stored_first_order = ", ".join(f"{name} DESC" for name in (place, *version))
    window_spec = f"PARTITION BY {', '.join(key)} ORDER BY {stored_first_order}"
    over_clause = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return (
        union_all([rows, stored])
        .selectExpr(
            *rows.columns,
            f"row_number() {over_clause} AS _rank",
            f"first({place}) {over_clause} AS _place",
            f"first({version_struct}) {over_clause} AS _version",
        )
        # Spark needs the constant bound on _rank to plan a window group limit.
        .where("_rank <= 2 AND _rank = if(_place IS NULL, 1, 2)")
        .selectExpr(
            *rows.columns,
            f"_place AS {place}",
            f"{version_struct} < _version AS is_outdated",
        )
    )


def merge(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    *,
    version: Sequence[str] = (),
    write_once: Sequence[str] = (),
    replacing: Column | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``stored``. Both must be unique on ``key``; matching is null-safe.

    The result has every key from either side, the columns of ``stored``, and an ``action``:

    ``inserted``
        the key exists only in the batch.
    ``updated``
        the batch changes a value.
    ``rewritten``
        the batch has a newer version with the same values.
    ``kept``
        the key is not in the batch, or the batch row is older than or identical to the stored row.
    ``deleted``
        the key is not in the batch, and the stored row matches the ``replacing`` condition.

    Stored values are preserved for ``write_once`` columns and for columns missing from the batch.
    """
    value_cols = [name for name in batch.columns if name not in (*key, *version)]
    updatable_cols = [name for name in value_cols if name not in write_once]
    compared_cols = [*version, *updatable_cols]

    replace_condition = lit(False) if replacing is None else replacing
    old_df = stored.select(
        expr("struct(*) AS old"), replace_condition.alias("replaced")
    )
    new_df = batch.selectExpr("struct(*) AS new")
    join_condition = expr(" AND ".join(f"old.{name} <=> new.{name}" for name in key))
    joined_df = old_df.join(new_df, join_condition, "full")
    action_sql = f"""
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new IS NULL THEN if(replaced, 'deleted', 'kept')
             WHEN {_build_comparison_sql(version, "<")} OR {_build_comparison_sql(compared_cols, "<=>")} THEN 'kept'
             WHEN {_build_comparison_sql(updatable_cols, "<=>")} THEN 'rewritten'
             ELSE 'updated' END AS action
    """

    def build_column_sql(name: str) -> str:
        if name in compared_cols:
            return (
                f"if(action IN ('kept', 'deleted'), old.{name}, new.{name}) AS {name}"
            )
        if name in (*key, *write_once):
            return f"if(action = 'inserted', new.{name}, old.{name}) AS {name}"
        return f"old.{name} AS {name}"

    return joined_df.selectExpr("*", action_sql).selectExpr(
        *map(build_column_sql, stored.columns), "action"
    )


def _build_comparison_sql(columns: Sequence[str], operator: str) -> str:
    """Build SQL that compares ``columns`` of the new and old rows as tuples."""
    new_fields, old_fields = (
        ", ".join(f"{side}.{name}" for name in columns) for side in ("new", "old")
    )
    return f"struct({new_fields}) {operator} struct({old_fields})"
