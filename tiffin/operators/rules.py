"""Declarative constraints: row-level rules, unique keys and foreign keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tiffin.operators.merge import union_all


class ConstraintViolation(Exception):
    """Raised when rows about to be published violate a table constraint."""


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows must meet. As in a SQL ``CHECK``, a null result passes."""

    condition: str
    reason: str


def not_null_rules(*columns: str) -> tuple[Rule, ...]:
    """Build a not-null rule for each column."""
    return tuple(Rule(f"{name} IS NOT NULL", f"no readable {name}") for name in columns)


def non_negative_rules(*columns: str) -> tuple[Rule, ...]:
    """Build a rule for each column requiring it to be at least 0."""
    return tuple(Rule(f"{name} >= 0", f"{name} is negative") for name in columns)


def between(expr: str, low: int, high: int) -> Rule:
    """Build a rule requiring ``expr`` to be between ``low`` and ``high``, inclusive."""
    return Rule(
        f"{expr} BETWEEN {low} AND {high}", f"{expr} is not from {low} to {high}"
    )


def first_violation_sql(rules: Iterable[Rule]) -> str:
    """Return SQL that evaluates to the reason of the first violated rule, or null if all pass."""
    cases = " ".join(
        f"WHEN NOT ({rule.condition}) THEN {rule.reason!r}" for rule in rules
    )
    return f"CASE {cases} END" if cases else "CAST(NULL AS string)"


def with_rejection_reason(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add a ``reason`` column with the row's rejection reason, or null if it is valid."""
    return df.selectExpr("*", f"{first_violation_sql(rules)} AS reason")


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep the rows that passed :func:`with_rejection_reason` and drop the ``reason`` column."""
    return df.where("reason IS NULL").drop("reason")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicated non-null keys with their ``occurrences``."""
    counts_df = df.groupBy(*key).agg(count("*").alias("occurrences"))
    return counts_df.where("occurrences > 1").dropna(subset=list(key))


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the non-null keys missing from the parent, with their ``reference_count``.

    Child rows are aggregated before the join, so a hot key cannot skew it.
    """
    counts_df = child_df.groupBy(*key).agg(count("*").alias("reference_count"))
    parent_keys_df = parent_df.select(*key).distinct().withColumn("_known", lit(True))
    return (
        counts_df.dropna(subset=list(key))
        .join(parent_keys_df, list(key), "left")
        .where("_known IS NULL")
        .drop("_known")
    )


def bitmap_position_sql(id_expr: str) -> tuple[str, str]:
    """Return SQL for an integer's bitmap position: its 64-bit ``block`` and its ``bit`` mask.

    Grouping by block represents a set of dense ids exactly, in 1/64 of the rows.
    """
    return (
        f"shiftright({id_expr}, 6) AS block",
        f"shiftleft(1L, int({id_expr} & 63)) AS bit",
    )


def find_dangling_ids(df: DataFrame, parent_ids: Mapping[str, DataFrame]) -> DataFrame:
    """Each non-null ``id`` that leads nowhere, once for each ``reference`` column that holds it.

    ``parent_ids`` has, for each referring column, the ``id`` values that it may hold.
    """
    stack_args = ", ".join(f"'{column}', bigint({column})" for column in parent_ids)
    foreign_keys_df = df.selectExpr(
        f"stack({len(parent_ids)}, {stack_args}) AS (reference, id)"
    )
    parent_id_dfs = (
        ids_df.selectExpr(f"'{column}' AS reference", "id", "true AS is_known")
        for column, ids_df in parent_ids.items()
    )
    return (
        union_all([foreign_keys_df, *parent_id_dfs])
        .selectExpr("reference", "is_known", *bitmap_position_sql("id"))
        .groupBy("reference", "block")
        .agg(F.expr("bit_or(bit) & ~bit_or(if(is_known, bit, 0L)) AS missing"))
        .where("missing != 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .where("getbit(missing, place) = 1")
        .selectExpr("reference", "shiftleft(block, 6) + place AS id")
    )


def find_key_violations(
    df: DataFrame, key: Sequence[str], parent_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one ``finding`` per duplicate ``key`` and per row of :func:`find_dangling_ids`."""
    duplicates_df = (
        df.groupBy(*key)
        .agg(count("*").alias("_claims"))
        .where("_claims > 1")
        .selectExpr(
            "'a key is repeated' AS finding", f"struct({', '.join(key)}) AS key"
        )
    )
    if not parent_ids:
        return duplicates_df
    finding_sql = "reference || ' leads nowhere' AS finding"
    return union_all(
        [duplicates_df, find_dangling_ids(df, parent_ids).selectExpr(finding_sql, "id")]
    )
