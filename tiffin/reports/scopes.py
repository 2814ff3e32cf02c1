"""Helpers for reporting metrics both per restaurant and across all restaurants."""

from __future__ import annotations

from pyspark.sql import DataFrame

SCOPE_COLUMNS = ("scope", "restaurant_id")


def explode_scopes(df: DataFrame) -> DataFrame:
    """Emit each row once per scope: ``restaurant``, and ``all`` with an empty restaurant id."""
    other_cols = (name for name in df.columns if name != "restaurant_id")
    scope_expr = (
        "stack(2, 'restaurant', restaurant_id, 'all', '') AS (scope, restaurant_id)"
    )
    return df.selectExpr(scope_expr, *other_cols)
