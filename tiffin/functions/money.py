"""Money types and helpers. Amounts are always decimal and are rounded only once, on output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

MONEY_TYPE = "decimal(14,2)"
MONEY_TOTAL_TYPE = "decimal(20,2)"


def to_money(amount: Column) -> Column:
    """Cast to the decimal type for stored amounts, rounding half away from zero to cents."""
    return amount.cast(MONEY_TYPE)


def to_money_total(amount: Column) -> Column:
    """Cast to the wider decimal type for report totals, rounding half away from zero to cents."""
    return amount.cast(MONEY_TOTAL_TYPE)


def coalesce_zero(column: str | Column) -> Column:
    """Replace nulls with 0, for example after an outer join or a sum over no rows."""
    return coalesce(column, lit(0))
