"""Exact quantiles of integer columns, computed without collecting each group's rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr


def compute_group_stats(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return the ``count``, ``mean`` and named percentiles of an integer column for each group.

    Percentiles use the nearest-rank method: the smallest value whose cumulative share of rows
    reaches the percentage. Rows are first aggregated into a histogram, so the cost per group
    depends on the range of its values (such as wait times in seconds) rather than its row count.
    """
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("_rows"))
        .withColumns(
            {
                "_up_to": F.sum("_rows").over(group_window.orderBy(value_col)),
                "_all": F.sum("_rows").over(group_window),
            }
        )
    )
    return histogram.groupBy(*group_cols).agg(
        F.sum("_rows").alias("count"),
        expr(f"sum({value_col} * _rows) / sum(_rows) AS mean"),
        *(
            expr(
                f"min(if(_up_to * 100 >= _all * {percent}, {value_col}, NULL)) AS {name}"
            )
            for name, percent in percentiles.items()
        ),
    )
