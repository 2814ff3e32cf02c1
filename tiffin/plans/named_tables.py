"""Tables published for analysts to query in SQL, and their control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.money import MONEY_TOTAL_TYPE
from tiffin.plans.detail.tables import DETAIL_TABLES, FCT_PRODUCT_SALES
from tiffin.plans.marts import tables as marts
from tiffin.plans.staging.tables import STAGING_TABLES

NAMED_TABLES = tuple(
    table
    for table in (*STAGING_TABLES.values(), *DETAIL_TABLES, *marts.MART_TABLES)
    if table.sql_name
)

# The column summed for each table's control total. Tables not listed here report 0.
_CONTROL_AMOUNTS = {
    FCT_PRODUCT_SALES: "total_sum",
    marts.COURIER_LEDGER: "courier_reward_sum",
    marts.COURIER_LEDGER_PER_ORDER: "courier_reward_sum",
    marts.SETTLEMENT_REPORT: "restaurant_reward_sum",
}


def compute_published_totals(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return ``row_count`` and ``control_sum`` for each published ``layer`` and ``table_name``."""
    queries = []
    for table in NAMED_TABLES:
        layer, name = table.sql_name.split(".")
        sum_expr = f"coalesce(sum({_CONTROL_AMOUNTS.get(table, 0)}), 0)"
        queries.append(f"""
            SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count,
                   CAST({sum_expr} AS {MONEY_TOTAL_TYPE}) AS control_sum
            FROM {prefix}{table.sql_name}
        """)
    return spark.sql("UNION ALL".join(queries))
