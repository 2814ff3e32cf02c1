"""Daily demand forecast: a per-restaurant level multiplied by a shared weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    to_date,
)

from tiffin.storage.scratch import materialize_and_measure

_WEEKDAYS = range(7)


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count ``orders`` per restaurant and ``day``. Days without orders have no row."""
    day = to_date("order_date").alias("day")
    return orders.groupBy("restaurant_id", day).agg(F.count("*").alias("orders"))


def fit_demand(
    daily_orders: DataFrame,
    start_date: date,
    model_dir: str,
    half_life_days: float = 28,
) -> None:
    """Fit and save each restaurant's expected orders by weekday, using data before ``start_date``.

    A restaurant's level is an exponentially weighted mean over all days since its first order,
    including days without orders. The weights halve every ``half_life_days``.
    """
    history_df, metrics = materialize_and_measure(
        daily_orders.where(col("day") < start_date),
        **{
            f"day_{n}": expr(f"sum(if(weekday(day) = {n}, orders, 0))")
            for n in _WEEKDAYS
        },
    )
    weekday_counts = [1 + (metrics[f"day_{n}"] or 0) for n in _WEEKDAYS]

    decay = 0.5 ** (1 / half_life_days)
    age_days = datediff(lit(start_date), "day")
    weighted_orders = F.sum(col("orders") * F.pow(decay, age_days - 1))
    weighted_days = (1 - F.pow(decay, F.max(age_days))) / (1 - decay)
    levels_df = history_df.groupBy("restaurant_id").agg(
        (weighted_orders / weighted_days).alias("level")
    )
    expected_orders = array(
        *(
            col("level") * (len(weekday_counts) * count / sum(weekday_counts))
            for count in weekday_counts
        )
    )
    levels_df.select(
        "restaurant_id", expected_orders.alias("orders_by_weekday")
    ).write.parquet(model_dir)


def forecast_demand(
    spark: SparkSession, model_dir: str, start_date: date, horizon_days: int
) -> DataFrame:
    """Return ``predicted_orders`` for each restaurant in the model and ``day`` in the horizon."""
    forecast_dates = sequence(
        lit(start_date), date_add(lit(start_date), horizon_days - 1)
    )
    return (
        spark.read.parquet(model_dir)
        .withColumn("day", explode(forecast_dates))
        .selectExpr(
            "restaurant_id",
            "day",
            "orders_by_weekday[weekday(day)] AS predicted_orders",
        )
    )
