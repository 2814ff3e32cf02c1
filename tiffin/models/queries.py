"""Entry points that fit, save and apply each model directly from a folder of source exports.

Predictive models are trained on orders placed before ``split_day`` and applied to the rest, so
their results reflect out-of-sample performance. ``model_dir`` must be a new directory; if it is
omitted, the model is saved to scratch space.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, year

from tiffin.defaults import MONTH_START
from tiffin.functions.money import coalesce_zero
from tiffin.functions.times import timestamp_literal
from tiffin.models import deliveries, demand, recommendations, segments
from tiffin.plans.detail.tables import FIRST_YEAR
from tiffin.plans.detail.views import DerivedDetailView
from tiffin.sources.folder import SourceFolder
from tiffin.sources.records import CLOSED, current_orders
from tiffin.sources.schemas import ORDER_DOCS
from tiffin.storage.scratch import materialize, new_scratch_path


def adjusted_courier_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return courier ratings adjusted for the effect of the restaurants served."""
    return deliveries.compute_adjusted_ratings(
        DerivedDetailView.of_folder(spark, source_dir).delivered_orders
    )


def delivery_time_model(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    split_day: date = MONTH_START,
) -> DataFrame:
    """Return the predicted and actual minutes for each delivery in the test set."""
    model_dir = model_dir or new_scratch_path(spark)
    train_df, test_df = (
        orders.where("actual_minutes IS NOT NULL")
        for orders in _split_deliveries_by_day(spark, source_dir, split_day)
    )
    deliveries.fit_delivery_time(train_df, model_dir)
    predictions_df = deliveries.predict_delivery_time(test_df, model_dir)
    return predictions_df.select("order_key", "actual_minutes", "predicted_minutes")


def low_rating_model(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    split_day: date = MONTH_START,
) -> DataFrame:
    """Return the low-rating probability and actual label for each delivery in the test set."""
    model_dir = model_dir or new_scratch_path(spark)
    train_df, test_df = _split_deliveries_by_day(spark, source_dir, split_day)
    deliveries.fit_low_rating(train_df, model_dir)
    predictions_df = deliveries.predict_low_rating(test_df, model_dir)
    return predictions_df.select("order_key", "courier_id", "is_low", "probability")


def restaurant_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    split_day: date = MONTH_START,
    days: int = 28,
) -> DataFrame:
    """Return the forecast and actual number of closed orders per restaurant and day."""
    model_dir = model_dir or new_scratch_path(spark)
    orders = _read_closed_orders(spark, source_dir).where(
        year("order_date") >= FIRST_YEAR
    )
    actuals_df = materialize(demand.count_daily_orders(orders))
    demand.fit_demand(actuals_df, split_day, model_dir)
    return (
        demand.forecast_demand(spark, model_dir, split_day, days)
        .join(actuals_df, ["restaurant_id", "day"], "left")
        .select(
            "restaurant_id",
            col("day").alias("forecast_date"),
            coalesce_zero("orders").alias("actual_orders"),
            "predicted_orders",
        )
    )


def restaurant_recommendations(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    split_day: date = MONTH_START,
) -> DataFrame:
    """Recommend three restaurants that each customer has not ordered from."""
    model_dir = model_dir or new_scratch_path(spark)
    is_training = isnotnull("user_id") & (
        col("order_date") < timestamp_literal(split_day)
    )
    recommendations.fit_recommender(
        _read_closed_orders(spark, source_dir).where(is_training), model_dir
    )
    return recommendations.recommend(spark, model_dir)


def user_segments(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and spend."""
    model_dir = model_dir or new_scratch_path(spark)
    profiles = segments.build_customer_profiles(
        DerivedDetailView.of_folder(spark, source_dir)
    )
    segments.fit_segments(profiles, model_dir)
    return segments.assign_segments(profiles, model_dir)


def _split_deliveries_by_day(
    spark: SparkSession, source_dir: str, day: date
) -> tuple[DataFrame, DataFrame]:
    orders = deliveries.with_labels(
        DerivedDetailView.of_folder(spark, source_dir).delivered_orders
    )
    input_cols = ("order_key", "order_ts", "restaurant_id", "user_id", "courier_id")
    orders = materialize(orders.select(*input_cols, "actual_minutes", "is_low"))
    is_training = col("order_ts") < timestamp_literal(day)
    return orders.where(is_training), orders.where(~is_training)


def _read_closed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = current_orders(SourceFolder(spark, source_dir).read(ORDER_DOCS))
    closed_orders = orders.where(col("final_status") == CLOSED)
    return closed_orders.dropna(subset=["restaurant_id", "order_date"])
