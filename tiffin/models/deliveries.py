"""Delivery time and rating models for delivered orders."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, exp, hour, lit, log, when

from tiffin.models.additive import AdditiveModel
from tiffin.reports.couriers import with_delivery_seconds
from tiffin.storage.scratch import materialize, materialize_and_measure

# Longer deliveries are treated as clock errors. Ratings at or below the threshold count as low.
MAX_DELIVERY_MINUTES = 360
LOW_RATING_THRESHOLD = 3

_TYPICAL_MINUTES = 50


def compute_adjusted_ratings(
    delivered_orders: DataFrame, passes: int = 10
) -> DataFrame:
    """Return each courier's mean rating, both raw and adjusted for restaurant effects."""
    ratings_df = materialize(
        delivered_orders.select("courier_id", "restaurant_id", "rate")
    )
    model = AdditiveModel.fit(
        ratings_df, "rate", ["courier_id", "restaurant_id"], passes
    )
    return (
        ratings_df.groupBy("courier_id")
        .agg(count("*").alias("orders"), avg("rate").alias("rate_avg"))
        .join(model.effects["courier_id"], "courier_id")
        .withColumn("adjusted_rate", col("effect") + model.mean)
        .drop("effect")
    )


def with_labels(delivered_orders: DataFrame) -> DataFrame:
    """Add the label columns ``actual_minutes`` (null if out of range) and ``is_low``."""
    minutes = col("seconds") / 60
    return with_delivery_seconds(delivered_orders).withColumns(
        {
            "actual_minutes": when(
                (minutes > 0) & (minutes <= MAX_DELIVERY_MINUTES), minutes
            ),
            "is_low": col("rate") <= LOW_RATING_THRESHOLD,
        }
    )


def fit_delivery_time(orders: DataFrame, model_dir: str) -> None:
    """Fit and save a multiplicative delivery time model on hour, restaurant, courier and customer.

    The target is log-transformed, so rare long deliveries do not inflate the predictions.
    """
    train_df = _with_hour(orders).withColumn("log_minutes", log("actual_minutes"))
    factors = ["hour", "restaurant_id", "courier_id", "user_id"]
    AdditiveModel.fit(train_df, "log_minutes", factors, passes=2).save(model_dir)


def predict_delivery_time(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_minutes``, using only features available when the courier is assigned."""
    predictions_df = AdditiveModel.load(orders.sparkSession, model_dir).predict(
        _with_hour(orders)
    )
    return predictions_df.select(
        *orders.columns, exp("prediction").alias("predicted_minutes")
    )


def fit_low_rating(orders: DataFrame, model_dir: str) -> None:
    """Fit and save a logistic regression of ``is_low`` on delivery time, courier and restaurant.

    Courier and restaurant effects are fitted first and stored as tables, so their cardinality is
    not limited. Their sum enters the regression as a single feature.
    """
    train_df, metrics = materialize_and_measure(
        orders.selectExpr(
            "actual_minutes", "courier_id", "restaurant_id", "double(is_low) AS label"
        ),
        count=count("*"),
    )
    factors = ["courier_id", "restaurant_id"]
    effects_model = AdditiveModel.fit(
        train_df, "label", factors, passes=2, shrinkage=20
    )
    effects_model.save(f"{model_dir}/involved")
    # Add one synthetic row per class so the fit is well defined even if a class is missing.
    prior_df = orders.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    train_df = train_df.unionByName(prior_df, allowMissingColumns=True)
    # Without standardisation, this L2 penalty equals a standard normal prior on each coefficient.
    regression = LogisticRegression(
        regParam=1 / (metrics["count"] + 2), standardization=False, maxIter=50, tol=1e-4
    )
    regression.fit(_with_rating_features(train_df, effects_model)).save(
        f"{model_dir}/regression"
    )


def predict_low_rating(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add the ``probability`` that each completed delivery gets a low rating."""
    effects_model = AdditiveModel.load(orders.sparkSession, f"{model_dir}/involved")
    regression = LogisticRegressionModel.load(f"{model_dir}/regression")
    scored_df = regression.transform(_with_rating_features(orders, effects_model))
    return scored_df.select(
        *orders.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_hour(orders: DataFrame) -> DataFrame:
    return orders.withColumn("hour", hour("order_ts"))


def _with_rating_features(orders: DataFrame, effects_model: AdditiveModel) -> DataFrame:
    log_wait_ratio = coalesce(log(col("actual_minutes") / _TYPICAL_MINUTES), lit(0.0))
    baseline_df = effects_model.predict(orders).withColumnRenamed(
        "prediction", "usual_share"
    )
    assembler = VectorAssembler(inputCols=["wait", "usual_share"], outputCol="features")
    return assembler.transform(baseline_df.withColumn("wait", log_wait_ratio))
