"""Evaluate models against simple baselines on held-out orders, and test them on minimal data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support.environment import get_sample_dir
from tests.support.example import build_ten_order_exports
from tests.support.exports import SourceExports
from tests.support.frames import get_reference_rows, collect_sorted_tuples
from tiffin.models import queries

SPLIT_TS = datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def source_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def deliveries(source_dir) -> pd.DataFrame:
    return pd.DataFrame(get_reference_rows("delivery_times", source_dir)).set_index(
        "order_key"
    )


@pytest.fixture(scope="module")
def closed_orders(source_dir) -> pd.DataFrame:
    orders = pd.DataFrame(get_reference_rows("newest_orders", source_dir))
    return orders[orders.final_status == "CLOSED"].dropna(
        subset=["restaurant_id", "order_date"]
    )


def test_adjusted_ratings_match_ten_iterations_in_pandas(spark, messy_dir):
    orders = pd.DataFrame(get_reference_rows("delivery_times", messy_dir))
    global_mean = orders.rate.mean()
    restaurant_bias_per_order = 0.0

    def estimate_regularized_bias(other_bias: pd.Series, group_col: str) -> pd.Series:
        residuals = (orders.rate - global_mean - other_bias).groupby(orders[group_col])
        return residuals.sum() / (residuals.count() + 5)

    for _ in range(10):
        courier_bias = estimate_regularized_bias(
            restaurant_bias_per_order, "courier_id"
        )
        restaurant_bias = estimate_regularized_bias(
            orders.courier_id.map(courier_bias), "restaurant_id"
        )
        restaurant_bias_per_order = orders.restaurant_id.map(restaurant_bias)

    expected = [
        (
            key,
            len(ratings),
            pytest.approx(ratings.mean()),
            pytest.approx(global_mean + courier_bias[key], 1e-12),
        )
        for key, ratings in orders.rate.groupby(orders.courier_id)
    ]
    assert (
        collect_sorted_tuples(queries.adjusted_courier_rating(spark, messy_dir))
        == expected
    )


def test_delivery_time_model_beats_median_baseline(spark, source_dir, deliveries):
    valid_deliveries = deliveries[deliveries.seconds.between(1, 360 * 60)]
    minutes = valid_deliveries.seconds / 60
    is_train = valid_deliveries.order_ts < SPLIT_TS
    scored = (
        queries.delivery_time_model(spark, source_dir).toPandas().set_index("order_key")
    )
    assert scored.actual_minutes.to_dict() == minutes[~is_train].to_dict()
    mae = (scored.predicted_minutes - scored.actual_minutes).abs().mean()
    assert (
        mae <= 0.9 * (minutes[is_train].median() - scored.actual_minutes).abs().mean()
    )


def test_low_rating_model_meets_auc_threshold_and_is_calibrated(
    spark, source_dir, deliveries
):
    scored = (
        queries.low_rating_model(spark, source_dir).toPandas().set_index("order_key")
    )
    assert (
        scored.is_low.to_dict()
        == (deliveries[deliveries.order_ts >= SPLIT_TS].rate <= 3).to_dict()
    )
    positive_scores, negative_scores = (
        scored.probability[scored.is_low == label].to_numpy() for label in (True, False)
    )
    assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.7
    assert scored.probability.mean() == pytest.approx(scored.is_low.mean(), abs=0.07)


def test_demand_forecast_beats_seasonal_naive_baseline(
    spark, source_dir, closed_orders
):
    orders = closed_orders[closed_orders.order_date >= datetime(2022, 1, 1)]
    daily_counts = Counter(
        zip(orders.restaurant_id, orders.order_date.dt.date, strict=True)
    )
    forecast_days = [SPLIT_TS.date() + timedelta(offset) for offset in range(28)]
    train_restaurants = sorted(set(orders[orders.order_date < SPLIT_TS].restaurant_id))

    rows = collect_sorted_tuples(queries.restaurant_demand_forecast(spark, source_dir))
    expected = [
        (key, day, daily_counts[key, day])
        for key in train_restaurants
        for day in forecast_days
    ]
    assert [row[:3] for row in rows] == expected
    baseline_days = {
        day: forecast_days[0] + timedelta(i % 7 - 7)
        for i, day in enumerate(forecast_days)
    }
    baseline_sse = sum(
        (actual - daily_counts[key, baseline_days[day]]) ** 2
        for key, day, actual, _ in rows
    )
    assert (
        sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
        <= 0.9 * baseline_sse
    )


def test_recommendations_exclude_history_and_beat_popularity_baseline(
    spark, source_dir, closed_orders
):
    history, holdout_pairs = defaultdict(set), set()
    for order in closed_orders.dropna(subset="user_id").itertuples():
        if order.order_date < SPLIT_TS:
            history[order.user_id].add(order.restaurant_id)
        else:
            holdout_pairs.add((order.user_id, order.restaurant_id))
    customer_counts = Counter(
        restaurant for restaurants in history.values() for restaurant in restaurants
    )
    by_popularity = sorted(
        customer_counts,
        key=lambda restaurant: (-customer_counts[restaurant], restaurant),
    )
    baseline = [
        (user, rank, restaurant)
        for user in sorted(history)
        for rank, restaurant in enumerate(
            [r for r in by_popularity if r not in history[user]][:3], 1
        )
    ]

    rows = collect_sorted_tuples(queries.restaurant_recommendations(spark, source_dir))
    assert [row[:2] for row in rows] == [row[:2] for row in baseline]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3]))
    recommended_pairs = {(user, restaurant) for user, _, restaurant, _ in rows}
    assert len(recommended_pairs) == len(rows)
    assert not any(
        restaurant in history[user] for user, restaurant in recommended_pairs
    )
    assert len(holdout_pairs & recommended_pairs) > len(
        holdout_pairs & {(row[0], row[2]) for row in baseline}
    )


def test_segments_are_four_compact_clusters(spark, source_dir):
    users = queries.user_segments(spark, source_dir).toPandas().set_index("user_id")
    spending = pd.DataFrame(
        get_reference_rows("customer_spending", source_dir)
    ).set_index("user_id")
    assert users[spending.columns].to_dict("index") == spending.to_dict("index")

    log_features = np.log1p(users[spending.columns].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(users.segment).mean()
    squared_distances = np.square(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        squared_distances[range(len(users)), users.segment].sum()
        <= 0.5 * scaled_features.size
    )


@pytest.mark.parametrize(
    "split_day", [date(2023, 1, 1), date(2023, 8, 1)], ids=["none", "two"]
)
def test_unseen_couriers_get_valid_predictions_with_minimal_training_data(
    spark, tmp_path, split_day
):
    export_dir = build_ten_order_exports().write(tmp_path)
    time_predictions = collect_sorted_tuples(
        queries.delivery_time_model(spark, export_dir, None, split_day)
    )
    rating_predictions = collect_sorted_tuples(
        queries.low_rating_model(spark, export_dir, None, split_day)
    )
    assert time_predictions and all(
        0 < predicted < 1000 for *_, predicted in time_predictions
    )
    assert rating_predictions and all(
        0 < probability < 1 for *_, probability in rating_predictions
    )


def test_recommendations_are_limited_to_untried_restaurants(spark, tmp_path):
    exports = SourceExports()
    for i, (user, restaurant) in enumerate([("all", "a"), ("all", ""), ("", "a")]):
        exports.order(f"o{i}", user, restaurant)
    recommendations_df = queries.restaurant_recommendations(
        spark, exports.write(tmp_path)
    )
    assert collect_sorted_tuples(recommendations_df.drop("score")) == [("", 1, "")]


def test_two_customers_yield_two_segments(spark, tmp_path):
    segments_df = queries.user_segments(
        spark, build_ten_order_exports().write(tmp_path)
    )
    assert collect_sorted_tuples(segments_df, "user_id", "segment") == [
        ("u1", 1),
        ("u2", 0),
    ]
