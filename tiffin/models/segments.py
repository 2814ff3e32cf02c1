"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from tiffin.plans.detail.views import DetailView
from tiffin.reports.loyalty import customer_spending
from tiffin.storage.scratch import materialize

FEATURES = ("recency_days", "orders", "spent_sum")


def build_customer_profiles(detail: DetailView) -> DataFrame:
    """Return each customer's RFM features. Recency is relative to the latest order overall."""
    spending = materialize(customer_spending(detail))
    reference_date = spending.agg(F.max("last_order_date")).scalar()
    return spending.withColumn(
        "recency_days", datediff(reference_date, "last_order_date")
    ).select("user_id", *FEATURES)


def fit_segments(
    profiles: DataFrame, model_dir: str, num_segments: int = 4, seed: int = 1
) -> None:
    """Fit k-means on the standardised log features and save the scaling parameters and centroids.

    Segments are numbered by ascending spend, so their meaning is consistent across fits.
    """
    log_features = [log1p(feature) for feature in FEATURES]
    customer_count, means, stddevs = profiles.agg(
        count("*"),
        array(*(zeroifnull(avg(value)) for value in log_features)),
        array(*(zeroifnull(stddev_pop(value)) for value in log_features)),
    ).first()

    centroids = [[0.0] * len(FEATURES)]
    if customer_count:
        feature_vector = array_to_vector(array(*_standardize_features(means, stddevs)))
        features_df = profiles.select(feature_vector.alias("features"))
        # The block solver fails if there are fewer distinct points than segments.
        kmeans_model = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=5e-3, solver="row"
        ).fit(features_df)
        centroids = [centroid.tolist() for centroid in kmeans_model.clusterCenters()]
        centroids.sort(key=lambda centroid: centroid[-1])

    model = {"means": means, "spreads": stddevs, "centres": centroids}
    single_row_df = profiles.sparkSession.range(1, numPartitions=1)
    columns = (lit(value).alias(name) for name, value in model.items())
    single_row_df.select(*columns).write.parquet(model_dir)


def assign_segments(profiles: DataFrame, model_dir: str) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid."""
    model = profiles.sparkSession.read.parquet(model_dir).first()
    scaled_features = _standardize_features(model.means, model.spreads)
    distances = (
        struct(
            sum(
                (a - b) ** 2 for a, b in zip(scaled_features, centroid, strict=True)
            ).alias("distance"),
            lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(model.centres)
    )
    return profiles.withColumn("segment", array_min(array(*distances))["segment"])


def _standardize_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (log1p(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(FEATURES, means, stddevs, strict=True)
    ]
