"""Restaurant recommendations based on co-occurrence with each customer's favourite restaurant.

Customers with the same favourite form a cohort. A restaurant's score is the share of the cohort
that has ordered from it, smoothed towards its share of all customers. Only the favourite is paired
with a customer's other restaurants, so the model is no larger than the order history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, struct

from tiffin.operators.joins import lookup
from tiffin.operators.ordered import build_ordered_frame

_RANKING_KEY = ("is_overall", "favourite")


def fit_recommender(orders: DataFrame, model_dir: str) -> None:
    """Save customers' visits and favourites, a ranking per favourite, and an overall ranking."""
    spark = orders.sparkSession

    def save_and_reload(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{model_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{model_dir}/{name}")

    visits = save_and_reload(
        "visits",
        orders.groupBy("user_id", "restaurant_id").agg(
            count("*").alias("orders"), F.max("order_date").alias("last_order")
        ),
    )
    favourite = F.max(struct("orders", "last_order", "restaurant_id"))["restaurant_id"]
    customers = save_and_reload(
        "customers",
        visits.groupBy("user_id").agg(
            favourite.alias("favourite"), count("*").alias("tried")
        ),
    )

    customer_count = customers.agg(count("*")).scalar()
    priors = (
        visits.groupBy("restaurant_id")
        .count()
        .select("restaurant_id", (col("count") / customer_count).alias("prior"))
    )
    cooccurrences = (
        lookup(visits, customers, "user_id")
        .groupBy("favourite", "restaurant_id")
        .count()
    )
    weights = (
        lookup(cooccurrences, priors, "restaurant_id")
        .selectExpr(
            "false AS is_overall",
            "favourite",
            "restaurant_id",
            "count + prior AS weight",
        )
        .unionAll(priors.selectExpr("true", "''", "restaurant_id", "prior"))
    )
    ordered_weights = build_ordered_frame(
        weights, by=[desc("weight"), "restaurant_id"], within=_RANKING_KEY
    )
    save_and_reload("rankings", ordered_weights.sum_before(rank=lit(1)).rows())


def recommend(spark: SparkSession, model_dir: str, top_k: int = 3) -> DataFrame:
    """Return the ``top_k`` highest-scoring restaurants that each customer has not ordered from.

    For a customer who has ordered from n restaurants, only the first n + ``top_k`` entries of the
    cohort and overall rankings are candidates. The result is therefore exact without scoring every
    restaurant for every customer.
    """
    visits, customers, rankings = (
        spark.read.parquet(f"{model_dir}/{name}")
        for name in ("visits", "customers", "rankings")
    )
    cohort_sizes = customers.groupBy("favourite").agg(count("*").alias("fans"))
    candidate_ranks = (
        lookup(customers, cohort_sizes, "favourite")
        .selectExpr("*", f"explode(sequence(0, tried + {top_k - 1})) AS rank")
        .selectExpr(
            "user_id",
            "fans",
            "rank",
            "stack(2, false, favourite, true, '') AS (is_overall, favourite)",
        )
    )
    scores = (
        lookup(candidate_ranks, rankings, [*_RANKING_KEY, "rank"])
        .groupBy("user_id", "restaurant_id")
        .agg(expr("max(weight / (fans + 1)) AS score"))
        .join(visits, ["user_id", "restaurant_id"], "left_anti")
    )
    score_window = Window.partitionBy("user_id").orderBy(desc("score"), "restaurant_id")
    return scores.select(
        "user_id",
        row_number().over(score_window).alias("place"),
        "restaurant_id",
        "score",
    ).where(col("place") <= top_k)
