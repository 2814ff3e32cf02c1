"""Customer reports: active customer counts, cohort retention and linked accounts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    xxhash64,
)

from tiffin.functions.times import format_year_month, month_start
from tiffin.operators.components import connected_components
from tiffin.operators.joins import lookup
from tiffin.plans.detail.tables import year_range_rule
from tiffin.plans.detail.views import DetailView
from tiffin.reports.scopes import SCOPE_COLUMNS, explode_scopes
from tiffin.sources.records import CLOSED, current_orders
from tiffin.storage.partitioning import MonthPartitioning
from tiffin.storage.scratch import materialize
from tiffin.storage.snapshot import Snapshot
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

# Theta sketches of 2^13 entries: exact up to 8,192 users, 1.1% standard error above that, and at
# most 128 KB. The union depends only on the set of users, so merging a day is idempotent.
_SKETCH_SIZE_LOG2 = 13

DAILY_CUSTOMERS = Table(
    "marts",
    "daily_customers",
    {
        "restaurant_id": "string",
        "order_day": "date",
        "orders": "bigint",
        "users": "binary",
    },
    key=("restaurant_id", "order_day"),
    has_surrogate=False,
    partitioning=MonthPartitioning("order_day"),
)


def compute_cohort_retention(order_docs: DataFrame) -> DataFrame:
    """Compute the share of each monthly acquisition cohort with a closed order in later months."""
    closed_orders = (
        current_orders(order_docs)
        .where((col("final_status") == CLOSED) & col("user_id").isNotNull())
        .where(year_range_rule("order_date").condition)
    )
    # Pre-aggregate so the windows process one row per user-month and per cohort-month.
    user_months = closed_orders.groupBy(
        "user_id", month_start("order_date").alias("month")
    ).count()
    months_since = (
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    return (
        user_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", expr(months_since).alias("months_since"))
        .agg(count("*").alias("active_users"), F.sum("count").alias("orders"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_users",
            "active_users",
            "orders",
            "active_users / cohort_users AS retention",
        )
    )


def store_daily_customers(warehouse: Warehouse, order_docs: DataFrame) -> Snapshot:
    """Store the order count and a theta sketch of customers for each restaurant and day."""
    daily_sketches = (
        current_orders(order_docs)
        .dropna(subset=["order_date", "restaurant_id", "user_id"])
        .groupBy("restaurant_id", to_date("order_date").alias("order_day"))
        .agg(
            count("*").alias("orders"),
            # Hash the id first, because the sketch ignores empty strings.
            theta_sketch_agg(xxhash64("user_id"), _SKETCH_SIZE_LOG2).alias("users"),
        )
    )
    return warehouse.overwrite(DAILY_CUSTOMERS, daily_sketches)


def estimate_active_customers(daily_customers: DataFrame) -> DataFrame:
    """Merge daily sketches into monthly and all-time customer counts, per restaurant and overall."""
    merge_aggs = (
        F.sum("orders").alias("orders"),
        theta_union_agg("users", _SKETCH_SIZE_LOG2).alias("users"),
    )
    month = format_year_month("order_day").alias("month")
    monthly_sketches = daily_customers.groupBy("restaurant_id", month).agg(*merge_aggs)
    return (
        explode_scopes(monthly_sketches)
        .selectExpr("*", "explode(array(month, 'all')) AS period")
        .groupBy(*SCOPE_COLUMNS, "period")
        .agg(*merge_aggs)
        .withColumn("users_estimate", theta_sketch_estimate("users"))
        .drop("users")
    )


def account_groups(detail: DetailView) -> DataFrame:
    """Group accounts into connected components linked by shared addresses or logins.

    Login matching is case-insensitive for ASCII letters only. The group id is its minimum user id.
    """
    normalized_login = (
        f"translate(user_login, '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    logins = detail.users.selectExpr(
        "user_id", "'login' AS kind", f"{normalized_login} AS value"
    )
    delivered = lookup(detail.delivered_orders, detail.deliveries, "delivery_id")
    addresses = delivered.selectExpr("user_id", "'address' AS kind", "address AS value")
    match_keys = materialize(
        logins.unionByName(addresses).where("value != ''").distinct()
    )

    # Linking users to the minimum user id per match key connects them without generating all pairs.
    min_user_ids = match_keys.groupBy("kind", "value").agg(
        F.min("user_id").alias("first_holder")
    )
    edges = lookup(match_keys, min_user_ids, ["kind", "value"]).select(
        "user_id", "first_holder"
    )
    components = connected_components(edges).toDF("user_id", "group_id")

    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    user_groups = detail.users.join(components, "user_id", "left").selectExpr(
        "user_id", "coalesce(group_id, user_id) AS group_id"
    )
    return lookup(user_groups, group_sizes, "group_id", "left").selectExpr(
        "user_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )
