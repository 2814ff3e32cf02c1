"""Tests for reports that cannot be expressed in plain SQL.

Estimates are compared with exact values, and other reports with Python implementations.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.support.frames import get_reference_rows, collect_sorted_tuples
from tests.support.plain_json import parse_hashable_json
from tiffin.quality.queries import canonicalize_documents
from tiffin.reports import customers, queries
from tiffin.sources.schemas import BONUS_OUTBOX


def test_customer_counts_are_exact_below_sketch_capacity(spark, messy_dir):
    expected = sorted(
        tuple(row.values()) for row in get_reference_rows("active_users", messy_dir)
    )
    assert (
        collect_sorted_tuples(queries.approx_active_users(spark, messy_dir)) == expected
    )


def test_saturated_sketches_have_bounded_size_and_error_and_merge_idempotently(
    spark, warehouse
):
    user_count = 150_000
    orders_df = spark.range(2 * user_count).selectExpr(
        "id AS seq",
        "string(id) AS object_id",
        "make_timestamp_ntz(2024, 1, int(1 + id % 7), 0, 0, 0) AS order_date",
        "'CLOSED' AS final_status",
        "struct('r' AS id) AS restaurant",
        f"struct(string(id % {user_count}) AS id) AS order_user",
        "TIMESTAMP_NTZ '2024-02-01' AS update_ts",
    )
    daily_sketches_df = customers.store_daily_customers(warehouse, orders_df).rows()
    assert daily_sketches_df.agg(F.max(length("users"))).first()[0] <= 129 * 1024
    estimates = collect_sorted_tuples(
        customers.estimate_active_customers(daily_sketches_df), "users_estimate"
    )
    assert all(
        abs(estimate - user_count) <= 0.05 * user_count for (estimate,) in estimates
    )
    assert (
        collect_sorted_tuples(
            customers.estimate_active_customers(
                daily_sketches_df.union(daily_sketches_df)
            ),
            "users_estimate",
        )
        == estimates
    )


def test_delivery_time_quantiles_are_within_rank_error(spark, messy_dir):
    durations = defaultdict(list)
    for row in get_reference_rows("delivery_times", messy_dir):
        if row["seconds"] >= 0:
            month = row["order_ts"].date().replace(day=1)
            durations["restaurant", row["restaurant_id"], month].append(row["seconds"])
            durations["all", "", month].append(row["seconds"])

    rows = collect_sorted_tuples(
        queries.approx_delivery_time_quantiles(spark, messy_dir)
    )
    assert [row[:4] for row in rows] == sorted(
        (*key, len(values)) for key, values in durations.items()
    )
    for row in rows:
        seconds = durations[row[:3]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert sum(value < estimate for value in seconds) <= (
                quantile + 0.005
            ) * len(seconds)
            assert sum(value <= estimate for value in seconds) >= (
                quantile - 0.005
            ) * len(seconds)


def test_linked_accounts_match_python_connected_components(spark, messy_dir):
    users_by_identifier = defaultdict(set)
    components = {}
    for user in get_reference_rows("dm_users", messy_dir):
        components[user["user_id"]] = {user["user_id"]}
        users_by_identifier[user["user_login"].encode().lower()].add(user["user_id"])
    for order in get_reference_rows("delivery_times", messy_dir):
        users_by_identifier[order["address"]].add(order["user_id"])
    for identifier, users in users_by_identifier.items():
        if identifier:
            merged = set().union(*(components[user] for user in users))
            components.update(dict.fromkeys(merged, merged))

    assert components["u"] == {"", "u", "～", "😀"}
    expected = sorted(
        (user, min(component), len(component)) for user, component in components.items()
    )
    assert collect_sorted_tuples(queries.linked_accounts(spark, messy_dir)) == expected


def test_duplicate_payloads_are_detected_by_json_value_equality(
    spark, messy_dir, messy_exports
):
    payloads = {
        row[0]: parse_hashable_json(row[-1]) for row in messy_exports.rows[BONUS_OUTBOX]
    }
    payload_counts = Counter(payloads.values())
    first_event_ids = {
        payload: event_id for event_id, payload in reversed(payloads.items())
    }
    expected = [
        (
            (event_id, True, payload, first_event_ids[payload], payload_counts[payload])
            if isinstance(payload, tuple | frozenset)
            else (event_id, False, None, None, None)
        )
        for event_id, payload in payloads.items()
    ]
    rows = collect_sorted_tuples(canonicalize_documents(spark, messy_dir))
    assert [
        (*row[:2], parse_hashable_json(row[2]), *row[3:]) for row in rows
    ] == expected
