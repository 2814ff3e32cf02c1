"""Compare the generic operators with brute-force results on data with skewed keys."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.operators import rules
from tiffin.operators.components import connected_components
from tiffin.operators.joins import lookup
from tiffin.operators.keys import assign_dense_ids
from tiffin.operators.merge import latest, merge
from tiffin.operators.ordered import as_of_join, build_ordered_frame, with_position
from tiffin.operators.pairs import find_frequent_pairs
from tiffin.operators.quantiles import compute_group_stats

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def random_skewed_key(rng: Random) -> str | None:
    return "hot" if rng.random() < 0.6 else rng.choice([None, "", "a", "b", "z"])


def test_latest_compares_version_columns_lexicographically():
    df = make_df(
        "key string, major int, minor int",
        [
            ("a", 1, 9),
            ("a", 2, 0),
            ("a", 2, 1),
            ("a", 2, 1),
            ("b", None, 5),
            ("b", 0, 0),
        ],
    )
    assert collect_sorted_tuples(latest(df, ["key"], ["major", "minor"])) == [
        ("a", 2, 1),
        ("b", 0, 0),
    ]


def test_merge_reports_action_for_each_composite_key():
    schema = "key string, part int, version int, value string, origin string"
    keys = ("absent", "gone", "nulled", "same", "stale", "touched")
    stored_df = make_df(schema, [(key, 0, 5, "old", "first") for key in keys])
    batch_df = make_df(
        schema,
        [
            ("absent", 1, 1, "new", "second"),
            ("nulled", 0, 6, "superseded", "second"),
            ("nulled", 0, 7, None, "second"),
            ("same", 0, 5, "old", "second"),
            ("stale", 0, 4, "new", "second"),
            *[("touched", 0, 6, "old", "second")] * 2,
        ],
    )
    merged_df = merge(
        stored_df,
        latest(batch_df, ["key", "part"], ["version"]),
        ["key", "part"],
        version=["version"],
        write_once=["origin"],
        replacing=col("key").isin("gone", "same", "never"),
    )
    assert collect_sorted_tuples(merged_df) == [
        ("absent", 0, 5, "old", "first", "kept"),
        ("absent", 1, 1, "new", "second", "inserted"),
        ("gone", 0, 5, "old", "first", "deleted"),
        ("nulled", 0, 7, None, "first", "updated"),
        ("same", 0, 5, "old", "first", "kept"),
        ("stale", 0, 5, "old", "first", "kept"),
        ("touched", 0, 6, "old", "first", "rewritten"),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_matches_plain_join(how):
    rng = Random(1)
    df = make_df("key string, n int", [(random_skewed_key(rng), n) for n in range(100)])
    dimension_df = make_df(
        "key string, label int", [("hot", 1), ("", 2), ("", 3), (None, 4)]
    )
    assert collect_sorted_tuples(
        lookup(df, dimension_df, "key", how)
    ) == collect_sorted_tuples(df.join(dimension_df, "key", how))


def test_lookup_matches_int_and_bigint_join_keys():
    int_df = make_df("key int", [(1,), (2,)])
    bigint_df = make_df("key bigint", [(2,), (3,)])
    assert collect_sorted_tuples(lookup(int_df, bigint_df, "key")) == [(2,)]


def test_running_aggregates_carry_across_partitions():
    rng = Random(2)
    data = [
        (random_skewed_key(rng), n, rng.choice([None, *range(-9, 9)]))
        for n in range(400)
    ]
    value_col = col("value")
    ordered = build_ordered_frame(
        make_df("key string, n int, value int", data), by=["n"], within=["key"]
    )
    result_df = (
        ordered.sum_before(total=value_col)
        .max_before(high=value_col)
        .min_before(low=value_col)
        .rows()
    )

    expected, values_by_key = [], defaultdict(list)
    for key, n, amount in data:
        preceding = values_by_key[key]
        expected.append(
            (
                n,
                sum(preceding),
                max(preceding, default=None),
                min(preceding, default=None),
            )
        )
        preceding += [] if amount is None else [amount]
    assert collect_sorted_tuples(result_df, "n", "total", "high", "low") == expected


@pytest.mark.parametrize("count", [0, 1, 500])
def test_positions_have_no_gaps(count):
    values = Random(3).sample(range(10_000), count)
    numbered_df = with_position(
        make_df("value int", [(value,) for value in values]), ["value"], "place"
    )
    assert collect_sorted_tuples(numbered_df, "place", "value") == list(
        enumerate(sorted(values))
    )


def test_dense_ids_continue_from_last_id_in_code_point_order():
    df = make_df(
        "key string", [(key,) for key in ("😀", "～", "b", "B", "", "b", None, "known")]
    )
    ids_df = assign_dense_ids(
        df, make_df("key string, id bigint", [("known", 4)]), ["key"], last_id=4
    )
    assert collect_sorted_tuples(ids_df) == [
        ("", 5),
        ("B", 6),
        ("b", 7),
        ("～", 8),
        ("😀", 9),
    ]


def test_as_of_join_matches_latest_change_at_or_before_each_row():
    rng = Random(4)
    changes = {(random_skewed_key(rng), rng.randrange(5, 30)): n for n in range(40)}
    data = [
        (n, random_skewed_key(rng), rng.choice([None, *range(35)])) for n in range(300)
    ]
    joined_df = as_of_join(
        make_df("n int, key string, at int", data + data[:5]),
        make_df(
            "key string, since int, price int",
            [(*key_and_time, n) for key_and_time, n in changes.items()],
        ),
        on=["key"],
        at="at",
        since="since",
    )

    def get_price_as_of(key: str | None, at: int | None) -> int | None:
        if key is None or at is None:
            return None
        change_times = [
            since for change_key, since in changes if change_key == key and since <= at
        ]
        return changes[key, max(change_times)] if change_times else None

    expected = [(n, get_price_as_of(key, at)) for n, key, at in data + data[:5]]
    assert Counter(collect_sorted_tuples(joined_df, "n", "price")) == Counter(expected)


def test_connected_components_handles_long_chain_hub_and_degenerate_edges():
    chain_nodes = Random(5).sample(range(100, 200), 100)
    hub_edges = [(900, leaf) for leaf in range(300, 500)]
    degenerate_edges = [(1, 1), (2, 3), (3, 2), (2, 3), (4, None)]
    edges_df = make_df(
        "a int, b int",
        [*zip(chain_nodes, chain_nodes[1:]), *hub_edges, *degenerate_edges],
    )
    assert dict(collect_sorted_tuples(connected_components(edges_df))) == {
        3: 2,
        **dict.fromkeys(range(101, 200), 100),
        **dict.fromkeys([*range(301, 500), 900], 300),
    }


@pytest.mark.parametrize("large_basket", [3, 256])
def test_frequent_pairs_are_exact_regardless_of_large_basket_threshold(large_basket):
    rng = Random(6)
    baskets = [{0, *rng.sample(range(40), rng.randrange(8))} for _ in range(60)]
    baskets += [set(range(60)), set(range(20, 60)), set(range(50, 55))]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = find_frequent_pairs(
        make_df("basket int, item int", basket_items), 3, large_basket
    )
    item_counts = Counter(item for _, item in basket_items)
    assert collect_sorted_tuples(pairs_df) == sorted(
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count >= 3
    )


def test_percentiles_use_nearest_rank():
    rng = Random(7)
    groups = {
        "one": [7],
        "even": [1, 2, 3, 4],
        "many": [rng.randrange(20) for _ in range(501)],
    }
    data = [(key, value) for key, values in groups.items() for value in values]
    df = make_df("key string, value int", data)
    result_df = compute_group_stats(df, ["key"], "value", {"p50": 50, "p90": 90})
    assert len(actual := collect_sorted_tuples(result_df)) == len(groups)
    for key, count, mean, p50, p90 in actual:
        values = sorted(groups[key])
        assert (count, mean) == (len(values), pytest.approx(sum(values) / len(values)))
        assert (p50, p90) == (
            values[ceil(count * 0.5) - 1],
            values[ceil(count * 0.9) - 1],
        )


def test_rejection_reason_is_first_failed_rule_and_null_passes_range_check():
    df = make_df("key string, rate int", [("a", 1), ("b", 6), ("c", None), (None, 0)])
    validated_df = rules.with_rejection_reason(
        df, [*rules.not_null_rules("key"), rules.between("rate", 1, 5)]
    )
    assert dict(collect_sorted_tuples(validated_df, "key", "reason")) == {
        None: "no readable key",
        "a": None,
        "b": "rate is not from 1 to 5",
        "c": None,
    }


def test_duplicate_and_orphan_checks_ignore_null_keys():
    df = make_df(
        "key string", [(key,) for key in ("a", "a", "A", "b", "b", None, None)]
    )
    parent_df = make_df("key string", [("a",), ("a",), (None,)])
    assert collect_sorted_tuples(rules.find_duplicate_keys(df, ["key"])) == [
        ("a", 2),
        ("b", 2),
    ]
    assert collect_sorted_tuples(rules.find_orphan_keys(df, parent_df, ["key"])) == [
        ("A", 1),
        ("b", 2),
    ]
