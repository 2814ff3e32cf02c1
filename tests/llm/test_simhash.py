"""Tests for SimHash fingerprints, the grid join and duplicate grouping against brute force."""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.environment import configured
from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.llm.frames import read_table
from tiffin.llm.popcount_grid import GridConfig, find_spanning_edges
from tiffin.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def make_fingerprints_df(fingerprints: dict[int, int]):
    signed = np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    return make_df(
        "node long, fingerprint long", zip(fingerprints, signed, strict=True)
    )


@pytest.mark.parametrize(
    "grid",
    [
        GridConfig(),
        GridConfig(tile_points=3),
        GridConfig(segment_bits=8, tile_points=16),
        GridConfig(5),
        GridConfig(1),
        GridConfig(tile_points=3).suited_to(10**11),
    ],
)
def test_grid_join_components_match_brute_force(spark, grid):
    rng, values = Random(1), set()
    for _ in range(300):
        value = rng.getrandbits(64)
        for _ in range(3):
            values.add(value)
            flipped_bits = rng.sample(range(64), rng.randint(1, grid.max_distance + 1))
            value ^= sum(1 << bit for bit in flipped_bits)
    fingerprints = dict(enumerate([*values, 0, 7, 2**64 - 1, 2**61 - 1]))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        edges = collect_sorted_tuples(
            find_spanning_edges(make_fingerprints_df(fingerprints), grid)
        )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_duplicate_groups(fingerprints, grid.max_distance)


@pytest.mark.parametrize("distance", range(6))
@pytest.mark.parametrize("groups", [None, 5, 6, 7, 8])
def test_points_within_max_distance_differ_by_at_most_one_step_in_some_grid(
    distance, groups
):
    grid = GridConfig(distance, segment_bits=8, axis_groups=groups)
    layout = grid.axes_by_grid()
    for step_axes in combinations_with_replacement(range(grid.axes), distance):
        assert min(sum(axis in axes for axis in step_axes) for axes in layout) <= 1


def test_random_collision_count_matches_estimate(spark):
    grid = GridConfig(segment_bits=4, axis_groups=6)
    num_points = 5000
    cells_df = spark.range(num_points).selectExpr("id", "xxhash64(id) AS fingerprint")
    cells_df = cells_df.select("id", grid.homes())
    probes_df = cells_df.select("id", "grid", grid.visits()).toDF(
        "visitor", "grid", "home"
    )
    num_collisions = (
        probes_df.join(cells_df, ["grid", "home"]).where("visitor != id").count()
    )
    assert num_collisions == pytest.approx(
        num_points**2 * grid.chance_meetings(), rel=0.15
    )


def test_larger_corpus_selects_layout_with_lower_collision_rate():
    assert GridConfig().suited_to(0) == GridConfig().suited_to(10**7) == GridConfig()
    assert 10**11 * GridConfig().suited_to(10**11).chance_meetings() < 3000
    assert GridConfig(axis_groups=5).suited_to(10**11) == GridConfig(axis_groups=5)


def test_dense_cluster_produces_few_edges_per_point():
    fingerprints = {i: i for i in range(2048)}
    edges = collect_sorted_tuples(
        find_spanning_edges(
            make_fingerprints_df(fingerprints), GridConfig(tile_points=64)
        )
    )
    assert set(reference_connected_components(fingerprints, edges).values()) == {0}
    assert len(edges) < 20 * len(fingerprints)


def test_hamming_distance_of_unary_codes_equals_manhattan_distance():
    left, right = GridConfig(segment_bits=8).unary(
        np.array([0x0F_00_FF, 0xF0_03_7F], np.uint64)
    )
    assert np.bitwise_count(left ^ right) == 0 + 2 + 1


def test_drop_near_duplicates_keeps_one_full_row_per_group():
    text_a = generate_text(1)
    text_b = generate_text(2)
    rows = [
        (5, text_a),
        (5, text_a),
        *((n, text_a.upper()) for n in range(6, 90)),
        (None, text_b),
    ]
    rows += [(3, text_b), (1, None), (2, " ")]
    docs_df = with_conflicting_columns(
        make_df(DOCUMENTS_SCHEMA, [(*row, None, "web") for row in rows])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df) == sorted(
        set(collect_sorted_tuples(docs_df.where("doc_id IN (1, 3, 5)")))
    )


def test_empty_input_returns_no_groups():
    assert (
        collect_sorted_tuples(find_near_duplicate_groups(make_documents_df([]))) == []
    )
