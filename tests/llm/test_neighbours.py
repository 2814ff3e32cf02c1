"""Test the block matrix nearest-neighbour join against brute-force search."""

from __future__ import annotations

from math import inf

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.llm.neighbours import (
    estimate_cosines,
    find_nearest_neighbours,
    quantise,
    split_query_blocks,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_full_recall_when_quantised_codes_are_indistinguishable():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16))
    vectors[:300] = vectors[0] + 1e-3 * vectors[:300]
    vectors_df = make_df(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(
        vectors_df.where("vec_id % 4 = 0"), vectors_df, block_values=1000
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(600)
    assert collect_sorted_tuples(result_df) == [
        (
            query_id,
            rank,
            neighbour_id,
            pytest.approx(cosines[query_id, neighbour_id], abs=1e-14),
        )
        for query_id in range(0, 600, 4)
        for rank, neighbour_id in enumerate(np.argsort(-cosines[query_id])[:5], start=1)
    ]


@pytest.mark.parametrize("dimensions", [1, 64, 2000])
def test_error_bound_holds_and_is_tight_enough_to_prune(dimensions):
    vectors = np.random.default_rng(2).normal(size=(100, dimensions))
    tile = quantise(np.arange(100), vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines, error_bound = estimate_cosines(tile, tile)
    assert tile.codes.dtype == np.int8
    assert (abs(cosines - unit_vectors @ unit_vectors.T) <= error_bound[:, None]).all()
    assert error_bound.max() < 0.03


def test_blocks_contain_each_query_once_and_respect_size_limit():
    vectors_df = make_df(
        VECTORS_SCHEMA, [(64 * i, [1.0] * (1 + i % 40)) for i in range(100)]
    )
    blocks = [
        collect_sorted_tuples(block)
        for block in split_query_blocks(vectors_df, k=1, block_values=1000)
    ]
    assert len(blocks) > 2
    assert [row for block in blocks for row in block] == collect_sorted_tuples(
        vectors_df
    )
    assert all(sum(len(vector) for _, vector in block[:-1]) <= 1000 for block in blocks)


def test_top_k_heaps_persist_across_tiles(spark):
    # Each task processes several tiles, and a third of the vectors are identical.
    component_expr = "if(id % 3 = 0, at, pmod(xxhash64(id, at), 2001) - 1000)"
    vectors_df = spark.range(90_000).selectExpr(
        "id AS vec_id",
        f"transform(sequence(1, 4), at -> double({component_expr})) AS embedding",
    )
    vectors = np.array(vectors_df.toArrow()["embedding"].to_pylist())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for query_id in range(0, 90_000, 10_000):
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        cosines[query_id] = -inf
        nearest_ids = np.argsort(-cosines, kind="stable")[:5]
        expected += [
            (query_id, rank, neighbour_id)
            for rank, neighbour_id in enumerate(nearest_ids, start=1)
        ]
    result_df = find_nearest_neighbours(
        vectors_df.where("vec_id % 10000 = 0"), vectors_df
    )
    assert collect_sorted_tuples(result_df.drop("score")) == expected


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id():
    vectors_df = make_df(
        VECTORS_SCHEMA, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(200)]
    )
    result_df = find_nearest_neighbours(
        vectors_df.where("vec_id IN (1, 199)"), vectors_df, k=2
    )
    assert collect_sorted_tuples(result_df.drop("score")) == [
        (1, 1, 0),
        (1, 2, 2),
        (199, 1, 0),
        (199, 2, 1),
    ]


def test_handles_duplicate_ids_mismatched_dimensions_and_extreme_values():
    rows = [(1, [1e300, 0.0]), *[(2, [1e-300, 0.0])] * 2, (3, [-1.0, 0.0]), (4, [1.0])]
    vectors_df = with_conflicting_columns(
        make_df(VECTORS_SCHEMA, [*rows, (None, [1.0, 0.0])])
    )
    result_df = find_nearest_neighbours(
        vectors_df.where("vec_id IN (1, 4)"), vectors_df
    )
    assert collect_sorted_tuples(result_df) == [(1, 1, 2, 1.0), (1, 2, 3, -1.0)]


def test_empty_queries_or_candidates_return_no_rows():
    single_row_df = make_df(VECTORS_SCHEMA, [(1, [1.0])])
    empty_df = make_df(VECTORS_SCHEMA, [])
    assert (
        collect_sorted_tuples(find_nearest_neighbours(single_row_df, empty_df))
        == collect_sorted_tuples(find_nearest_neighbours(empty_df, single_row_df))
        == []
    )
