"""Exact cosine nearest-neighbour search, as a block matrix join with an int8 prefilter.

Queries are split into blocks of bounded size. Each block is broadcast to one scan of all candidates,
which are streamed in tiles, so no vector is replicated per block of the other side. Dot products of
int8 codes estimate every cosine within a known error bound. Only pairs that could still be in the
top k are rescored from the original vectors. The bound is strict, so no neighbour is missed. Each
block's result is written to storage, so losing an executor only recomputes part of one scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from heapq import heappushpop, nlargest
from itertools import groupby, islice
from math import inf
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from tiffin.llm.frames import deduplicate_by_key
from tiffin.operators.ordered import build_ordered_frame
from tiffin.storage.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
)

Batches = Iterator[pa.RecordBatch]

_QUERIES_PER_TILE = 256
_CANDIDATES_PER_TILE = 4096
_INT8_MAX = 127
# Upper bound on the float32 rounding error from scaling a dot product of codes to a cosine.
_ROUNDING_TOLERANCE = 1e-5
# Approximate memory cost of one entry in a query's heap, measured in vector components.
_VALUES_PER_NEIGHBOUR = 16
_TASKS_PER_CORE = 2
_RESULT_BATCH_ROWS = 10_000
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_RANKED_SCHEMA = "query_id long, rank long, vec_id long, score double"

_IS_VALID_VECTOR_SQL = """
    vec_id IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))
    AND exists(embedding, x -> x != 0)
"""


class QuantisedTile(NamedTuple):
    """A tile of vectors, with unit vectors approximated by int8 ``codes * steps`` to within ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_values: int = 1 << 23
) -> DataFrame:
    """Return the top ``k`` candidates per query by cosine similarity, excluding the query's own id.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``. Ties are broken by the smaller id.

    A row is dropped if its id is null, or its vector is null, empty, zero, or contains a null or
    non-finite component. Rows are deduplicated by id. Only vectors of the same dimension are
    compared. A query without candidates produces no rows, and empty input returns no rows.

    ``block_values`` limits the broadcast size (see :func:`split_query_blocks`) and does not affect
    the result.
    """
    spark = candidates.sparkSession
    # Every task emits results for every query, so the task count must not grow with the candidates.
    n_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    valid_candidates = materialize(_get_valid_vectors(candidates)).coalesce(n_tasks)
    paths = []
    for block in split_query_blocks(_get_valid_vectors(queries), k, block_values):
        broadcast_block = spark.sparkContext.broadcast(block.toArrow())
        paths.append(new_scratch_path(spark))
        (
            valid_candidates.mapInArrow(
                partial(_search_partition, broadcast_block, k), _NEIGHBOURS_SCHEMA
            )
            .repartition("query_id")
            .sortWithinPartitions("query_id")
            .mapInArrow(partial(_merge, k), _RANKED_SCHEMA)
            .write.parquet(paths[-1])
        )
        broadcast_block.destroy()
    ranked = spark.read.schema(_RANKED_SCHEMA).parquet(*paths)
    return ranked.withColumn("rank", col("rank").cast("int"))


def split_query_blocks(
    queries: DataFrame, k: int, block_values: int
) -> Iterator[DataFrame]:
    """Split queries into blocks that, including heaps, exceed ``block_values`` by at most one query.

    Blocks are assigned by running total rather than by hash, so the bound holds for any set of ids.
    """
    query_size = size("embedding").cast("long") + k * _VALUES_PER_NEIGHBOUR
    blocked_queries, metrics = materialize_and_measure(
        build_ordered_frame(queries, by=["vec_id"])
        .sum_before(earlier=query_size)
        .rows()
        .selectExpr("vec_id", "embedding", f"earlier DIV {block_values} AS block"),
        blocks=expr("coalesce(max(block) + 1, 0)"),
    )
    return (
        blocked_queries.where(col("block") == n).drop("block")
        for n in range(metrics["blocks"])
    )


def quantise(ids: np.ndarray, vectors: np.ndarray) -> QuantisedTile:
    """Normalize vectors, quantise them to int8, and compute each one's quantisation error."""
    # Scaling by a power of two is exact, and keeps squares of extreme values in range.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors.astype(np.float64), -exponents)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    unit_vectors = vectors / norms[:, None]
    steps = np.abs(unit_vectors).max(axis=1) / _INT8_MAX
    codes = np.rint(unit_vectors / steps[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * steps[:, None], axis=1)
    return QuantisedTile(ids, vectors, norms, codes, steps, errors)


def estimate_cosines(
    queries: QuantisedTile, candidates: QuantisedTile
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate pairwise cosines between two tiles from their codes, with an error bound per query."""
    # numpy has no fast integer matmul. A float type wide enough for the sums gives exact results.
    dtype = (
        np.float32 if queries.codes.shape[1] * _INT8_MAX**2 < 1 << 24 else np.float64
    )
    cosines = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    cosines *= candidates.steps.astype(dtype)
    cosines *= queries.steps.astype(dtype)[:, None]
    # By Cauchy-Schwarz, since a unit vector has norm 1 and its quantised form at most 1 + error.
    return (
        cosines,
        queries.errors
        + (1 + queries.errors) * candidates.errors.max()
        + _ROUNDING_TOLERANCE,
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long"), "embedding").where(
        _IS_VALID_VECTOR_SQL
    )
    return deduplicate_by_key(vectors, "vec_id", "embedding")


def _iter_tiles(vectors: pa.Table, tile_size: int) -> Iterator[QuantisedTile]:
    """Yield quantised tiles of up to ``tile_size`` vectors of the same dimension."""
    dims = pc.list_value_length(vectors["embedding"])
    for dim in dims.unique():
        dim_vectors = vectors.filter(pc.equal(dims, dim))
        for start in range(0, len(dim_vectors), tile_size):
            chunk = dim_vectors.slice(start, tile_size)
            values = chunk["embedding"].combine_chunks().flatten().to_numpy()
            yield quantise(chunk["vec_id"].to_numpy(), values.reshape(len(chunk), -1))


def _search_partition(block: Broadcast, k: int, batches: Batches) -> Batches:
    """Find the top ``k`` candidates in one partition for each query in the broadcast block."""
    # Each query keeps a min-heap of (score, -id), with its worst current neighbour at the root.
    tiles_with_heaps = [
        (queries, [[(-inf, 0)] * k for _ in queries.ids])
        for queries in _iter_tiles(block.value, _QUERIES_PER_TILE)
    ]
    for batch in batches:
        for candidates in _iter_tiles(pa.table(batch), _CANDIDATES_PER_TILE):
            for queries, heaps in tiles_with_heaps:
                if queries.codes.shape[1] == candidates.codes.shape[1]:
                    _update_top_k_heaps(heaps, queries, candidates, k)
    return _to_record_batches(
        {"query_id": query_id, "vec_id": -negated_id, "score": score}
        for queries, heaps in tiles_with_heaps
        for query_id, heap in zip(queries.ids.tolist(), heaps, strict=True)
        for score, negated_id in heap
        if score > -inf
    )


def _update_top_k_heaps(
    heaps: list[list[tuple]], queries: QuantisedTile, candidates: QuantisedTile, k: int
) -> None:
    cosines, error_bounds = estimate_cosines(queries, candidates)
    thresholds = np.array([heap[0][0] for heap in heaps]) - error_bounds
    for i in np.flatnonzero(cosines.max(axis=1) >= thresholds):
        estimates = cosines[i]
        shortlist = np.flatnonzero(estimates >= thresholds[i])
        shortlist = shortlist[candidates.ids[shortlist] != queries.ids[i]]
        if len(shortlist) > k:
            # Allow twice the bound: a candidate's estimate and the top k estimates may both be off.
            shortlist = shortlist[
                estimates[shortlist]
                >= np.partition(estimates[shortlist], -k)[-k] - 2 * error_bounds[i]
            ]
        dots = (candidates.vectors[shortlist] * queries.vectors[i]).sum(axis=1)
        scores = dots / (candidates.norms[shortlist] * queries.norms[i])
        ids = candidates.ids[shortlist]
        for j in np.lexsort((ids, -scores))[:k]:
            heappushpop(heaps[i], (float(scores[j]), -int(ids[j])))


def _merge(k: int, batches: Batches) -> Batches:
    """Merge per-partition results into each query's global top ``k``, using a bounded heap."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    return _to_record_batches(
        {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}
        for query_id, neighbours in groupby(rows, itemgetter(0))
        for rank, (_, vec_id, score) in enumerate(
            nlargest(k, neighbours, _neighbour_sort_key), start=1
        )
    )


def _neighbour_sort_key(row: tuple[int, int, float]) -> tuple[float, int]:
    return row[2], -row[1]


def _to_record_batches(rows: Iterable[dict]) -> Batches:
    remaining = iter(rows)
    while chunk := list(islice(remaining, _RESULT_BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk)
