"""Find 64-bit fingerprints within a small Hamming distance, using a grid-based range join.

Each fingerprint is split into segments, and the popcount of each segment is one coordinate of a
point. Flipping a bit changes one coordinate by 1, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints.

The axes are distributed over enough grids of unit cells that any two points in range are at most
one step apart in at least one grid. In every grid, a point is indexed in its own (``home``) cell
and probes that cell and the cells one step below it. Probe points are compared with indexed points,
first by Manhattan distance over all axes and then by Hamming distance. There are no false negatives.

Random cell collisions grow with the number of points, so a larger corpus uses more grids, which
overlap and have more axes each. Every layout finds the same matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, posexplode

from tiffin.llm.arrays import positions_within_segments, slice_by_size
from tiffin.operators.joins import lookup
from tiffin.storage.scratch import materialize

_MAX_PAIRS_PER_BATCH = 1 << 19
# Estimated cost of shuffling and sorting one row, measured in pair comparisons.
_PAIRS_PER_ROW = 30
_MAX_GRIDS = 64


@dataclass(frozen=True)
class GridConfig:
    """Distance threshold and grid layout for the range join. The layout only affects performance.

    Attributes:
        max_distance: maximum Hamming distance between two matching fingerprints.
        segment_bits: segment width in bits. Popcounts of wide segments cluster around their mean
            and skew a few cells; 2-bit segments are the most selective.
        tile_points: target tile size. A cell with more indexed or probe points than this is split
            into tiles of about this size.
        axis_groups: number of groups the axes are assigned to, round-robin. Each grid excludes a
            few groups. More groups mean more shuffled rows and fewer pair comparisons. If None,
            each axis belongs to exactly one grid, unless :meth:`suited_to` finds a cheaper layout.
    """

    max_distance: int = 3
    segment_bits: int = 2
    tile_points: int = 1024
    axis_groups: int | None = None

    def __post_init__(self) -> None:
        if 64 % self.segment_bits or self._fewest_grids > self.axes:
            raise ValueError(
                f"segments of {self.segment_bits} bits do not suit this distance"
            )
        if (
            self.axis_groups is not None
            and not self._left_out < self.axis_groups <= self.axes
        ):
            raise ValueError(
                f"{self.axis_groups} groups do not suit these axes and this distance"
            )

    @property
    def axes(self) -> int:
        """Number of coordinates per point."""
        return 64 // self.segment_bits

    @property
    def _fewest_grids(self) -> int:
        """Minimum number of disjoint grids, such that two steps in each exceed ``max_distance``."""
        return max(self.max_distance // 2 + 1, 2)

    @property
    def _left_out(self) -> int:
        return max(self.max_distance - 1, 1)

    def axes_by_grid(self) -> list[list[int]]:
        """Return each grid's axes. Points in range are at most one step apart in some grid."""
        if self.axis_groups is None:
            num_grids = self._fewest_grids
            return [
                list(range(first_axis, self.axes, num_grids))
                for first_axis in range(num_grids)
            ]
        # Some grid must exclude the groups of all steps but one. That step can always be chosen so
        # that the excluded groups include an even number of odd-numbered groups, or only odd ones.
        return [
            [
                axis
                for axis in range(self.axes)
                if axis % self.axis_groups not in excluded
            ]
            for excluded in combinations(range(self.axis_groups), self._left_out)
            if (num_odd := sum(group % 2 for group in excluded)) % 2 == 0
            or num_odd == len(excluded)
        ]

    def chance_meetings(self) -> float:
        """Return the expected number of grids where a random fingerprint probes another's cell."""
        bits = self.segment_bits
        p_same, p_adjacent = (
            comb(2 * bits, bits + distance) / 4**bits for distance in (0, 1)
        )
        return sum(
            p_same**n * (1 + n * p_adjacent / p_same)
            for n in map(len, self.axes_by_grid())
        )

    def suited_to(self, num_points: int) -> GridConfig:
        """Return the cheapest layout for ``num_points``, or this one if ``axis_groups`` is set."""

        def estimate_cost_per_point(grid: GridConfig) -> float:
            num_probes = sum(1 + len(axes) for axes in grid.axes_by_grid())
            return _PAIRS_PER_ROW * num_probes + num_points * grid.chance_meetings()

        overlapping_layouts = (
            replace(self, axis_groups=num_groups)
            for num_groups in range(self._left_out + 2, self.axes + 1)
            if comb(num_groups, self._left_out) <= _MAX_GRIDS
        )
        return (
            self
            if self.axis_groups
            else min([self, *overlapping_layouts], key=estimate_cost_per_point)
        )

    def homes(self) -> Column:
        """Explode ``fingerprint`` into its cell in each grid, with the coordinates bit-packed."""
        width = self.segment_bits
        mask = (1 << self.segment_bits) - 1
        cell_exprs = (
            " | ".join(
                f"shiftleft(bigint(bit_count(shiftright(fingerprint, {axis * width}) & {mask})),"
                f" {position * width})"
                for position, axis in enumerate(axes)
            )
            for axes in self.axes_by_grid()
        )
        return posexplode(array(*map(expr, cell_exprs))).alias("grid", "home")

    def visits(self) -> Column:
        """Explode ``home`` into the cells to probe: itself and each cell one step lower on an axis."""
        mask = (1 << self.segment_bits) - 1
        shifts = (
            position * self.segment_bits
            for position in range(max(map(len, self.axes_by_grid())))
        )
        neighbour_exprs = (
            f"if(home & {mask << shift}L = 0, NULL, home - {1 << shift}L)"
            for shift in shifts
        )
        return explode(array("home", *map(expr, neighbour_exprs))).alias("cell")

    def unary(self, fingerprints: np.ndarray) -> np.ndarray:
        """Unary-encode segment popcounts, so that Hamming distance equals Manhattan distance."""
        encoded = np.zeros_like(fingerprints)
        for shift in range(0, 64, self.segment_bits):
            popcounts = np.bitwise_count(
                fingerprints >> shift & (1 << self.segment_bits) - 1
            )
            encoded |= (np.uint64(1) << popcounts) - 1 << shift
        return encoded


def find_spanning_edges(points_df: DataFrame, grid: GridConfig) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as all pairs in range.

    ``points_df`` has one row per distinct ``fingerprint``, identified by ``node``. A dense cluster
    of near-duplicates yields a few edges per point rather than one per pair.
    """
    indexed_df = points_df.select("node", "fingerprint", grid.homes())
    probes_df = indexed_df.select("*", grid.visits()).where("cell IS NOT NULL")
    sized_df = lookup(
        probes_df,
        materialize(_find_skewed_cells(indexed_df, grid)),
        ["grid", "cell"],
        "left",
    )
    # Salt skewed cells into a matrix of tiles. Each point is replicated across one row of tiles as
    # an indexed point, and down one column as a probe.
    salted_df = sized_df.fillna(1, ["rows", "columns"]).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), rows) AS own_row",
        "pmod(xxhash64(fingerprint, 1), columns) AS own_column",
        "explode(sequence(if(cell = home, -columns, 0), rows - 1)) AS step",
    )
    tiles_df = salted_df.selectExpr(
        """xxhash64(grid, cell, if(step < 0, own_row, step), if(step < 0, -step - 1, own_column))
           AS tile""",
        "step >= 0 AS is_visitor",
        "node",
        "fingerprint",
    )
    return (
        tiles_df.repartition("tile")
        .sortWithinPartitions("tile", "is_visitor")
        .mapInArrow(partial(_find_partition_edges, grid), "node long, root long")
    )


def _find_skewed_cells(indexed_df: DataFrame, grid: GridConfig) -> DataFrame:
    """Return the cells that need multiple tiles, with their number of tile ``rows`` and ``columns``.

    Sparse neighbouring cells are ignored, as together they contribute less than one tile of probes.
    """
    sparse_threshold = grid.tile_points // (max(map(len, grid.axes_by_grid())) + 2)
    dense_cells_df = (
        indexed_df.groupBy("grid", "home")
        .count()
        .where(col("count") > sparse_threshold)
    )
    return (
        dense_cells_df.select("*", grid.visits())
        .where("cell IS NOT NULL")
        .groupBy("grid", "cell")
        .agg(
            expr(f"1 + sum(if(cell = home, count, 0)) DIV {grid.tile_points} AS rows"),
            expr(f"1 + sum(count) DIV {grid.tile_points} AS columns"),
        )
        .where("columns > 1")
    )


def _find_partition_edges(
    grid: GridConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_tiles(batches):
        tile_ids, is_probe, node_ids, signed_fingerprints = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        fingerprints = signed_fingerprints.view(np.uint64)
        unary_codes = grid.unary(fingerprints)
        unique_nodes, vertex_ids = np.unique(node_ids, return_inverse=True)
        roots = np.arange(len(unique_nodes))

        # Within a tile, indexed points sort before probe points.
        probe_rows = np.flatnonzero(is_probe)
        tile_starts = np.searchsorted(tile_ids, tile_ids[probe_rows])
        num_indexed_before = np.cumsum(~is_probe) - ~is_probe
        pair_counts = num_indexed_before[probe_rows] - num_indexed_before[tile_starts]
        for chunk in slice_by_size(pair_counts, _MAX_PAIRS_PER_BATCH):
            left = np.repeat(probe_rows[chunk], pair_counts[chunk])
            right = np.repeat(
                tile_starts[chunk], pair_counts[chunk]
            ) + positions_within_segments(pair_counts[chunk])
            for bits in (unary_codes, fingerprints):
                in_range = (
                    np.bitwise_count(bits[left] ^ bits[right]) <= grid.max_distance
                )
                left, right = left[in_range], right[in_range]
            roots = _union_components(roots, vertex_ids[left], vertex_ids[right])

        is_non_root = unique_nodes != unique_nodes[roots]
        yield pa.record_batch(
            {
                "node": unique_nodes[is_non_root],
                "root": unique_nodes[roots][is_non_root],
            }
        )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        tile_ids = combined["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into the union-find ``roots``, mapping each vertex to its component's minimum."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
