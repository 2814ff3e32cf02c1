"""Multiway number partitioning by the differencing method of Karmarkar and Karp (1982)."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

# A bin's total load and the indices of its items.
PackedBin = tuple[int, list[int]]


def partition_balanced(sizes: Sequence[int], num_bins: int) -> list[PackedBin]:
    """Partition items into at most ``num_bins`` bins with approximately equal loads.

    Each item starts as its own partial partition. The two partitions with the largest difference
    between their maximum and minimum load are merged, pairing the heavy bins of one with the light
    bins of the other so that their imbalances cancel. Empty bins are not stored.
    """
    partitions = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        _, tie_breaker, max_load, bins = heappop(partitions)
        _, _, other_max_load, other_bins = heappop(partitions)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        other_bins.sort()
        # The heaviest incoming bins fill the empty slots. The rest merge with the lightest bins.
        for i in reversed(range(len(bins) + len(other_bins) - num_bins)):
            load, items = heappop(bins)
            items += other_bins[i][1]
            other_bins[i] = (load + other_bins[i][0], items)
        for packed_bin in other_bins:
            heappush(bins, packed_bin)
        max_load = max(max_load, other_max_load, max(other_bins)[0])
        min_load = bins[0][0] if len(bins) == num_bins else 0
        heappush(partitions, (min_load - max_load, tie_breaker, max_load, bins))
    return partitions[0][3] if partitions else []


def fit(
    sizes: Sequence[int], capacity: int, most_windows: int
) -> list[list[int]] | None:
    """Pack items into as few bins as :func:`partition_balanced` can keep within ``capacity``.

    The bin count starts at the lower bound and grows by the number of bins the overflow would
    fill. Returns the item indices of each bin, or None if ``most_windows`` bins are not enough.
    """
    num_bins = -(-sum(sizes) // capacity)
    while True:
        bins = partition_balanced(sizes, num_bins)
        overflow = sum(max(load - capacity, 0) for load, _ in bins)
        if not overflow:
            return [sorted(items) for _, items in bins]
        if num_bins >= most_windows:
            return None
        num_bins = min(num_bins - (-overflow // capacity), most_windows)
