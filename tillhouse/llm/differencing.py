"""Partition items into windows of near-equal load using the Karmarkar-Karp differencing method (1982)."""

import heapq
from collections.abc import Sequence
from operator import itemgetter

# A window is (load, item indices). A partial partition lists its non-empty windows in ascending order of load.
Window = tuple[int, tuple[int, ...]]


def balance_partitions(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items with the given positive ``sizes`` into at most ``num_windows`` windows.

    Each item starts as its own partition. The two partitions with the largest load spread are merged, pairing
    the heaviest window of one with the lightest of the other, until a single partition remains.
    """
    heap = [(-size, index, [(size, (index,))]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, partition_id, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        num_pairs = max(0, len(left) + len(right) - num_windows)
        merged = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(left[:num_pairs], reversed(right[:num_pairs]))
        ]
        merged += left[num_pairs:] + right[num_pairs:]
        merged.sort(key=itemgetter(0))
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_load - merged[-1][0], partition_id, merged))
    return heap[0][2] if heap else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[tuple[int, ...]]:
    """Return each window's item indices, starting from a lower bound and adding windows until none overflows."""
    if max(sizes, default=0) > capacity:
        raise ValueError("an item is larger than a window")
    num_windows = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    while True:
        windows = balance_partitions(sizes, num_windows)
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
        if not overflow:
            return [items for _, items in windows]
        num_windows += -(-overflow // capacity)
