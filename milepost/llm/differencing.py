"""Bin packing into fixed-capacity windows using Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

# A window (bin) is a tuple of (total load, item indices).
Window = tuple[int, list[int]]

# Each retry adds one window, plus one more for every this many overfull windows.
_WINDOWS_PER_STEP = 200


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into windows of at most ``capacity`` and return the item indices in each window.

    Items are first balanced across the minimum number of windows their total size requires. Items
    in windows that exceed the capacity are then rebalanced across more windows until all fit.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError(f"an item of {max(sizes)} does not fit a window of {capacity}")
    packed, items, num_windows = [], range(len(sizes)), 1
    while items:
        num_windows = max(
            num_windows, -(-sum(sizes[item] for item in items) // capacity)
        )
        windows = balance(sizes, items, num_windows)
        packed += [members for load, members in windows if load <= capacity]
        overfull = [members for load, members in windows if load > capacity]
        items = [item for members in overfull for item in members]
        num_windows = len(overfull) + 1 + len(overfull) // _WINDOWS_PER_STEP
    return packed


def balance(
    sizes: Sequence[int], items: Sequence[int], num_windows: int
) -> list[Window]:
    """Distribute items across ``num_windows`` windows of near-equal load, omitting empty windows.

    Each item starts as its own partial partition. The two most imbalanced partitions are merged, pairing
    the heaviest window of one with the lightest of the other, until one remains. A partition stores only
    its non-empty windows, as a heap, so merge cost scales with the smaller partition's window count.
    """
    partitions = [
        (-sizes[item], item, sizes[item], [(sizes[item], [item])]) for item in items
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        # Empty windows are the lightest, so they pair with the other side's heaviest. The rest pair in reverse load order.
        num_merges = max(len(windows) + len(other_windows) - num_windows, 0)
        other_windows.sort()
        for index in reversed(range(num_merges)):
            load, members = heapq.heappop(windows)
            other_windows[index] = (
                load + other_windows[index][0],
                members + other_windows[index][1],
            )
        for window in other_windows:
            heapq.heappush(windows, window)
        max_load = max(max_load, other_max_load, max(other_windows)[0])
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(
            partitions, (min_load - max_load, partition_id, max_load, windows)
        )
    return partitions[0][3] if partitions else []
