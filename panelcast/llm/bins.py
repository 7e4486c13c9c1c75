"""Bin packing within a single task: best-fit decreasing, refined by local search over underfilled bins."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np

from panelcast.llm.arrays import concat_ranges


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, largest first, to the fullest bin they fit in, and return each item's bin index."""
    bins = np.empty(len(sizes), np.int64)
    bins_by_free_space: defaultdict[int, list[int]] = defaultdict(list)
    free_space_mask = num_bins = (
        0  # Bit r of the mask is set while some bin has exactly r free slots.
    )
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << free_space - size
    return bins


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed.

    Uses the total size and the fact that a bin holds at most k items larger than ``capacity / (k + 1)``.
    """
    count_bounds = (
        -(-np.count_nonzero(sizes * (k + 1) > capacity) // k) for k in (1, 2, 3, 4)
    )
    return max(-(-int(sizes.sum()) // capacity), *count_bounds)


class SwapSearch:
    """Local search that increases the sum of squared bin fills by moving an item or swapping one or two items for one.

    Moving ``d`` tokens from a bin with fill ``b`` to one with fill ``a`` adds ``2d(a + d - b)`` to that sum. The
    objective therefore concentrates free space in the least-filled bins, until they are empty and can be dropped.
    """

    def __init__(self, sizes: np.ndarray, bins: np.ndarray, capacity: int) -> None:
        self.sizes = sizes
        self.bins = bins.copy()
        self.capacity = capacity
        self.fills = np.bincount(bins, sizes).astype(np.int64)
        self.items: list[dict[int, int]] = [{} for _ in self.fills]
        for item, (size, bin_id) in enumerate(zip(sizes.tolist(), bins.tolist())):
            self.items[bin_id][item] = size

    def run(self, min_bins: int = 0) -> np.ndarray:
        """Search until no swap improves the objective or only ``min_bins`` bins remain, and return each item's bin."""
        items_by_size = np.argsort(self.sizes, kind="stable")
        improved = True
        while improved and np.count_nonzero(self.fills) > min_bins:
            movable_items = items_by_size[
                self.fills[self.bins[items_by_size]] < self.capacity
            ]
            size_offsets = np.searchsorted(
                self.sizes[movable_items], np.arange(self.capacity + 2)
            )
            improved = False
            for bin_id in np.argsort(-self.fills, kind="stable").tolist():
                while 0 < self.fills[bin_id] < self.capacity and self._exchange(
                    bin_id, movable_items, size_offsets
                ):
                    improved = True
        return self.bins

    def _offers(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Return subsets of up to two items that could be swapped out of the bin, keyed by total size."""
        items_by_size: defaultdict[int, list[int]] = defaultdict(list)
        for item, size in self.items[bin_id].items():
            items_by_size[size].append(item)
        singles = [
            (size, item) for size, items in items_by_size.items() for item in items[:2]
        ]
        pairs = {
            size_a + size_b: (item_a, item_b)
            for (size_a, item_a), (size_b, item_b) in combinations(singles, 2)
        }
        return pairs | {size: (item,) for size, item in singles} | {0: ()}

    def _exchange(
        self, bin_id: int, movable_items: np.ndarray, size_offsets: np.ndarray
    ) -> bool:
        """Apply the best swap of up to two items in this bin for one item in another. Return False if none improves.

        ``movable_items`` holds the items of underfilled bins, sorted by size. ``size_offsets[s]`` is the number of
        those items smaller than ``s``.
        """
        subsets = self._offers(bin_id)
        fill = self.fills[bin_id]
        outgoing_sizes = np.fromiter(subsets, np.int64)
        counts = size_offsets[outgoing_sizes + self.capacity - fill + 1]
        incoming_items = movable_items[concat_ranges(np.zeros_like(counts), counts)]
        outgoing_sizes = np.repeat(outgoing_sizes, counts)
        other_bins = self.bins[incoming_items]
        deltas = self.sizes[incoming_items] - outgoing_sizes
        new_other_fills = self.fills[other_bins] - deltas
        gains = (
            deltas
            * (fill - new_other_fills)
            * ((new_other_fills <= self.capacity) & (other_bins != bin_id))
        )
        if not len(gains) or gains[best := gains.argmax()] <= 0:
            return False
        for item in subsets[outgoing_sizes[best]]:
            self._move(item, other_bins[best])
        self._move(int(incoming_items[best]), bin_id)
        return True

    def _move(self, item: int, target: int) -> None:
        source = self.bins[item]
        size = self.items[target][item] = self.items[source].pop(item)
        self.fills[source] -= size
        self.fills[target] += size
        self.bins[item] = target
