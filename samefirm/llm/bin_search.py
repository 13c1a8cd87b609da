"""Bin packing within a task: best fit decreasing, followed by a swap-based local search.

The search swaps one or two items of an underfull bin for up to two items of another. A swap is
accepted only if it increases the sum of squared bin loads, which concentrates free space in the
least loaded bins until they are empty (Levine and Ducatelle, 2004; Loh et al., 2008).
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import combinations

import numpy as np

Bin = list[int]


def assign_bins(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID and offset. Items of equal size are placed in input order."""
    bins = improve_by_swaps(best_fit_decreasing(sizes.tolist(), capacity), capacity)
    slots = []
    for bin_id, contents in enumerate(bins):
        offset = 0
        for size in sorted(contents, reverse=True):
            slots.append((size, bin_id, offset))
            offset += size
    assignments = np.empty((len(sizes), 3), np.int64)
    assignments[np.argsort(sizes, kind="stable")] = sorted(slots)
    return assignments[:, 1], assignments[:, 2]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the bin with the least free space that still fits it."""
    bins: list[Bin] = []
    bins_by_free_space: list[list[Bin]] = [[] for _ in range(capacity + 1)]
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(size)
        bins_by_free_space[free_space - size].append(best_bin)
        free_space_mask |= 1 << free_space - size
    return bins


def improve_by_swaps(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items, least loaded bins first, until no swap increases the sum of squared loads."""
    swap_index = _Market(bins, capacity)
    improved = True
    while improved:
        improved = False
        for source_bin in swap_index.underfull():
            while swap_index.trade(source_bin):
                improved = True
    return [contents for contents in bins if contents]


def _item_combinations(contents: Bin) -> Iterator[tuple[int, ...]]:
    """Yield the distinct combinations of one or two item sizes."""
    size_counts = Counter(contents)
    yield from combinations(size_counts, 2)
    yield from ((size, size) for size, count in size_counts.items() if count > 1)
    yield from combinations(size_counts, 1)


class _Market:
    """Index of swap candidates in underfull bins, keyed by the gap their removal would leave.

    A set of items fits any gap of at least its total size, and the sum of squared loads increases
    if the target bin ends up fuller than either bin was before. The best swap can therefore be
    found without comparing bins pairwise.
    """

    def __init__(self, bins: list[Bin], capacity: int):
        self._bins, self._capacity = bins, capacity
        self._versions = [0] * len(bins)
        self._offers: list[list] = [[] for _ in range(capacity + 1)]
        self._smallest_offer = np.full(capacity + 1, capacity)
        for bin_id in self.underfull():
            self._list(bin_id)

    def underfull(self) -> list[int]:
        """Return the IDs of partially filled bins, least loaded first."""
        loads = sorted(
            (sum(contents), bin_id) for bin_id, contents in enumerate(self._bins)
        )
        return [bin_id for load, bin_id in loads if 0 < load < self._capacity]

    def trade(self, source_bin: int) -> bool:
        """Apply one improving swap that lowers this bin's load. Return whether one was found."""
        free_space = self._capacity - sum(self._bins[source_bin])
        for items in _item_combinations(self._bins[source_bin]):
            size = sum(items)
            for gap in (
                self._smallest_offer[size : size + free_space] < size
            ).nonzero()[0] + size:
                if candidate := self._best_offer(gap, size, source_bin):
                    _, target_bin, _, target_items = candidate
                    self._exchange(source_bin, items, target_items)
                    self._exchange(target_bin, target_items, items)
                    return True
        return False

    def _best_offer(self, gap: int, size_limit: int, source_bin: int) -> tuple | None:
        """Pop the smallest candidate from another bin for this gap, discarding stale entries."""
        heap, skipped, best = self._offers[gap], [], None
        while heap and heap[0][0] < size_limit and not best:
            _, bin_id, version, _ = entry = heappop(heap)
            if version == self._versions[bin_id]:
                skipped, best = (
                    ([*skipped, entry], None)
                    if bin_id == source_bin
                    else (skipped, entry)
                )
        for entry in skipped:
            heappush(heap, entry)
        self._smallest_offer[gap] = heap[0][0] if heap else self._capacity
        return best

    def _exchange(
        self, bin_id: int, removed: tuple[int, ...], added: tuple[int, ...]
    ) -> None:
        for size in removed:
            self._bins[bin_id].remove(size)
        self._bins[bin_id] += added
        self._versions[bin_id] += 1
        self._list(bin_id)

    def _list(self, bin_id: int) -> None:
        free_space = self._capacity - sum(self._bins[bin_id])
        if 0 < free_space < self._capacity:
            for items in ((), *_item_combinations(self._bins[bin_id])):
                size = sum(items)
                heap = self._offers[size + free_space]
                heappush(heap, (size, bin_id, self._versions[bin_id], items))
                self._smallest_offer[size + free_space] = heap[0][0]
