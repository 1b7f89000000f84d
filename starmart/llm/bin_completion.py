"""Bin packing by bin completion (Korf, 2003), with best-fit decreasing as the initial incumbent.

The search fills one bin at a time, starting from the largest remaining item. It branches over
undominated completions, fullest first, and prunes a branch once it wastes too much space to beat
the incumbent. Items are stored as a histogram of sizes, and sets of sizes or sums as bitmasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

Bin = tuple[int, ...]


@dataclass(frozen=True)
class Packing:
    """The item sizes in each bin, and whether the bin count is proven optimal."""

    bins: list[Bin]
    is_optimal: bool


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> Packing:
    """Pack all items, returning the best packing found within ``max_steps`` search steps."""
    incumbent = best_fit_decreasing(sizes, capacity)
    return _BinCompletionSearch(sizes, capacity, max_steps).improve(
        incumbent, bin_count_lower_bound(sizes, capacity)
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough residual capacity."""
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        fit_mask = residual_mask >> size
        residual = (
            size + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else capacity
        )
        items = bins_by_residual[residual].pop() if fit_mask else []
        if not bins_by_residual[residual]:
            residual_mask &= ~(1 << residual)
        items.append(size)
        bins_by_residual[residual - size].append(items)
        residual_mask |= 1 << residual - size
    return [tuple(items) for bins in bins_by_residual.values() for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute Martello and Toth's wasted-space lower bound on the number of bins.

    Each item larger than half the capacity needs its own bin. Any residual capacity that smaller
    items could not fill, even if split arbitrarily, counts as waste.
    """
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    small_sizes = np.arange((capacity + 1) // 2)
    min_waste = np.cumsum(
        small_sizes * (counts[capacity - small_sizes] - counts[small_sizes])
    ).max()
    return -(-(sum(sizes) + int(min_waste)) // capacity)


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._volume = sum(sizes)
        self._steps_left = max_steps
        self._unpacked = Counter(sizes)
        self._present = sum(1 << size for size in self._unpacked)
        self._waste = 0
        self._waste_to_beat = 0

    def improve(self, incumbent: list[Bin], lower_bound: int) -> Packing:
        path: list[Bin] = []
        branches = [self._completions()]
        while branches and len(incumbent) > lower_bound:
            self._waste_to_beat = (len(incumbent) - 1) * self._capacity - self._volume
            del path[len(branches) - 1 :]
            next_bin = next(branches[-1], None)
            if next_bin:
                path.append(next_bin)
            if self._steps_left <= 0 or not self._present:
                greedy_bins = best_fit_decreasing(
                    list(self._unpacked.elements()), self._capacity
                )
                incumbent = min(incumbent, path + greedy_bins, key=len)
                if self._steps_left <= 0:
                    return Packing(incumbent, len(incumbent) == lower_bound)
            elif next_bin:
                branches.append(self._completions())
            else:
                branches.pop()
        return Packing(incumbent, True)

    def _completions(self) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item; items stay packed until resumed."""
        largest = self._present.bit_length() - 1
        self._take(largest)
        for slack in range(self._capacity - largest + 1):
            if self._waste + slack > self._waste_to_beat or self._steps_left <= 0:
                break
            self._waste += slack
            for completion in self._fillings(self._capacity - largest - slack, largest):
                if not self._is_dominated(completion, slack):
                    yield largest, *completion
            self._waste -= slack
        self._put_back(largest)

    def _fillings(self, total: int, max_size: int) -> Iterator[Bin]:
        """Yield every combination of unpacked items that sums to ``total``, largest items first."""
        self._steps_left -= 1
        if not total:
            yield ()
        candidate_mask = self._present & (2 << min(total, max_size)) - 1
        while candidate_mask and self._steps_left > 0:
            size = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << size
            for count in range(min(self._unpacked[size], total // size), 0, -1):
                self._take(size, count)
                for rest in self._fillings(total - count * size, size - 1):
                    yield (size,) * count + rest
                self._put_back(size, count)

    def _is_dominated(self, completion: Bin, slack: int) -> bool:
        """Check whether an unpacked item fits in the slack or can replace a subset no larger."""
        subset_sums, multi_item_sums = 1, 0
        for size in completion:
            multi_item_sums |= (subset_sums ^ 1) << size
            subset_sums |= subset_sums << size
        dominating_sizes = multi_item_sums
        for gain in range(1, slack + 1):
            dominating_sizes |= subset_sums << gain
        return bool(dominating_sizes & self._present)

    def _take(self, size: int, count: int = 1) -> None:
        self._unpacked[size] -= count
        if not self._unpacked[size]:
            self._present ^= 1 << size

    def _put_back(self, size: int, count: int = 1) -> None:
        self._unpacked[size] += count
        self._present |= 1 << size
