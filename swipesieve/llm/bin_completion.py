"""Bin completion (Korf, 2002 and 2003): branch and bound over whole bins instead of single items.

Each level of the search takes the largest remaining item and tries the undominated completions of its
bin, fullest first. To improve on a packing of ``b`` bins, the total waste must be at most
``(b - 1) * capacity - total size``. A branch is pruned once its accumulated waste, plus a lower bound on
the remaining waste, exceeds that limit. Best fit decreasing provides the initial incumbent.
"""

import functools
from collections.abc import Iterator, Sequence

import numpy as np

Bins = list[list[int]]

# Cost of computing a branch's bound, in search steps. Trying one item costs one step.
_STEPS_PER_BOUND = 4


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack items with sizes from 1 to ``capacity``, minimizing the number of bins.

    The packing is optimal if the search finishes within ``max_steps``. Otherwise it is the best one found,
    which still contains every item and is never worse than best fit decreasing.
    """
    return _BinCompletionSearch(
        np.bincount(np.asarray(sizes, int), minlength=capacity + 1), max_steps
    ).run()


def best_fit_decreasing(counts: np.ndarray) -> Bins:
    """Pack items using best fit decreasing, given the item count for each size up to the bin capacity."""
    capacity = len(counts) - 1
    bins: Bins = []
    bins_by_residual: list[Bins] = [[] for _ in counts]
    residual_mask = 0
    for size in range(capacity, 0, -1):
        for _ in range(counts[size]):
            if feasible_mask := residual_mask >> size:
                residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
                best_bin = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    residual_mask ^= 1 << residual
            else:
                residual, best_bin = capacity, []
                bins.append(best_bin)
            best_bin.append(size)
            bins_by_residual[residual - size].append(best_bin)
            residual_mask |= 1 << (residual - size)
    return bins


def waste_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the wasted space in bins that hold an item larger than half the capacity.

    Residual capacities up to a given size can only be filled by items up to that size, so any excess of
    their total over the total size of those items is wasted.
    """
    residuals = np.arange(len(counts) // 2)
    surplus = residuals * (counts[::-1][: len(residuals)] - counts[: len(residuals)])
    return int(surplus.cumsum().max())


class _BinCompletionSearch:
    """Depth-first search over the unpacked items. Sets of sizes and subset sums are stored as bitmasks."""

    def __init__(self, counts: np.ndarray, max_steps: int) -> None:
        self.counts = counts
        self.capacity = len(counts) - 1
        self.total = self.left = int(counts @ np.arange(len(counts)))
        self.available = sum(1 << int(size) for size in np.flatnonzero(counts))
        self.steps = max_steps
        self.waste = 0
        self.incumbent = best_fit_decreasing(counts)

    def run(self) -> Bins:
        min_waste = waste_lower_bound(self.counts)
        path: Bins = []
        branches = [self._fillings()]
        while branches and min_waste <= self._allowed_waste():
            if self.steps <= 0:
                return min(self.incumbent, self._finished_by_best_fit(path), key=len)
            completion = next(branches[-1], None)
            del path[len(branches) - 1 :]
            if completion is None:
                branches.pop()
                continue
            path.append(completion)
            self.steps -= _STEPS_PER_BOUND
            if self.waste + waste_lower_bound(self.counts) > self._allowed_waste():
                continue
            if self.left:
                branches.append(self._fillings())
            else:
                self.incumbent = list(path)
        return self.incumbent

    def _allowed_waste(self) -> int:
        return (len(self.incumbent) - 1) * self.capacity - self.total

    def _finished_by_best_fit(self, path: Bins) -> Bins:
        def count_sizes(bins: Bins) -> np.ndarray:
            return np.bincount(
                np.array([size for items in bins for size in items], int),
                minlength=self.capacity + 1,
            )

        return path + best_fit_decreasing(
            count_sizes(self.incumbent) - count_sizes(path)
        )

    def _fillings(self) -> Iterator[list[int]]:
        """Yield undominated bins containing the largest item. A bin's items are reserved until iteration resumes."""
        largest = self.available.bit_length() - 1
        residual = self.capacity - largest
        self._take(largest, 1)
        sums = _reachable_sums(
            self.available & _bitmask_up_to(residual), min(residual, self.left)
        )
        for target in _iter_bits_descending(sums):
            slack = residual - target
            if self.steps <= 0 or self.waste + slack > self._allowed_waste():
                break
            for subset in self._subsets(target, largest, sums):
                if not self._is_dominated(subset, slack):
                    self.waste += slack
                    yield [largest, *subset]
                    self.waste -= slack
        self._take(largest, -1)

    def _subsets(self, target: int, max_size: int, sums: int) -> Iterator[list[int]]:
        """Yield every subset of items no larger than ``max_size`` that sums to ``target``, largest items first."""
        if target == 0:
            yield []
            return
        for size in _iter_bits_descending(
            self.available & _bitmask_up_to(min(target, max_size))
        ):
            for count in range(min(int(self.counts[size]), target // size), 0, -1):
                self.steps -= 1
                if self.steps <= 0:
                    return
                remainder = target - size * count
                if sums >> remainder & 1:
                    self._take(size, count)
                    for subset in self._subsets(remainder, size - 1, sums):
                        yield [size] * count + subset
                    self._take(size, -count)

    def _is_dominated(self, items: list[int], slack: int) -> bool:
        """Return whether an unpacked item could be added to ``items`` or replace a subset no larger than itself."""
        single_item_sums, multi_item_sums = 0, 0
        for size in items:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        if multi_item_sums & self.available:
            return True
        subset_sums = _iter_bits_descending(1 | single_item_sums | multi_item_sums)
        return slack > 0 and any(
            self.available >> (total + 1) & _bitmask_up_to(slack - 1)
            for total in subset_sums
        )

    def _take(self, size: int, count: int) -> None:
        self.counts[size] -= count
        self.left -= size * count
        self.available = (
            self.available | 1 << size
            if self.counts[size]
            else self.available & ~(1 << size)
        )


@functools.lru_cache(maxsize=4096)
def _reachable_sums(sizes: int, limit: int) -> int:
    """Return a bitmask of the sums up to ``limit`` that are reachable with unlimited items of each size."""
    sums = 1
    for step in _iter_bits_descending(sizes):
        while step <= limit:
            sums = (sums | sums << step) & _bitmask_up_to(limit)
            step *= 2
    return sums


def _bitmask_up_to(limit: int) -> int:
    return (2 << limit) - 1


def _iter_bits_descending(mask: int) -> Iterator[int]:
    while mask:
        highest_bit = mask.bit_length() - 1
        yield highest_bit
        mask ^= 1 << highest_bit
