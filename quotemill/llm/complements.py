"""Bin packing on a length histogram: exact complements first, then best-fit decreasing.

Running time depends on the bin capacity rather than the number of items, because each step fills
as many identical bins as the counts allow.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``bins`` identical bins, as ordered runs of (length, item count)."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns packing exactly ``histogram[length]`` items per length up to ``capacity``."""
    inventory = _ItemInventory(histogram, capacity)
    patterns = []
    for length in sorted(histogram, reverse=True):
        while combination := inventory.exact_fill(length):
            patterns.append(
                PackingPattern(
                    tuple(combination.items()), inventory.consume(combination)
                )
            )
    return patterns + best_fit_decreasing(inventory.remaining(), capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each item, longest first, to the fullest bin that can fit it."""
    # Bin groups, sorted by free space. There are always enough empty bins at the end.
    groups = [(capacity, (), sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            free_space, runs, num_bins = groups.pop(bisect_left(groups, (length,)))
            # The selected bin remains the best fit until it cannot hold another item.
            items_per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            remaining -= items_per_bin * num_filled
            insort(
                groups,
                (
                    free_space - items_per_bin * length,
                    (*runs, (length, items_per_bin)),
                    num_filled,
                ),
            )
            if num_bins > num_filled:
                insort(groups, (free_space, runs, num_bins - num_filled))
    return [PackingPattern(runs, num_bins) for _, runs, num_bins in groups if runs]


class _ItemInventory:
    """Counts of unpacked items, with lookup tables indexed by total length.

    ``_ways[n][total]`` counts the ordered ``n``-tuples of available lengths that sum to
    ``total``, so a gap that cannot be filled is ruled out with a single lookup.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(histogram)] = list(histogram.values())
        singles = (self._counts > 0).astype(np.int64)
        pairs = np.convolve(singles, singles)[: capacity + 1]
        self._ways = {
            1: singles,
            2: pairs,
            3: np.convolve(pairs, singles)[: capacity + 1],
        }

    def remaining(self) -> dict[int, int]:
        """Return the length histogram of the unpacked items."""
        return {
            int(length): int(self._counts[length])
            for length in np.flatnonzero(self._counts)
        }

    def exact_fill(self, length: int) -> Counter | None:
        """Find an item of ``length`` plus the fewest others (up to 3) that fill a bin exactly."""
        if self._counts[length]:
            for complement in self._complements(self._capacity - length):
                required = Counter((length, *complement))
                if all(self._counts[size] >= count for size, count in required.items()):
                    return required
        return None

    def consume(self, combination: Counter) -> int:
        """Consume ``combination`` as many times as possible; return the number of bins filled."""
        num_bins = int(
            min(self._counts[length] // count for length, count in combination.items())
        )
        for length, count in combination.items():
            self._counts[length] -= num_bins * count
            if not self._counts[length]:
                self._drop(length)
        return num_bins

    def _complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield lengths that sum to ``gap``, even splits first to conserve scarce short items."""
        singles, pairs, triples = self._ways.values()
        if gap == 0:
            yield ()
        if singles[gap]:
            yield (gap,)
        if pairs[gap]:
            yield from self._pairs(gap, 1)
        if triples[gap]:
            shortest = np.arange(gap // 3, 0, -1)
            for third in shortest[
                singles[shortest] * pairs[gap - shortest] > 0
            ].tolist():
                yield from ((*pair, third) for pair in self._pairs(gap - third, third))

    def _pairs(self, total: int, min_length: int) -> Iterator[tuple[int, int]]:
        shorter = np.arange(total // 2, min_length - 1, -1)
        matches = shorter[self._ways[1][shorter] * self._ways[1][total - shorter] > 0]
        return ((total - length, length) for length in matches.tolist())

    def _drop(self, length: int) -> None:
        """Remove tuples that use ``length`` one, two or three times from the lookup tables."""

        def shift_counts(counts: np.ndarray, multiplicity: int) -> np.ndarray:
            return np.append(np.zeros(multiplicity * length, np.int64), counts)[
                : len(counts)
            ]

        singles, pairs, triples = self._ways.values()
        identity = (np.arange(len(singles)) == 0).astype(np.int64)
        singles[length] = 0
        pairs -= 2 * shift_counts(singles, 1) + shift_counts(identity, 2)
        triples -= (
            3 * shift_counts(pairs, 1)
            + 3 * shift_counts(singles, 2)
            + shift_counts(identity, 3)
        )
