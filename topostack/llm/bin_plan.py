"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

Pieces of equal length are interchangeable, so bins with the same contents are stored as one
pattern with a count. The result matches packing the whole corpus piece by piece, but time and
memory depend only on the capacity: each distinct length adds at most three patterns.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from operator import attrgetter
from typing import NamedTuple

_GAP = attrgetter("gap")


@dataclass(frozen=True)
class BinPattern:
    """``n_bins`` identical bins, with their ordered ``(length, pieces per bin)`` and free space."""

    n_bins: int
    gap: int
    contents: tuple[tuple[int, int], ...] = ()

    def extended(self, n_bins: int, length: int, per_bin: int) -> BinPattern:
        return BinPattern(
            n_bins, self.gap - length * per_bin, (*self.contents, (length, per_bin))
        )


class Placement(NamedTuple):
    """The bin assignment for indices ``[first, stop)`` among the pieces of one length."""

    length: int
    first: int
    stop: int
    per_bin: int
    first_bin: int
    first_offset: int


def pair_large_pieces(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pair the longest remaining piece with the longest that still fits; at most two fit per bin."""
    remaining = dict(counts)
    lengths = sorted(counts)
    patterns = []
    while lengths:
        longest = lengths[-1]
        n_candidates = len(lengths) - (remaining[longest] == 1)
        n_fitting = bisect_right(lengths, capacity - longest, hi=n_candidates)
        contents = Counter(
            [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
        )
        pattern = BinPattern(
            min(remaining[length] // n for length, n in contents.items()), capacity
        )
        for length, per_bin in contents.items():
            pattern = pattern.extended(pattern.n_bins, length, per_bin)
            remaining[length] -= pattern.n_bins * per_bin
            if not remaining[length]:
                lengths.remove(length)
        patterns.append(pattern)
    return patterns


def best_fit_decreasing(
    patterns: list[BinPattern], counts: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each piece, longest first, to the best-fitting bin, or to a new bin if none fits."""
    by_gap = sorted(patterns, key=_GAP)
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            idx = bisect_left(by_gap, length, key=_GAP)
            best = (
                by_gap.pop(idx)
                if idx < len(by_gap)
                else BinPattern(n_remaining, capacity)
            )
            # The selected bin remains the best fit for this length until no more pieces fit.
            per_bin = min(best.gap // length, n_remaining)
            n_bins = min(best.n_bins, n_remaining // per_bin)
            insort(by_gap, best.extended(n_bins, length, per_bin), key=_GAP)
            if best.contents and n_bins < best.n_bins:
                insort(by_gap, replace(best, n_bins=best.n_bins - n_bins), key=_GAP)
            n_remaining -= n_bins * per_bin
    return by_gap


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pair pieces longer than a third of the capacity, then pack the rest by best-fit decreasing."""
    large = {length: n for length, n in counts.items() if 3 * length > capacity}
    small = {length: n for length, n in counts.items() if length not in large}
    return best_fit_decreasing(pair_large_pieces(large, capacity), small, capacity)


def iter_placements(patterns: list[BinPattern]) -> Iterator[Placement]:
    """Number the bins from 0 and assign the pieces of each length to them in order."""
    n_assigned, first_bin = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_bin in pattern.contents:
            first = n_assigned[length]
            n_assigned[length] += pattern.n_bins * per_bin
            yield Placement(
                length, first, n_assigned[length], per_bin, first_bin, offset
            )
            offset += length * per_bin
        first_bin += pattern.n_bins
