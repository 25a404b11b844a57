"""Minimum bin slack packing (Gupta and Ho, 1999; Fleszar and Hindi, 2002) over a histogram of lengths.

Each bin takes the longest remaining item, then the combination of available lengths that minimizes its slack, found
by a bitset subset-sum. Items of equal length are interchangeable, so a pattern stays optimal until one of its lengths
has too few items left, and all of its repetitions are applied at once. The runtime therefore scales with the number
of distinct lengths, which is bounded by the capacity, rather than with the number of items.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A bin layout with ``copies[length]`` items of each length, repeated ``bins`` times."""

    copies: Mapping[int, int]
    bins: int


def _binary_split_counts(count: int) -> Iterator[int]:
    """Yield 1, 2, 4, ... and then the remainder, so that every number up to ``count`` is the sum of a subset."""
    size = 1
    while count > 0:
        yield min(size, count)
        count, size = count - size, 2 * size


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Choose how many items to take from each ``(length, count)`` pair to maximize the sum within ``capacity``.

    Bit ``s`` of the bitset is set if some combination sums to ``s``. The search stops once an exact fit is
    reachable, so passing the longest items first saves the short ones for the gaps that need them.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        if reachable >> capacity:
            break
        for copies in _binary_split_counts(min(count, capacity // length)):
            steps.append((length, copies, reachable))
            reachable |= (reachable << length * copies) & capacity_mask
    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, copies, prev_reachable in reversed(steps):
        if not (prev_reachable >> remaining_sum) & 1:
            selected[length] += copies
            remaining_sum -= length * copies
    return selected


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return patterns that pack exactly the items in ``histogram``, a mapping from length to item count."""
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(
            f"every length must be between 1 and the capacity of {capacity}"
        )
    remaining, patterns = Counter(histogram), []
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        slack = capacity - longest
        candidates = reversed(lengths[: bisect_right(lengths, slack)])
        copies = solve_subset_sum(
            (
                (length, remaining[length] - (length == longest))
                for length in candidates
            ),
            slack,
        )
        copies[longest] += 1
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in copies.items()
        )
        for length, per_bin in copies.items():
            remaining[length] -= per_bin * num_bins
            if not remaining[length]:
                lengths.remove(length)
        patterns.append(
            PackingPattern(dict(sorted(copies.items(), reverse=True)), num_bins)
        )
    return patterns
