"""Minimum bin slack packing (Gupta and Ho, 1999) over a histogram of item lengths."""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A packing pattern: one bin's item counts by length, and the number of bins that use it."""

    contents: Counter[int]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Greedily fill each bin with the combination of remaining items that minimizes slack.

    This can exhaust the short items and leave long ones that pack poorly. Unless the plan is
    provably optimal, a second plan seeds each bin with the longest remaining item (Fleszar and
    Hindi, 2002), and the plan with fewer bins is returned. Runtime depends on the capacity, not
    on the number of items.
    """
    plan = list(_generate_patterns(histogram, capacity, seeded=False))
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    if _count_bins(plan) == lower_bound:
        return plan
    return min(
        plan,
        list(_generate_patterns(histogram, capacity, seeded=True)),
        key=_count_bins,
    )


def find_fullest_combination(
    histogram: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Select the items that best fill ``capacity``, breaking ties in favor of longer items.

    Solves subset-sum with a bitset: bit ``s`` is set if some of the items seen so far sum to ``s``.
    """
    lengths = sorted(length for length in histogram if length <= capacity)
    sums = 1
    capacity_mask = (2 << capacity) - 1
    sums_before = {}
    for length in lengths:
        sums_before[length] = sums
        # Binary decomposition: chunks of 1, 2, 4, ... items can form any item count.
        remaining = min(histogram[length], capacity // length)
        chunk_size = 1
        while remaining > 0:
            sums |= (sums << min(chunk_size, remaining) * length) & capacity_mask
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size

    selected, target = Counter(), sums.bit_length() - 1
    for length in reversed(lengths):
        if length <= target:
            max_count = min(histogram[length], target // length)
            prev_sums = sums_before[length]
            count = next(
                n
                for n in range(max_count, -1, -1)
                if prev_sums >> (target - n * length) & 1
            )
            selected[length], target = count, target - count * length
    return +selected


def _generate_patterns(
    histogram: Mapping[int, int], capacity: int, seeded: bool
) -> Iterator[BinPattern]:
    """Yield packing patterns. Each has minimum slack until its items run out, so it is reused."""
    remaining = dict(sorted(histogram.items()))
    while remaining:
        if seeded:
            seed = max(remaining)
            contents = find_fullest_combination(
                remaining | {seed: remaining[seed] - 1}, capacity - seed
            )
            contents[seed] += 1
        else:
            contents = find_fullest_combination(remaining, capacity)
        num_bins = min(remaining[length] // count for length, count in contents.items())
        for length, count in contents.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]
        yield BinPattern(contents, num_bins)


def _count_bins(plan: list[BinPattern]) -> int:
    return sum(pattern.bins for pattern in plan)
