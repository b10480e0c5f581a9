"""A suffix array over word ids, with vectorized search across the suffixes of a query."""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, iter_bounded_slices, expand_ranges

# Sentinel query symbol that never matches. Every query must end with it.
NO_MATCH = -1

_OCCURRENCE_BATCH_SIZE = 1 << 20


class PrefixMatches(NamedTuple):
    """The matched prefix length and suffix array range for each suffix of a query."""

    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Sorted suffixes of non-negative ``symbols``. The last symbol must be unique."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def search(self, query: np.ndarray, max_length: int) -> PrefixMatches:
        """Binary-search for each query suffix's longest matching prefix, up to ``max_length``."""
        lengths, low = np.zeros((2, len(query)), np.int64)
        high = np.full(len(query), len(self.order))
        active = np.arange(len(query))
        for offset in range(max_length):
            active = active[query[active + offset] != NO_MATCH]
            targets = query[active + offset]
            if offset == 0:
                start, end = self._starting_with(targets)
            elif offset == 1:
                start, end = self._starting_with_pair(query[active], targets)
            else:
                start = self._first_at_least(targets, offset, low[active], high[active])
                end = self._first_at_least(targets + 1, offset, start, high[active])
            has_match = start < end
            active = active[has_match]
            lengths[active], low[active], high[active] = (
                offset + 1,
                start[has_match],
                end[has_match],
            )
        return PrefixMatches(lengths, low, high)

    def maximal_matches(
        self, query: np.ndarray, prefix_matches: PrefixMatches, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chain all prefix matches (seeds) of the given query suffixes into maximal matches.

        Returns each match's start in the query, start in the indexed symbols, and length.
        Only the first and last seed of each chain are retained, which keeps memory usage low
        when both the query and the text are repetitive.
        """
        heads = [np.empty((3, 0), np.int64)]
        tails = [np.empty((3, 0), np.int64)]
        low = prefix_matches.low[suffixes]
        high = prefix_matches.high[suffixes]
        for batch in iter_bounded_slices(
            lengths_to_offsets(high - low), _OCCURRENCE_BATCH_SIZE
        ):
            suffix_indices, ranks = expand_ranges(low[batch], high[batch])
            query_pos = suffixes[batch][suffix_indices]
            text_pos = self.order[ranks]
            lengths = prefix_matches.lengths[query_pos]
            seeds = np.stack((lengths, query_pos, text_pos - query_pos))
            heads.append(seeds[:, query[query_pos - 1] != self.symbols[text_pos - 1]])
            tails.append(
                seeds[:, query[query_pos + lengths] != self.symbols[text_pos + lengths]]
            )
        (_, starts, shifts), (lengths, tail_starts, _) = (
            seeds[:, np.lexsort(seeds)]
            for seeds in (np.hstack(heads), np.hstack(tails))
        )
        return starts, starts + shifts, tail_starts + lengths - starts

    def _starting_with(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffixes that start with each symbol."""
        bounds = lengths_to_offsets(
            np.bincount(self.symbols, minlength=symbols.max(initial=0) + 1)
        )
        return bounds[symbols], bounds[symbols + 1]

    def _starting_with_pair(
        self, first_symbols: np.ndarray, second_symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffixes that start with each pair of symbols.

        Most searches end at this step, so lookups run in sorted order for cache locality.
        """
        prefix_keys = (self.symbols << 32 | np.roll(self.symbols, -1))[self.order]
        pairs, inverse = np.unique(
            first_symbols.astype(np.int64) << 32 | second_symbols, return_inverse=True
        )
        return (
            prefix_keys.searchsorted(pairs)[inverse],
            prefix_keys.searchsorted(pairs, "right")[inverse],
        )

    def _first_at_least(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find each range's lower bound: the first suffix with symbol at ``offset`` >= target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + offset] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied on each pass."""
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank = np.empty_like(order)
    keys, prefix_length = symbols, 1
    while len(tied):
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        suffixes = order[tied][sort_indices]
        order[tied] = suffixes
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
