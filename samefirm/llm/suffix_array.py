"""Maximal repeat detection with an enhanced suffix array (Abouelhoda et al., 2004).

Suffixes that share a prefix form a longest common prefix (LCP) interval of the suffix array, and
these intervals nest as a tree. A single stack-based scan traverses it bottom-up. An interval's
prefix is right-maximal; if its occurrences also differ in the preceding byte, it is a maximal
repeat.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from samefirm.functions.runs import offsets

# Sentinel for preceding bytes that differ, and for a passage start, whose left context is unique.
_LEFT_DIVERSE = -1


class Repeat(NamedTuple):
    """A maximal repeat, whose occurrences are the suffixes in ``ranks``.

    ``leaders`` holds the earliest occurrence of each distinct right extension. Every other
    occurrence is part of a longer repeat and comes after that repeat's first occurrence.
    """

    length: int
    ranks: slice
    leaders: list[int]


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP length with its predecessor.

    The last symbol must be unique. Suffixes are ranked by prefix doubling, and the LCP lengths are
    then derived from those ranks, one bit per level.
    """
    n = len(symbols)
    levels = [symbols.astype(np.int32)]
    while True:
        width = 1 << len(levels) - 1
        pairs = levels[-1].astype(np.int64) << 32
        pairs[:-width] |= levels[-1][width:]
        order = np.argsort(pairs)
        pairs = pairs[order]
        sorted_ranks = np.cumsum(pairs[1:] != pairs[:-1], dtype=np.int32)
        if n < 2 or sorted_ranks[-1] == n - 1:
            break
        levels.append(np.zeros(n, np.int32))
        levels[-1][order[1:]] = sorted_ranks

    prev_pos = order[:-1].copy()
    curr_pos = order[1:].copy()
    for bit, ranks in reversed(list(enumerate(levels))):
        step = (ranks[prev_pos] == ranks[curr_pos]) * (1 << bit)
        prev_pos += step
        curr_pos += step
    return order, np.append(0, curr_pos - order[1:])


class EnhancedSuffixArray:
    """Suffix and LCP arrays over concatenated passages, each ending in a unique terminator.

    A passage flagged in ``has_copies`` represents several identical passages, so the entire
    passage is a repeat.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray, has_copies: np.ndarray):
        self.starts = offsets(sizes + 1)
        terminators = 256 + np.arange(len(sizes))
        self.symbols = np.insert(data.astype(np.int32), np.cumsum(sizes), terminators)
        suffixes, lcp = sort_suffixes(self.symbols)

        ranks = np.empty_like(suffixes)
        ranks[suffixes] = np.arange(len(suffixes))
        duplicate_starts = self.starts[has_copies]
        self.suffixes = np.insert(
            suffixes, ranks[duplicate_starts] + 1, duplicate_starts
        )
        self.common = np.insert(lcp, ranks[duplicate_starts] + 1, sizes[has_copies])
        self.before = self.symbols[self.suffixes - 1]
        self.before[self.before > 255] = _LEFT_DIVERSE

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's passage index and its offset within that passage."""
        passages = np.searchsorted(self.starts, positions, side="right") - 1
        return passages, positions - self.starts[passages]

    def maximal_repeats(self, min_length: int) -> Iterator[Repeat]:
        """Yield every maximal repeat of at least ``min_length`` bytes."""
        ranks = self._ranks_worth_scanning(min_length)
        next_lcps = np.append(self.common, 0)[ranks + 1]
        next_lcps[next_lcps < min_length] = 0
        columns = (ranks, self.suffixes[ranks], self.before[ranks], next_lcps)

        # Open intervals, outermost first: [length, first rank, preceding byte, leaders].
        stack: list[list] = []
        for rank, earliest, prev_byte, next_lcp in zip(
            *(column.tolist() for column in columns)
        ):
            first_rank = rank
            while stack and stack[-1][0] >= next_lcp:
                interval = stack[-1]
                interval[2] = prev_byte if interval[2] == prev_byte else _LEFT_DIVERSE
                interval[3].append(earliest)
                if interval[0] == next_lcp:
                    break
                length, first_rank, prev_byte, leaders = stack.pop()
                earliest = min(leaders)
                if prev_byte == _LEFT_DIVERSE:
                    yield Repeat(length, slice(first_rank, rank + 1), leaders)
            else:
                if next_lcp:
                    stack.append([next_lcp, first_rank, prev_byte, [earliest]])

    def _ranks_worth_scanning(self, min_length: int) -> np.ndarray:
        """Prune subtrees whose suffixes all follow the same byte, as they have no maximal repeats."""
        continues_subtree = self.common >= min_length
        prev_byte_differs = (self.before != np.roll(self.before, 1)) | (
            self.before == _LEFT_DIVERSE
        )
        subtree_ids = np.cumsum(~continues_subtree)
        is_left_diverse = np.zeros(subtree_ids[-1] + 1, bool)
        is_left_diverse[subtree_ids[continues_subtree & prev_byte_differs]] = True
        return np.flatnonzero(is_left_diverse[subtree_ids])
