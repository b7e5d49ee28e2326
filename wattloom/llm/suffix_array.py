"""A suffix array over one shard of word ids, built and searched with vectorised NumPy operations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ABSENT = -1


@dataclass(frozen=True)
class Matches:
    """Suffix array ranges whose longest common prefix with a pattern is exactly ``length`` symbols.

    The range for ``patterns[i]`` starts at index ``firsts[i]`` and contains ``counts[i]`` suffixes.
    """

    length: int
    patterns: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


class SuffixArray:
    """A suffix array whose ``order`` lists the suffixes of ``symbols``, sorted by at least the first ``depth`` symbols.

    Symbol values must be less than ``len(symbols)``, and each text must end with a unique sentinel symbol.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        size = len(symbols)
        self.symbols = symbols
        self.order = np.arange(size)
        rank = symbols.astype(np.int64)
        tied = np.arange(size)
        prefix_length = 1
        # Prefix doubling: each iteration re-sorts only the suffixes whose ranks are still tied.
        while len(tied) and prefix_length <= depth:
            suffixes = self.order[tied]
            keys = rank[suffixes] * size + rank.take(
                suffixes + prefix_length, mode="clip"
            )
            sort_order = np.argsort(keys)
            self.order[tied] = suffixes = suffixes[sort_order]
            is_boundary = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
            rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
            tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
            prefix_length = 2 * prefix_length

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, offset: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary-search each ``[low, high)`` for the first suffix whose symbol at ``offset`` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below_target = self.symbols[self.order[middle] + offset] < targets[active]
            low[active[below_target]], high[active[~below_target]] = (
                middle[below_target] + 1,
                middle[~below_target],
            )
            active = active[low[active] < high[active]]
        return low

    def search(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        min_lengths: np.ndarray,
    ) -> Iterator[Matches]:
        """Yield all matches of at least ``min_lengths`` symbols for the patterns ``text[start:end]``, shortest first.

        Each pattern's suffix range is narrowed one symbol at a time. Suffixes that leave the range match exactly the
        prefix consumed so far.
        """
        active, length = np.arange(len(starts)), 0
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active):
            positions = starts[active] + length
            targets = np.where(
                positions < ends[active], text.take(positions, mode="clip"), ABSENT
            )
            next_low = self._first_at_least(low, high, length, targets)
            next_high = self._first_at_least(next_low, high, length, targets + 1)
            for range_start, range_end in ((low, next_low), (next_high, high)):
                has_match = (range_start < range_end) & (length >= min_lengths[active])
                if has_match.any():
                    yield Matches(
                        length,
                        active[has_match],
                        range_start[has_match],
                        (range_end - range_start)[has_match],
                    )
            non_empty = next_low < next_high
            active = active[non_empty]
            low = next_low[non_empty]
            high = next_high[non_empty]
            length = length + 1
