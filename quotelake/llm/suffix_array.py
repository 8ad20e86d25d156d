"""Word-level suffix array for a single shard, with vectorized search."""

from collections.abc import Callable

import numpy as np

# Word ids are positive. Neither sentinel occurs in the other sequence, so no match can cross one.
TEXT_STOP, QUERY_STOP = 0, -1

_SHORT_MATCH_LENGTH = 14
_MAX_COMPARISONS = 1 << 20


class SuffixArray:
    """Sorted suffixes of `words`, excluding those starting at a sentinel. `words` must end with `TEXT_STOP`."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.order = _sort_suffixes(words)

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and `order` index of a longest prefix match for each `query` suffix at `starts`."""
        size = len(self.order)
        zeros = np.zeros(len(starts), np.int64)
        if not size:
            return zeros, zeros

        def sorts_before(active: np.ndarray, ranks: np.ndarray) -> np.ndarray:
            lcp = self._shared(query, starts[active], ranks)
            return self.words[self.order[ranks] + lcp] < query[starts[active] + lcp]

        insertion_points = _bisect(zeros, zeros + size, sorts_before)
        lower = np.maximum(insertion_points - 1, 0)
        upper = np.minimum(insertion_points, size - 1)
        lower_lcp = self._shared(query, starts, lower)
        upper_lcp = self._shared(query, starts, upper)
        return np.maximum(lower_lcp, upper_lcp), np.where(
            lower_lcp >= upper_lcp, lower, upper
        )

    def occurrences(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        ranks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `order` range matching each query prefix of `lengths` words, given a known match at `ranks`."""

        def has_prefix(active: np.ndarray, probe_ranks: np.ndarray) -> np.ndarray:
            return self._shared(query, starts[active], probe_ranks) >= lengths[active]

        lower = _bisect(
            np.zeros_like(ranks),
            ranks,
            lambda active, probe_ranks: ~has_prefix(active, probe_ranks),
        )
        return lower, _bisect(ranks, np.full_like(ranks, len(self.order)), has_prefix)

    def _shared(
        self, query: np.ndarray, starts: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each query suffix and the suffix at `order[ranks]`."""
        return _common_prefix_lengths(query, starts, self.words, self.order[ranks])


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling: each pass compares twice as many words to break remaining ties."""
    sentinels = np.flatnonzero(words == TEXT_STOP)
    order = np.flatnonzero(words != TEXT_STOP)
    ranks = np.empty(len(words), np.int64)
    ranks[sentinels] = np.arange(len(sentinels))
    tied = np.arange(len(order))
    keys = words[order]
    prefix_length = 1
    while len(tied):
        sort_indices = np.argsort(keys)
        order[tied] = starts = order[tied][sort_indices]
        is_group_start = np.diff(keys[sort_indices], prepend=-1) != 0
        ranks[starts] = len(sentinels) + np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, starts = tied[is_tied], starts[is_tied]
        keys = ranks[starts] * len(words) + ranks[starts + prefix_length]
        prefix_length = 2 * prefix_length
    return order


def _common_prefix_lengths(
    left: np.ndarray, left_pos: np.ndarray, right: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length, in words, for each pair of start positions.

    Pairs within one long match have the same shift and end at the same word. Each is compared only
    up to the start of the next pair, so a long match takes linear rather than quadratic time.
    """
    lcp = _count_matching_words(
        left, left_pos, right, right_pos, np.full(len(left_pos), _SHORT_MATCH_LENGTH)
    )
    long_matches = np.flatnonzero(lcp >= _SHORT_MATCH_LENGTH)
    long_matches = long_matches[
        np.lexsort(
            (left_pos[long_matches], right_pos[long_matches] - left_pos[long_matches])
        )
    ]
    starts = left_pos[long_matches]
    shifts = right_pos[long_matches] - left_pos[long_matches]
    limits = np.full(len(long_matches), len(left))
    limits[:-1] = np.where(np.diff(shifts) == 0, np.diff(starts), len(left))
    match_lengths = _count_matching_words(left, starts, right, starts + shifts, limits)
    run_ends = np.flatnonzero(match_lengths < limits)
    lcp[long_matches] = (
        np.repeat((starts + match_lengths)[run_ends], np.diff(run_ends, prepend=-1))
        - starts
    )
    return lcp


def _count_matching_words(
    left: np.ndarray,
    left_pos: np.ndarray,
    right: np.ndarray,
    right_pos: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Count matching words in windows of doubling width until each pair mismatches or reaches its limit."""
    counts = np.zeros(len(left_pos), np.int64)
    active = np.arange(len(left_pos))
    width = 1
    while len(active):
        width = max(1, min(2 * width, _MAX_COMPARISONS // len(active)))
        offsets = counts[active, None] + np.arange(width)
        left_words = left.take(left_pos[active, None] + offsets, mode="clip")
        mismatches = left_words != right.take(
            right_pos[active, None] + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        counts[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch & (counts[active] < limits[active])]
    return counts


def _bisect(
    low: np.ndarray,
    high: np.ndarray,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Find the first index in each [low, high) where `predicate` is false, using vectorized binary search."""
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_true = predicate(active, middle)
        low[active[is_true]], high[active[~is_true]] = (
            middle[is_true] + 1,
            middle[~is_true],
        )
    return low
