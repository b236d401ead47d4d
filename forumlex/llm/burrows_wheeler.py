"""Finds repeated substrings within one shard using its Burrows-Wheeler transform (BWT).

Longest common prefixes (LCP) of adjacent suffixes are computed with the breadth-first method of
Beller, Gog, Ohlebusch and Schnattinger (2013): backward extension of all suffix intervals of one
length finds the boundaries whose LCP is exactly that length. The search stops at the threshold, so
any boundary still unvisited lies between two occurrences of a substring of that length.
"""

import numpy as np

from forumlex.llm.batches import concat_ranges, find_run_offsets


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a mask of the positions that start a repeated substring of ``min_length`` bytes.

    ``offsets`` splits ``data`` into strings. Matches never cross a string boundary.
    """
    num_strings = len(offsets) - 1
    # Terminate each string with a unique sentinel that sorts before all bytes.
    symbols = np.insert(
        data.astype(np.int32) + num_strings, offsets[1:], np.arange(num_strings)
    )
    suffix_array = build_suffix_array(symbols)
    bwt = (
        np.maximum(symbols - num_strings + 1, 0)
        .astype(np.uint16)
        .take(suffix_array - 1)
    )
    has_long_lcp = _long_prefix_boundaries(bwt, num_strings, min_length)
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_array] = has_long_lcp[:-1] | has_long_lcp[1:]
    return is_repeated[symbols >= num_strings]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end in a unique symbol."""
    size = len(symbols)
    positions = np.arange(size)
    position_bits = size.bit_length()
    ranks, prefix_length = symbols.astype(np.int32), 1
    sorted_ranks = np.zeros(size, np.int32)
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = max((63 - position_bits) // rank_bits, 2)
        keys = ranks.astype(np.int64)
        for i in range(1, ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        if ranks_per_key * rank_bits + position_bits <= 63:
            # Packing positions into the keys and sorting is several times faster than argsort.
            keys <<= position_bits
            keys |= positions
            keys.sort()
            order = keys & ((1 << position_bits) - 1)
            keys >>= position_bits
        else:
            order = keys.argsort()
            keys = keys[order]
        np.cumsum(keys[1:] != keys[:-1], out=sorted_ranks[1:])
        if sorted_ranks[-1] == size - 1:
            return order
        ranks[order], prefix_length = sorted_ranks, prefix_length * ranks_per_key


def _long_prefix_boundaries(
    bwt: np.ndarray, num_strings: int, min_length: int
) -> np.ndarray:
    """Flag each i from 0 to n where sorted suffixes i - 1 and i have an LCP >= ``min_length``."""
    size = len(bwt)
    run_length_bwt = _RunLengthBWT(bwt)
    # Start with the single-symbol intervals: one per sentinel and one per byte value.
    bounds = np.union1d(np.arange(num_strings), np.cumsum(np.bincount(bwt)))
    unvisited = np.ones(size + 1, bool)
    unvisited[bounds] = False
    first, last = bounds[:-1], bounds[1:] - 1
    right_unvisited = unvisited[1:]
    for _ in range(1, min_length):
        first, last = run_length_bwt.extend(first, last)
        frontier = np.flatnonzero(right_unvisited.take(last))
        if not len(frontier):
            break
        first = first.take(frontier)
        last = last.take(frontier)
        right_unvisited[last] = False
    return unvisited


class _RunLengthBWT:
    """A run-length encoded BWT. Repetitive text produces few runs."""

    def __init__(self, bwt: np.ndarray):
        run_offsets = find_run_offsets(bwt)
        self._first = run_offsets[:-1]
        self._last = run_offsets[1:] - 1
        num_runs = len(self._first)
        self._run_at = np.repeat(
            np.arange(num_runs, dtype=np.int32), np.diff(run_offsets)
        )
        # Last-to-first (LF) mapping. Sentinels map to rows whose boundaries are already visited.
        self._back = np.empty(len(bwt), np.int32)
        self._back[bwt.argsort(kind="stable")] = np.arange(len(bwt))
        run_heads = bwt[self._first]
        runs_by_symbol = run_heads.argsort(kind="stable")
        same_symbol = run_heads[runs_by_symbol[1:]] == run_heads[runs_by_symbol[:-1]]
        prev_runs = runs_by_symbol[:-1][same_symbol]
        next_runs = runs_by_symbol[1:][same_symbol]
        self._previous = np.full(num_runs, -1)
        self._next = np.full(num_runs, num_runs)
        self._previous[next_runs], self._next[prev_runs] = prev_runs, next_runs

    def extend(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the disjoint intervals of strings w backward to those of all strings cw."""
        first_run = self._run_at.take(first)
        last_run = self._run_at.take(last)
        is_single_run = first_run == last_run
        multi_run_idx = np.flatnonzero(~is_single_run)
        run_counts = last_run[multi_run_idx] - first_run[multi_run_idx] + 1
        runs = concat_ranges(first_run[multi_run_idx], run_counts)
        interval_idx = np.repeat(multi_run_idx, run_counts)
        start_idx = np.flatnonzero(self._previous[runs] < first_run[interval_idx])
        end_idx = np.flatnonzero(self._next[runs] > last_run[interval_idx])
        new_first = self._back[
            np.maximum(self._first[runs[start_idx]], first[interval_idx[start_idx]])
        ]
        new_last = self._back[
            np.minimum(self._last[runs[end_idx]], last[interval_idx[end_idx]])
        ]
        # The new intervals are also disjoint, so sorting pairs up their endpoints.
        return (
            np.concatenate(
                [self._back.take(first[is_single_run]), np.sort(new_first)],
                dtype=np.intp,
            ),
            np.concatenate(
                [self._back.take(last[is_single_run]), np.sort(new_last)], dtype=np.intp
            ),
        )
