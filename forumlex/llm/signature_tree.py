"""Exact Jaccard similarity join within a single task, using dual traversal of signature trees.

Each node stores the bitwise OR of its sets' token bitmaps and the range of their sizes. A pair of
nodes gives an upper bound on the overlap between their sets, and is pruned if that bound cannot
meet the threshold. Frequent tokens get a dedicated bit, while rare tokens share bits. A set's
``slack`` counts the tokens lost to these collisions, which keeps the bound valid.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from forumlex.llm.batches import offsets_to_parent_indices
from forumlex.llm.forest import union_components

FAN_OUT = 4
# More diverse sets need wider bitmaps to keep their bitwise OR from saturating.
_BITS_PER_TOKEN = (4, 32)
_WORDS_PER_CHUNK = 2**18

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Level:
    """The nodes at one level of a signature tree.

    A node's size range runs from its minimum set size (``smallest``) to the maximum number of tokens
    that one of its sets shares with other sets (``shared``). This gives a tighter overlap bound than
    the maximum set size.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    shared: np.ndarray
    slack: np.ndarray

    def take(self, indices: np.ndarray) -> "_Level":
        return _Level(*(values[indices] for values in vars(self).values()))

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.smallest), FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return _Level(
            *(f.reduceat(x, starts) for f, x in zip(reducers, vars(self).values()))
        )


class _Tree:
    """A signature tree over the given sets, stored as levels from the leaves to the root."""

    def __init__(self, leaves: _Level, members: np.ndarray, height: int):
        self.members = members[
            np.lexsort((leaves.shared[members], leaves.smallest[members]))
        ]
        self.levels = [leaves.take(self.members)]
        for _ in range(height):
            self.levels.append(self.levels[-1].parents())

    def components(self, roots: np.ndarray, height: int) -> np.ndarray:
        """For each node at ``height``, return the component its sets share, or -1 if they differ."""
        member_roots = roots[self.members]
        starts = np.arange(0, len(self.members), FAN_OUT**height)
        min_roots = np.minimum.reduceat(member_roots, starts)
        return np.where(
            min_roots == np.maximum.reduceat(member_roots, starts), min_roots, -1
        )


class SignatureJoin:
    """Joins the sets flagged in ``right`` against the rest, or self-joins if none are flagged.

    Set i is ``tokens[offsets[i]:offsets[i + 1]]`` and must be non-empty with no duplicate tokens.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        right: np.ndarray,
        threshold: Fraction,
    ):
        sizes = np.diff(offsets)
        self._threshold = threshold
        self._sizes = sizes
        self._offsets = offsets
        _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        self._codes = np.argsort(np.argsort(-counts, kind="stable"))[codes]
        self._marks = np.zeros(len(counts), bool)
        leaves = self._leaves(np.count_nonzero(counts > 1))
        height = int(np.ceil(np.log2(len(sizes)) / np.log2(FAN_OUT)))
        self._left = _Tree(leaves, np.flatnonzero(~right), height)
        self._right = (
            _Tree(leaves, np.flatnonzero(right), height) if right.any() else self._left
        )
        self._roots = np.arange(len(sizes))
        self.node_pairs_tested = 0

    def components(self) -> np.ndarray:
        """Label each set with the lowest index in its component, skipping already connected nodes."""
        for left, right in self.links():
            self._roots = union_components(self._roots, left, right)
        return self._roots

    def links(self) -> Iterator[Pairs]:
        """Yield the index pairs of similar sets in batches."""
        root = np.zeros(1, np.int64)
        stack = [(len(self._left.levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            left, right = self._promising(height, *self._apart(height, left, right))
            if height == 0:
                yield self._similar(left, right)
                continue
            left, right = self._children(height, left, right)
            chunk_size = (
                _WORDS_PER_CHUNK // self._words // (1 if height == 1 else FAN_OUT) + 1
            )
            for start in range(0, len(left), chunk_size):
                stack.append(
                    (height - 1, left[start:][:chunk_size], right[start:][:chunk_size])
                )

    def _leaves(self, n_shared_tokens: int) -> _Level:
        n_sets = len(self._sizes)
        is_shared = self._codes < n_shared_tokens
        codes = self._codes[is_shared]
        set_indices = offsets_to_parent_indices(self._offsets)[is_shared]
        min_bits, max_bits = (bits * len(codes) // n_sets for bits in _BITS_PER_TOKEN)
        self._words = 2 * (
            min(max(n_shared_tokens // 8, min_bits), max_bits) // 128 + 1
        )
        half_width = 32 * self._words
        bits = np.zeros((n_sets, 2 * half_width), bool)
        bits[
            set_indices,
            np.where(codes < half_width, codes, half_width + codes % half_width),
        ] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        shared_counts = np.bincount(set_indices, minlength=n_sets)
        return _Level(
            bitmaps, self._sizes, shared_counts, shared_counts - _popcount(bitmaps)
        )

    def _apart(self, height: int, left: np.ndarray, right: np.ndarray) -> Pairs:
        left_components = self._left.components(self._roots, height)[left]
        right_components = self._right.components(self._roots, height)[right]
        is_disconnected = (left_components < 0) | (left_components != right_components)
        return left[is_disconnected], right[is_disconnected]

    def _promising(self, height: int, left: np.ndarray, right: np.ndarray) -> Pairs:
        left_level = self._left.levels[height]
        right_level = self._right.levels[height]
        self.node_pairs_tested += len(left)
        size_sums = left_level.smallest[left] + right_level.smallest[right]
        is_candidate = self._suffices(
            np.minimum(left_level.shared[left], right_level.shared[right]), size_sums
        )
        left = left[is_candidate]
        right = right[is_candidate]
        size_sums = size_sums[is_candidate]
        slack = np.minimum(left_level.slack[left], right_level.slack[right])
        is_candidate = self._suffices(
            _popcount(left_level.bitmaps[left] & right_level.bitmaps[right]) + slack,
            size_sums,
        )
        return left[is_candidate], right[is_candidate]

    def _children(self, height: int, left: np.ndarray, right: np.ndarray) -> Pairs:
        rows, columns = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        left = left[:, None] * FAN_OUT + rows
        right = right[:, None] * FAN_OUT + columns
        left_level = self._left.levels[height - 1]
        right_level = self._right.levels[height - 1]
        is_valid = (left < len(left_level.smallest)) & (
            right < len(right_level.smallest)
        )
        if self._left is self._right:
            is_valid &= left <= right
        return left[is_valid], right[is_valid]

    def _similar(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Verify leaf pairs using the collision-free bits, falling back to exact token overlap."""
        exact_words = slice(0, self._words // 2)
        left_bitmaps = self._left.levels[0].bitmaps
        right_bitmaps = self._right.levels[0].bitmaps
        overlap = _popcount(
            left_bitmaps[left, exact_words] & right_bitmaps[right, exact_words]
        )
        left = self._left.members[left]
        right = self._right.members[right]
        size_sums = self._sizes[left] + self._sizes[right]
        for pair in np.flatnonzero(~self._suffices(overlap, size_sums)):
            overlap[pair] = self._overlap(left[pair], right[pair])
        is_similar = self._suffices(overlap, size_sums)
        return left[is_similar], right[is_similar]

    def _overlap(self, left_index: int, right_index: int) -> int:
        left_codes, right_codes = (
            self._codes[self._offsets[i] : self._offsets[i + 1]]
            for i in (left_index, right_index)
        )
        self._marks[left_codes] = True
        overlap = np.count_nonzero(self._marks[right_codes])
        self._marks[left_codes] = False
        return overlap

    def _suffices(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        union = size_sums - overlap
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.uint32).astype(np.int64)
