"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) for storing a shard's tokens."""

from functools import cached_property

import numpy as np

from forumlex.llm.batches import sizes_to_offsets

_WORDS_PER_BLOCK = 8
_BITS_PER_BLOCK = 64 * _WORDS_PER_BLOCK


class BitPlane:
    """A packed bit vector supporting rank and select via a cumulative popcount every 512 bits."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack ``bits``, padding with at least one zero so rank is defined at the end position."""
        packed = np.zeros(
            (len(bits) // _BITS_PER_BLOCK + 1) * _BITS_PER_BLOCK // 8, np.uint8
        )
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(packed.view("<u8"))

    def unpacked(self, size: int) -> np.ndarray:
        """Return the first ``size`` bits as booleans."""
        return np.unpackbits(
            self.words.view(np.uint8), count=size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each of ``positions``."""
        block_idx = positions // _BITS_PER_BLOCK
        word_idx = positions >> 6
        prefix_mask = (
            np.arange(_WORDS_PER_BLOCK) < (word_idx % _WORDS_PER_BLOCK)[:, None]
        )
        prefix_counts = (np.bitwise_count(self._blocks[block_idx]) * prefix_mask).sum(
            axis=1, dtype=np.int64
        )
        bit_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return (
            self._ones_before[block_idx]
            + prefix_counts
            + np.bitwise_count(self.words[word_idx] & bit_mask)
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with these zero-based ``ranks``."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BITS_PER_BLOCK - block_ranks
        block_idx = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._blocks[block_idx] if bit else ~self._blocks[block_idx]
        word_idx, ranks_in_word = _locate_items(
            np.bitwise_count(words), ranks - block_ranks[block_idx]
        )
        word_bytes = (
            words[np.arange(len(words)), word_idx].view(np.uint8).reshape(-1, 8)
        )
        bit_idx, _ = _locate_items(
            np.unpackbits(word_bytes, axis=1, bitorder="little"), ranks_in_word
        )
        return block_idx * _BITS_PER_BLOCK + word_idx * 64 + bit_idx

    @property
    def _blocks(self) -> np.ndarray:
        return self.words.reshape(-1, _WORDS_PER_BLOCK)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )


class WaveletMatrix:
    """A token sequence stored as bit planes, each stably partitioned by the planes above it.

    The planes encode each token's index in ``alphabet``, which is sorted by descending frequency.
    This keeps the upper planes sparse, so they compress well.
    """

    def __init__(self, size: int, alphabet: np.ndarray, planes: list[BitPlane]):
        self.size = size
        self.alphabet = alphabet
        self.planes = planes
        self._zeros = [size - plane.rank(np.array([size]))[0] for plane in planes]

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a non-empty token sequence."""
        counts = np.bincount(tokens)
        frequency_order = np.argsort(-counts, kind="stable")
        alphabet = frequency_order[: np.count_nonzero(counts)]
        codes = (
            np.argsort(frequency_order)
            .astype(np.min_scalar_type(len(counts)))
            .take(tokens)
        )
        planes = []
        for level in reversed(range((len(alphabet) - 1).bit_length())):
            bits = (codes & (1 << level)).astype(bool)
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(tokens), alphabet.astype("<u4"), planes)

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by reversing the partitioning from the last plane up."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for level, (plane, num_zeros) in enumerate(
            zip(self.planes[::-1], self._zeros[::-1])
        ):
            bits = plane.unpacked(self.size)
            parent_codes = np.empty_like(codes)
            parent_codes[np.flatnonzero(~bits)] = codes[:num_zeros]
            parent_codes[np.flatnonzero(bits)] = codes[num_zeros:] | (1 << level)
            codes = parent_codes
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at ``positions``."""
        codes = np.zeros(len(positions), np.int64)
        for plane, num_zeros in zip(self.planes, self._zeros):
            bits = plane.at(positions)
            ranks = plane.rank(positions)
            positions = np.where(bits, num_zeros + ranks, positions - ranks)
            codes = 2 * codes + bits
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each of ``positions``."""
        if token not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._descend(token, np.append(positions, 0))
        return leaf_positions[:-1] - leaf_positions[-1]

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``token`` with these zero-based ``ranks``."""
        positions = self._descend(token, np.array([0])) + ranks
        for plane, num_zeros, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - num_zeros * bit)
        return positions

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        for plane, num_zeros, bit in self._path(token):
            positions = (
                num_zeros + plane.rank(positions)
                if bit
                else positions - plane.rank(positions)
            )
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, int, bool]]:
        code = int(np.flatnonzero(self.alphabet == token)[0])
        bits = [bool(code >> level & 1) for level in reversed(range(len(self.planes)))]
        return list(zip(self.planes, self._zeros, bits))


def _locate_items(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the column containing the given rank and the rank within that column."""
    prefix_mask = counts.cumsum(axis=1, dtype=np.int16) <= ranks[:, None]
    return prefix_mask.sum(axis=1), ranks - (counts * prefix_mask).sum(
        axis=1, dtype=np.int64
    )
