"""Computes 64-bit word shingle hashes for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from forumlex.llm.batches import flatten_bytes, mixed, sizes_to_offsets, concat_ranges

# Words up to this length use vectorized hashing, eight bytes at a time; longer ones use a loop.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width``
    words produces a single shingle of all its words; a text with no words produces none.
    """
    word_hashes, word_offsets = _hash_words(*flatten_bytes(texts))
    # Zero-pad each text so that short texts still produce a full shingle.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
    hashes = padded[: len(padded) - width]
    for shift in range(1, width):
        hashes = mixed(hashes, padded[shift : shift + len(hashes)])
    counts = np.diff(word_offsets)
    counts = np.minimum(counts, np.maximum(counts - width + 1, 1))
    hashes = hashes[
        concat_ranges(word_offsets[:-1] + width * np.arange(len(counts)), counts)
    ]
    hashes = hashes.view(np.int64)
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the index of each text's first word."""
    separator_positions = np.concatenate([offsets, np.full(8, len(data))])
    text = np.insert(data, separator_positions, ord(" "))
    text += (text - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    in_word = (text != ord(" ")) & (text - np.uint8(ord("\t")) > 4)
    bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = bounds[::2].copy()
    sizes = bounds[1::2] - bounds[::2]
    uint64_windows = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    hashes = mixed(
        sizes.view(np.uint64),
        uint64_windows[starts] & _PREFIX_BYTE_MASKS.take(sizes, mode="clip"),
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        blocks = uint64_windows[starts[pending] + offset] & _PREFIX_BYTE_MASKS.take(
            sizes[pending] - offset, mode="clip"
        )
        hashes[pending] = mixed(mixed(hashes[pending], 0), blocks)
        pending = pending[sizes[pending] > offset + 8]
    for word_index in pending:
        hashes[word_index] = xxh3_64_intdigest(
            text[starts[word_index] :][: sizes[word_index]]
        )
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return mixed(mixed(hashes, 0), 0), word_offsets
