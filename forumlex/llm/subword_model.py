"""A bag-of-subwords classifier (Joulin et al. and Bojanowski et al., 2017).

A word vector is the mean embedding of the word's hashed character n-grams. A text vector is the
mean of its word vectors and feeds a linear softmax layer. A misspelling shares most n-grams with
the correct word, so the two have similar vectors.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumlex.llm.batches import (
    to_binary_array,
    flatten_bytes,
    mixed,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
)

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 20
DIMENSIONS = 4
# Zero vectors added to each text's average, so a single n-gram cannot dominate a short text.
PADDING_WORDS = 50
STEPS = 100
_EMBEDDING_LEARNING_RATE = 1000.0
_OUTPUT_LEARNING_RATE = 0.1
# Smoothing pseudo-count per n-gram, split according to the class proportions.
_PRIOR_COUNT = 10
# Below this G statistic, an n-gram's class association may be noise, so its embedding stays zero.
_MIN_SURPRISE = 10


@dataclass(frozen=True)
class _Means:
    """A sparse matrix whose row i has ``1 / divisors[i]`` in each of its listed ``columns``."""

    columns: np.ndarray
    offsets: np.ndarray
    width: int
    divisors: np.ndarray

    def times(self, values: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(
            np.append(values.take(self.columns), 0.0), self.offsets[:-1]
        )
        return np.where(np.diff(self.offsets) > 0, sums, 0) / self.divisors

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return self.column_sums(values / self.divisors)

    def only(self, column_mask: np.ndarray) -> "_Means":
        entry_mask = column_mask[self.columns]
        return replace(
            self,
            columns=self.columns[entry_mask],
            offsets=sizes_to_offsets(entry_mask)[self.offsets],
        )

    def column_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(values, np.diff(self.offsets)), self.width
        )


class Bags:
    """Sparse mappings from texts to words and from distinct words to n-gram hash buckets."""

    def __init__(self, texts: pa.Array):
        raw_words, text_offsets = _split_words(texts)
        lowercased = pc.utf8_lower(raw_words.dictionary.cast(pa.string()))
        words = pc.utf8_trim(lowercased, ".,;:!?\"'()").dictionary_encode()
        word_ids = words.indices.to_numpy().take(raw_words.indices.to_numpy())
        padded_lengths = np.diff(text_offsets) + PADDING_WORDS
        self._texts = _Means(
            word_ids, text_offsets, len(words.dictionary), padded_lengths
        )
        buckets, offsets = _hash_ngrams(words.dictionary)
        self._words = _Means(
            buckets, offsets, 2**BUCKET_BITS, np.maximum(np.diff(offsets), 1)
        )

    def forget_all_but(self, buckets: np.ndarray) -> "Bags":
        """Prune n-grams outside ``buckets`` to free memory; their embeddings are zero."""
        self._words = self._words.only(
            np.bincount(buckets, minlength=2**BUCKET_BITS) > 0
        )
        self._texts = self._texts.only(np.diff(self._words.offsets) > 0)
        return self

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average bucket values over each word's n-grams, then over each text's words."""
        return self._texts.times(self._words.times(bucket_values))

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of :meth:`average` to backpropagate gradients to the buckets."""
        return self._words.transposed_times(self._texts.transposed_times(text_values))

    def uses(self, labels: np.ndarray) -> np.ndarray:
        """Count occurrences per class and bucket, counting each word once per text."""
        vocab_size = self._texts.width
        pairs = np.sort(
            offsets_to_parent_indices(self._texts.offsets) * vocab_size
            + self._texts.columns
        )
        text_ids, word_ids = np.divmod(
            pairs[find_run_offsets(pairs)[:-1]], max(vocab_size, 1)
        )
        word_counts = (
            np.bincount(word_ids[labels[text_ids] == label], minlength=vocab_size)
            for label in (0, 1)
        )
        return np.array([self._words.column_sums(counts) for counts in word_counts])


class SubwordClassifier:
    """A binary softmax classifier with ``embeddings`` for selected ``buckets``; others are zero."""

    def __init__(self, seed: int = 0):
        self.buckets = np.zeros(0, int)
        self.embeddings = np.zeros((0, DIMENSIONS), np.float32)
        self.output = (
            np.random.default_rng(seed).normal(size=(2, DIMENSIONS)).astype(np.float32)
        )
        self.bias = np.zeros(2, np.float32)

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Return the softmax probability of class 1 for each text."""
        # Averaging and the output layer are both linear, and projecting first is cheaper.
        projected = np.zeros(2**BUCKET_BITS, np.float32)
        projected[self.buckets] = self.embeddings @ self._contrast
        margin = bags.average(projected) + self.bias[1] - self.bias[0]
        return 0.5 + 0.5 * np.tanh(margin / 2)

    def fit(
        self, batches: Sequence[tuple[pa.Array, np.ndarray]], steps: int = STEPS
    ) -> None:
        """Train all weights jointly with Adam on cross-entropy loss, cycling through the batches.

        An n-gram's learning rate grows with its skew toward one class. Otherwise common words would
        outweigh the few discriminative ones in a long text, and the model would overfit rare words.
        """
        labels = np.concatenate([[0, 1], *(labels for _, labels in batches)])
        self.bias[1] = np.log(labels.mean() / (1 - labels.mean()))
        observed = sum(Bags(texts).uses(labels) for texts, labels in batches)
        expected = np.outer(
            observed.sum(axis=1) / max(observed.sum(), 1), observed.sum(axis=0)
        )
        g_statistic = 2 * (
            observed * np.log((observed + 1e-9) / (expected + 1e-9))
        ).sum(axis=0)
        class_skew = (observed[1] - expected[1]) / (observed.sum(axis=0) + _PRIOR_COUNT)
        self.buckets = np.flatnonzero(g_statistic >= _MIN_SURPRISE)
        examples = [
            (Bags(texts).forget_all_but(self.buckets), labels)
            for texts, labels in batches
        ]
        self.embeddings = np.zeros((len(self.buckets), DIMENSIONS), np.float32)
        optimisers = (
            _Adam(
                self.embeddings,
                _EMBEDDING_LEARNING_RATE * class_skew[self.buckets, None] ** 4,
            ),
            _Adam(self.output, _OUTPUT_LEARNING_RATE),
            _Adam(self.bias, _OUTPUT_LEARNING_RATE),
        )
        signs = np.array([-1, 1], np.float32)
        for step in range(steps):
            bags, labels = examples[step % len(examples)]
            error = (self.probabilities(bags) - labels) / len(labels)
            bucket_gradients = bags.spread(error)[self.buckets].astype(np.float32)
            gradients = (
                np.outer(bucket_gradients, self._contrast),
                np.outer(signs, bucket_gradients @ self.embeddings),
                signs * np.float32(error.sum()),
            )
            for optimiser, gradient in zip(optimisers, gradients):
                optimiser.step(gradient, 1 - step / steps)

    @property
    def _contrast(self) -> np.ndarray:
        return self.output[1] - self.output[0]


class _Adam:
    def __init__(self, weights: np.ndarray, learning_rate: float | np.ndarray):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, lr_scale: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        lr_scale *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._weights -= (
            lr_scale * self._rate * self._mean / (np.sqrt(self._square) + 1e-12)
        )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on whitespace and return the words and the offset of each text's first word."""
    data, offsets = flatten_bytes(texts)
    in_word = data > 0x20
    is_word_start = np.append(in_word, False)
    is_word_start[1:-1] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = in_word[text_starts]
    word_bytes = data[in_word]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[:-1][in_word]), len(word_bytes)
    )
    text_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return to_binary_array(word_bytes, word_offsets).dictionary_encode(), text_offsets


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets and per-word offsets, using spaces as word boundary markers."""
    text = " " + " ".join(words.to_pylist()) + " " * (NGRAM_SIZES[-1] + 1)
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    word_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    num_positions = word_offsets[-1]
    remaining_chars = (
        np.repeat(word_offsets[1:], np.diff(word_offsets))
        - np.arange(num_positions)
        + 1
    )
    hashes = code_points[:num_positions]
    buckets = np.empty((num_positions, len(NGRAM_SIZES)), np.int32)
    for size in range(2, NGRAM_SIZES[-1] + 1):
        hashes = mixed(hashes, code_points[size - 1 :][:num_positions])
        if size in NGRAM_SIZES:
            buckets[:, NGRAM_SIZES.index(size)] = mixed(hashes, hashes) >> (
                64 - BUCKET_BITS
            )
    valid_mask = remaining_chars[:, None] >= np.array(NGRAM_SIZES)
    return buckets[valid_mask], sizes_to_offsets(valid_mask.sum(axis=1))[word_offsets]
