"""Batch tokenization that encodes each distinct word only once.

Common subword tokenizers never produce a token that spans a visible character and the whitespace
after it, or a letter and the punctuation after it. Texts are split at these boundaries, each
distinct word is encoded once, and the token ids are reassembled in text order.
"""

import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forumlex.llm.batches import to_binary_array, flatten_bytes, sizes_to_offsets

REMEMBERED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 40
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE_TEXT = "It's  a Test,\n\nwith 12 small words, déjà vu.\nÜbung.\tOK "

# The concatenated token ids of a batch of texts, and the offsets of the text boundaries.
Encoded = tuple[np.ndarray, np.ndarray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Caches the token ids of frequent words and calls ``encode_words`` only on cache misses."""

    def __init__(self, encode_words: Callable[[list[str]], Encoded]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode a batch of texts as unsigned 32-bit token ids."""
        words, word_offsets = _split_words(texts)
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids, offsets = self._encode_words(
            dict_array.dictionary[num_cached:].cast(pa.string()).to_pylist()
        )
        id_lookup = pa.concat_arrays(
            [self._ids, to_binary_array(ids.astype("<u4"), 4 * offsets)]
        )
        data, offsets = flatten_bytes(id_lookup.take(dict_array.indices[num_cached:]))
        self._remember(
            dict_array.dictionary, id_lookup, dict_array.indices[num_cached:].to_numpy()
        )
        return data.view("<u4"), offsets[word_offsets] // 4

    def _remember(
        self, words: pa.Array, ids: pa.Array, word_indices: np.ndarray
    ) -> None:
        counts = np.bincount(word_indices, minlength=len(words))
        counts[: len(self._uses)] += self._uses
        retained = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        if len(retained) > REMEMBERED_WORDS:
            retained = retained[
                np.argsort(-counts[retained], kind="stable")[: REMEMBERED_WORDS // 2]
            ]
        self._words, self._ids, self._uses = (
            words.take(retained),
            ids.take(retained),
            counts[retained],
        )


class LibraryEncoder:
    """Wraps a ``tokenizers`` tokenizer in a :class:`WordCache`, without truncation or padding.

    The tokenizer file is read on construction; broadcast the encoder to use it in tasks. If the
    tokenizer's tokens cross word boundaries, the cache is bypassed and whole texts are encoded.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode a batch of texts without adding special tokens."""
        if self._memory is None:
            return _flatten_ids([self._encode_text(text) for text in texts.to_pylist()])
        return self._memory.encode(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> WordCache | None:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + " ".join(added_tokens)
        cache = WordCache(self._encode_words)
        per_word_ids = cache.encode(pa.array([probe]))[0].tolist()
        return cache if per_word_ids == self._encode_text(probe) else None

    @cached_property
    def _spellings(self) -> list[str]:
        """The normalized, pre-tokenized form of each letter and a leading space, by code point."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            text = normalizer.normalize_str(text) if normalizer else text
            parts = (
                pre_tokenizer.pre_tokenize_str(text)
                if pre_tokenizer
                else [(text, None)]
            )
            return "".join(part for part, _ in parts)

        table = [preprocess(chr(code_point)) for code_point in range(256)]
        table[ord(" ")] = preprocess(" a").removesuffix(preprocess("a"))
        return table

    def _encode_words(self, words: list[str]) -> Encoded:
        """Encode words, passing plain ones directly to the model to save two thirds of the time."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spellings

        def encode_word(word: str) -> list[int]:
            if _PLAIN_WORD_PATTERN.fullmatch(word):
                return [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
            return self._encode_text(word)

        return _flatten_ids(list(map(encode_word, words)))

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _flatten_ids(lists: list[list[int]]) -> Encoded:
    ids = np.fromiter(chain.from_iterable(lists), "<u4")
    return ids, sizes_to_offsets(np.fromiter(map(len, lists), int))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, with their leading whitespace, and the index of each text's first word."""
    data, offsets = flatten_bytes(texts)
    is_whitespace_start = (data[:-1] > 0x20) & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_boundary = np.zeros(len(data) + 4, bool)
    is_boundary[1 : len(data)] = is_whitespace_start
    # Non-ASCII whitespace starts with one of these UTF-8 bytes. Skipping a split is always safe.
    is_boundary[np.flatnonzero(data == 0xC2) + 2] = False
    is_boundary[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
    whitespace_starts = np.flatnonzero(is_boundary)
    punct_positions = (
        whitespace_starts[np.isin(data[whitespace_starts - 1], list(b".,"))] - 1
    )
    is_boundary[punct_positions[_is_letter_end(data, punct_positions - 1)]] = True
    line_starts = whitespace_starts[data[whitespace_starts] == 0x0A] + 1
    is_boundary[line_starts[_is_letter_end(data, line_starts)]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _is_letter_end(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each byte at ``positions`` is the last byte of a Latin letter."""
    byte = data.take(positions, mode="clip")
    prev_byte = data.take(positions - 1, mode="clip")
    is_accented = (prev_byte == 0xC3) & (byte | 0x20 != 0xB7)
    return is_accented | ((byte | 0x20) - np.uint8(ord("a")) < 26)
