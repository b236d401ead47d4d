"""Byte-level BPE encoding and decoding from a vocabulary file, without a tokenizer library.

A short word is stored as a contiguous array of tokens plus the merge rank of each adjacent pair.
Each step scans for the lowest rank, merges that pair and updates the two neighboring ranks. Words
with the same token count are processed together as the rows of one matrix.
"""

import heapq
import json
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    iter_chunks,
    flatten_lists,
    sizes_to_offsets,
)
from forumlex.llm.documents import select_texts
from forumlex.llm.encoding import Encoded, WordCache

# The pre-tokenization pattern that byte-level vocabularies are trained with.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Scanning is quadratic in word length, so longer words use a heap-based merge.
MAX_SCANNED_WORD_LENGTH = 96
_UNUSED = -1


class BytePairCodec:
    """Encodes and decodes DataFrames, matching the tokenizers library for the same JSON file."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(tokenizer_path))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each row's full ``text``, without a shuffle.

        Null and empty texts produce no ids. Special tokens in the text are recognized, but none
        are added. Null and duplicate ``doc_id`` values pass through.
        """
        vocabulary = self._vocabulary

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_chunks(batches, "text"):
                ids, offsets = vocabulary.value.encode(batch["text"])
                id_lists = to_list_array(ids.view(np.int32), offsets)
                yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})

        return select_texts(docs).mapInArrow(
            encode_batches, "doc_id long, ids array<int>"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

        A null list decodes to an empty string, null and unknown ids are skipped, and invalid
        UTF-8 is replaced with U+FFFD.
        """
        vocabulary = self._vocabulary

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_chunks(batches, "ids", 2**19):
                yield batch.append_column("text", vocabulary.value.decode(batch["ids"]))

        projected = encoded.select(
            F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
        )
        return projected.mapInArrow(
            decode_batches, "doc_id long, ids array<int>, text string"
        )


class Vocabulary:
    """Lookup tables for byte-level BPE. Rejects tokenizer files that need other processing steps."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._of_byte = np.array([vocab[char] for char in byte_chars], np.int32)
        self._of_rank = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._no_merge = len(merges)
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)
        self._pair_ranks = np.append(np.argsort(pairs), self._no_merge).astype(np.int32)

        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        regular_tokens = (token for token in vocab if token not in self._special)
        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in regular_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode full texts as token ids."""
        return self._memory.encode(texts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = flatten_lists(id_lists)
        unknown_id = len(self._spellings) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, token_offsets = flatten_bytes(self._spellings.take(ids))
        texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache(self._encode_apart)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._pair_ranks.tolist()))

    def _encode_apart(self, texts: list[str]) -> Encoded:
        word_lists = list(self._split(texts))
        words = [word for word_list in word_lists for word in word_list]
        data, offsets = flatten_bytes(pa.array(words, pa.string()))
        ids, sizes = self._of_byte[data], np.diff(offsets)
        for word_idx in (i for i, word in enumerate(words) if word in self._special):
            ids[offsets[word_idx] : offsets[word_idx + 1]] = _UNUSED
            ids[offsets[word_idx]], sizes[word_idx] = self._special[words[word_idx]], 0
        self._merge_by_scanning(ids, offsets[:-1], sizes)
        for word_idx in np.flatnonzero(sizes > MAX_SCANNED_WORD_LENGTH):
            self._merge_by_heap(ids[offsets[word_idx] : offsets[word_idx + 1]])
        is_used = ids != _UNUSED
        text_offsets = sizes_to_offsets(np.fromiter(map(len, word_lists), int))
        return ids[is_used], sizes_to_offsets(is_used)[offsets[text_offsets]]

    def _split(self, texts: list[str]) -> Iterator[list[str]]:
        """Pre-tokenize each text into special tokens and words."""
        all_text = "".join(texts)
        find_words = _word_pattern(set(all_text)).findall
        specials = sorted(
            (token for token in self._special if token in all_text), key=len
        )
        if not specials:
            return map(find_words, texts)
        split_on_specials = regex.compile(
            f"({'|'.join(map(regex.escape, reversed(specials)))})"
        ).split
        return (
            [
                w
                for part in split_on_specials(text)
                for w in ([part] if part in specials else find_words(part))
            ]
            for text in texts
        )

    def _merge_by_scanning(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply BPE merges to each short word in place, marking freed positions as unused."""
        max_length = sizes[sizes <= MAX_SCANNED_WORD_LENGTH].max(initial=1)
        active_starts = np.zeros(0, np.int64)
        tokens = np.zeros((0, max_length), np.int32)
        ranks = np.zeros((0, max_length - 1), np.int32)
        for width in range(max_length, 1, -1):
            positions = starts[sizes == width, None] + np.arange(width)
            new_words, ids[positions] = ids[positions], _UNUSED
            active_starts = np.append(active_starts, positions[:, 0])
            tokens = np.vstack([tokens, new_words])
            ranks = np.vstack([ranks, self._ranks(new_words[:, :-1], new_words[:, 1:])])

            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(ranks)), merge_pos] == self._no_merge
            ids[active_starts[done, None] + np.arange(width)] = tokens[done]
            active_starts = active_starts[~done]
            tokens, ranks = self._delete_boundary(
                tokens[~done], ranks[~done], merge_pos[~done]
            )
        ids[active_starts] = tokens[:, 0]

    def _delete_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_words, width = tokens.shape
        rows = np.arange(num_words)
        tokens[rows, merge_pos + 1] = self._of_rank[ranks[rows, merge_pos]]
        keep_mask = np.arange(width) != merge_pos[:, None]
        tokens = tokens[keep_mask].reshape(num_words, width - 1)
        ranks = ranks[keep_mask[:, :-1]].reshape(num_words, width - 2)
        for boundary in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
            column = boundary[row]
            ranks[row, column] = self._ranks(
                tokens[row, column], tokens[row, column + 1]
            )
        return tokens, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self._no_merge
        )

    def _merge_by_heap(self, word: np.ndarray) -> None:
        tokens, end = word.tolist(), len(word)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or tokens[pos] == _UNUSED or next_pos[pos] == end:
                return None
            return self._rank_of_pair.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = [
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self._of_rank[rank]), _UNUSED
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for neighbor in (prev_pos[pos], pos):
                    if (rank := get_rank(neighbor)) is not None:
                        heapq.heappush(heap, (rank, neighbor))
        word[:] = tokens


def _word_pattern(characters: set[str]) -> regex.Pattern:
    """Compile the pre-tokenization pattern for text containing these characters.

    The regex module recognizes letters and digits from newer Unicode versions that Arrow and the
    tokenizers library treat as symbols. The pattern treats them as symbols too, for consistency.
    """
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(characters)), pa.string()
    )
    is_known = pc.or_(pc.utf8_is_alpha(alnum_chars), pc.utf8_is_numeric(alnum_chars))
    unknown_chars = "".join(alnum_chars.filter(pc.invert(is_known)).to_pylist())
    if not unknown_chars:
        return regex.compile(WORD_PATTERN)
    return regex.compile(
        regex.sub(r"\\p\{.\}", rf"[\g<0>--[{unknown_chars}]]", WORD_PATTERN), regex.V1
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise U+0100 onward."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(0x100)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_model_options))
        or any(set(token["content"]) & set(" \n.,") for token in config["added_tokens"])
        or any(
            token[name]
            for token in config["added_tokens"]
            for name in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
