"""Packs documents into training sequences, splitting only those that exceed the sequence length.

The planner sees only a histogram of piece lengths. Its plan assigns a slot to the n-th piece of
each length, so packing is global without having to collect the pieces in one place.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumlex.llm.batches import (
    to_list_array,
    iter_chunks,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from forumlex.llm.documents import select_texts
from forumlex.llm.encoding import LibraryEncoder
from forumlex.llm.linear_grouping import GROUPS, Run, plan_bins
from forumlex.plans.windows import with_position
from forumlex.sources.scratch import materialize

SEQUENCE_LENGTH = 2048


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Each document is tokenized and terminated with ``end_id``; null or empty text yields only that
    id. Documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full length. The other columns are ``doc_id``, ``piece`` (zero-based), ``start``
    (within the document), ``length``, ``ids_crc32`` and, if ``with_ids`` is set, the ``ids`` that
    :func:`assemble_sequences` requires. Every row is packed, including those with a null or
    duplicate id. Empty input produces no rows.
    """
    pieces = _tokenize_into_pieces(docs, tokenizer_path, end_id, capacity, with_ids)
    return pack_pieces(materialize(pieces, "pieces"), capacity)


def pack_pieces(pieces: DataFrame, capacity: int, groups: int = GROUPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a materialized table of pieces.

    Pieces of equal length are assigned slots in ``doc_id``, ``piece`` and ``ids_crc32`` order, so
    the result does not depend on the partitioning.
    """
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    slots = _Slots(plan_bins(histogram, capacity, groups))
    broadcast_slots = pieces.sparkSession.sparkContext.broadcast(slots)

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            ranks = batch["position"].to_numpy() - 1
            sequence_id, offset = map(
                pa.array, broadcast_slots.value.locate(lengths, ranks)
            )
            assigned = batch.drop_columns("position").append_column(
                "sequence_id", sequence_id
            )
            yield assigned.append_column("offset", offset)

    sorted_pieces = pieces.orderBy("length", "doc_id", "piece", "ids_crc32")
    ranked_pieces = with_position(sorted_pieces, ["length"], F.spark_partition_id())
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return ranked_pieces.mapInArrow(assign_slots, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the token ``ids`` and piece ``lengths`` (for attention masks) per ``sequence_id``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each slice of ids, as little-endian unsigned 32-bit integers."""
    ids = ids.astype("<u4", copy=False)
    return np.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], np.int64
    )


class _Slots:
    """A plan's slots, stored as blocks of adjacent equal-length slots in consecutive sequences."""

    def __init__(self, runs: list[Run]):
        blocks = []
        assigned_counts = Counter()
        sequence_id = 0
        for lengths, count in runs:
            offset = 0
            for length, group in groupby(lengths):
                slots_per_sequence = len(list(group))
                blocks.append(
                    (
                        self._key(length, assigned_counts[length]),
                        sequence_id,
                        offset,
                        slots_per_sequence,
                    )
                )
                assigned_counts[length] += slots_per_sequence * count
                offset += slots_per_sequence * length
            sequence_id += count
        self._blocks = np.array(sorted(blocks), np.int64).reshape(-1, 4).T.copy()

    def locate(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up sequence ids and offsets by length and zero-based rank within that length."""
        keys = self._key(lengths, ranks)
        block_index = np.searchsorted(self._blocks[0], keys, side="right") - 1
        first_key, sequence_id, offset, slots_per_sequence = self._blocks[
            :, block_index
        ]
        row, column = np.divmod(keys - first_key, slots_per_sequence)
        return sequence_id + row, offset + column * lengths

    @staticmethod
    def _key(length, rank):
        return (length << 40) + rank


def _tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool
) -> DataFrame:
    encoder = docs.sparkSession.sparkContext.broadcast(LibraryEncoder(tokenizer_path))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text"):
            ids, offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
            row_indices = offsets_to_parent_indices(piece_offsets)
            piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
            end = (
                (doc_lengths[row_indices] - 1) % capacity + 1 + piece_indices * capacity
            )
            length = np.minimum(end, capacity)
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids_crc32": compute_checksums(ids, sizes_to_offsets(length)),
            }
            if with_ids:
                columns["ids"] = to_list_array(
                    ids.view(np.int32), sizes_to_offsets(length)
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return select_texts(docs).mapInArrow(
        tokenize_and_split, schema + (", ids array<int>" if with_ids else "")
    )
