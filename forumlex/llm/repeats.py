"""Exact substring deduplication: removes all repeated spans of a minimum length from a corpus.

The corpus is too large to index on one machine, so it is partitioned to co-locate all copies of a
string. Each sliding window of the minimum length is keyed by its anchor (minimizer), the lowest
hash of its shorter substrings. Consecutive windows with the same anchor form a segment. Segments
are deduplicated by hash before any text is shuffled, and an anchor's distinct segments are compared
using a Burrows-Wheeler transform. Skewed anchors with too many segments for one task are
repartitioned recursively using longer substrings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from forumlex.llm.batches import (
    flatten_bytes,
    iter_groups,
    iter_chunks,
    mixed,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
)
from forumlex.llm.burrows_wheeler import find_repeat_starts
from forumlex.llm.documents import BROADCAST_BYTES, ROW_KEY, null_as_empty, row_key
from forumlex.plans.joins import lookup_join_materialized
from forumlex.sources.scratch import materialize, materialize_step

MIN_LENGTH = 400
SHARD_BYTES = 2**18
# An anchor is treated as skewed once its segments exceed this multiple of the shard size.
_SHARDS_PER_ANCHOR = 6
_HASHED_BYTES_PER_CHUNK = 2**16
_RANGE_SCHEMA = "row_id long, row_hash long, start int, windows int"
_RANGE_COLUMNS = [*ROW_KEY, "start", "windows"]


def find_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    Text is processed as UTF-8. A byte is removed if it is in a ``min_length``-byte window that also
    occurs elsewhere in the input, including at an overlapping position in the same text. All
    occurrences are removed. Spans are the maximal removed ranges, from ``start`` to ``end``
    (exclusive). Null text is treated as empty, and text shorter than ``min_length`` is unchanged.
    Duplicate rows count as repeats; null or duplicate IDs do not affect the result.
    """
    annotated = _with_kept_runs(docs.select("doc_id", "text"), min_length, shard_bytes)
    gap_starts = F.concat(F.array(F.lit(0)), "kept.end")
    gap_ends = F.concat("kept.start", F.array(F.length("bytes")))
    gaps = F.zip_with(
        gap_starts, gap_ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    fragments = F.transform("kept", lambda run: _decode_byte_range(run.start, run.end))
    return annotated.select(
        "row.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        F.filter(gaps, lambda gap: gap.start < gap.end).alias("spans"),
        F.array_join(fragments, "").cast("binary").alias("kept"),
    )


def remove_repeated_spans(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, preserving other columns.

    A multi-byte character that partly overlaps a span is removed entirely. Rows whose text is fully
    removed are dropped, while rows whose text was already null or empty are unchanged.
    """
    annotated = _with_kept_runs(docs, min_length, SHARD_BYTES)
    remaining_text = F.array_join(F.transform("kept", _decode_whole_characters), "")
    text = F.when(F.length("bytes") == 0, F.col("row.text")).otherwise(remaining_text)
    deduplicated = annotated.select(
        F.col("row").withField("text", text).alias("row"), "bytes", "kept"
    )
    return deduplicated.filter((F.length("bytes") == 0) | (F.size("kept") > 0)).select(
        "row.*"
    )


def _decode_byte_range(start: Column, end: Column) -> Column:
    return F.substring("bytes", start + 1, end - start).cast("string")


def _decode_whole_characters(run: Column) -> Column:
    def align_to_boundary(offset: Column, step: int) -> Column:
        def is_continuation(distance: int) -> Column:
            byte = F.substring("bytes", offset + 1 + step * distance, 1)
            return byte.between(F.lit(b"\x80"), F.lit(b"\xbf"))

        distance = (
            F.when(~is_continuation(0), 0)
            .when(~is_continuation(1), 1)
            .when(~is_continuation(2), 2)
        )
        return offset + step * distance.otherwise(3)

    return _decode_byte_range(
        align_to_boundary(run.start, 1), align_to_boundary(run.end, -1)
    )


def _with_kept_runs(docs: DataFrame, min_length: int, shard_bytes: int) -> DataFrame:
    """Return each ``row`` with its text as ``bytes`` and the maximal byte ranges that are ``kept``."""
    if min_length < 1:
        raise ValueError("min_length must be positive")
    text_bytes = null_as_empty("text").cast("binary").alias("bytes")
    rows = docs.select(F.struct("*").alias("row"), *row_key(), text_bytes)
    fragments = rows.select(
        *ROW_KEY, F.lit(0).alias("start"), F.lit(True).alias("single"), "bytes"
    )

    def build_unique_runs() -> DataFrame:
        unique_ranges = _find_unique_windows(
            fragments, min_length, min_length - min_length // 3, shard_bytes
        )
        sorted_ranges = unique_ranges.repartition(*ROW_KEY).sortWithinPartitions(
            *ROW_KEY, "start"
        )
        merged = sorted_ranges.mapInArrow(_merge_adjacent_ranges, _RANGE_SCHEMA)
        runs = F.sort_array(F.collect_list(F.struct("start", "windows"))).alias(
            "unique"
        )
        return merged.groupBy(*ROW_KEY).agg(runs)

    def to_retained_range(run: Column) -> Column:
        # Trim the bytes that overlap the repeated windows immediately before and after the run.
        end = run.start + run.windows
        size = F.length("bytes")
        return F.struct(
            F.when(run.start > 0, run.start + min_length - 1)
            .otherwise(0)
            .alias("start"),
            F.when(end + min_length <= size, end).otherwise(size).alias("end"),
        )

    unique_runs = materialize_step(
        docs.sparkSession, "unique-windows", build_unique_runs
    )
    joined = lookup_join_materialized(
        rows, unique_runs, ROW_KEY, "left", BROADCAST_BYTES
    )
    default_runs = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("windows")))
    runs = F.transform(F.coalesce("unique", default_runs), to_retained_range)
    retained_runs = F.filter(runs, lambda run: run.start < run.end)
    return joined.select("row", "bytes", retained_runs.alias("kept"))


def _find_unique_windows(
    fragments: DataFrame, window_size: int, n_kmers: int, shard_bytes: int
) -> DataFrame:
    """Return the ranges of windows that occur exactly once.

    Each window's anchor is chosen from its ``n_kmers`` substrings. ``single`` is false for a
    fragment or segment that represents multiple copies. A ``periodic`` segment may contain
    repeats within itself.
    """
    schema = (
        f"anchor long, digest long, periodic boolean, single boolean, {_RANGE_SCHEMA}"
    )
    segments = fragments.mapInArrow(
        lambda batches: _iter_segments(batches, window_size, n_kmers), schema
    )
    occurs_once = ((F.count("*") == 1) & F.min("single")).alias("single")
    first_values = [F.first(name).alias(name) for name in _RANGE_COLUMNS]
    merged = segments.groupBy("anchor", "digest", "periodic").agg(
        occurs_once, *first_values
    )
    distinct_segments = materialize(merged.drop("digest"), "segments")

    segment_size = F.col("windows") + (window_size - 1)
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        (((F.count("*") > 1) | F.max("periodic")) & F.max("single")).alias("undecided"),
        F.sum(segment_size).alias("load"),
    )
    candidate_anchors = materialize(
        anchor_stats.filter("undecided").select("anchor", "load"), "anchors"
    )
    joined = lookup_join_materialized(
        distinct_segments, candidate_anchors, ["anchor"], "left", BROADCAST_BYTES
    )
    unique_ranges = joined.filter("load IS NULL AND single").select(*_RANGE_COLUMNS)

    fits_in_task = (F.col("load") <= _SHARDS_PER_ANCHOR * shard_bytes) | F.lit(
        n_kmers == 1
    )
    bytes_by_fit = dict(
        candidate_anchors.groupBy(fits_in_task).agg(F.sum("load")).collect()
    )
    if not bytes_by_fit:
        return unique_ranges
    candidates = materialize(
        _with_bytes(joined.filter("load IS NOT NULL"), fragments, window_size), "texts"
    )
    if True in bytes_by_fit:
        shard_id = F.pmod(
            F.xxhash64("anchor"), F.lit(bytes_by_fit[True] // shard_bytes + 1)
        )
        shards = (
            candidates.filter(fits_in_task)
            .withColumn("shard", shard_id)
            .repartition("shard")
        )
        sorted_shards = shards.dropDuplicates(
            ["shard", *ROW_KEY, "start"]
        ).sortWithinPartitions("shard")
        unique_ranges = unique_ranges.union(
            sorted_shards.mapInArrow(
                lambda batches: _compare(batches, window_size), _RANGE_SCHEMA
            )
        )
    if False in bytes_by_fit:
        skewed = candidates.filter(~fits_in_task).select(*fragments.columns)
        unique_ranges = unique_ranges.union(
            _find_unique_windows(skewed, window_size, max(n_kmers // 6, 1), shard_bytes)
        )
    return unique_ranges


def _with_bytes(
    segments: DataFrame, fragments: DataFrame, window_size: int
) -> DataFrame:
    """Add each segment's ``bytes``, sliced from the text fragment that contains its windows."""
    value_columns = [name for name in segments.columns if name not in ROW_KEY]
    segments_by_row = segments.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct(*value_columns)).alias("wanted")
    )
    fragment_start = F.col("start")
    max_offset = F.length("bytes") - window_size
    contained = F.filter(
        "wanted",
        lambda segment: (segment.start - fragment_start).between(0, max_offset),
    )

    def attach_bytes(segment):
        content = F.substring(
            "bytes",
            segment.start - fragment_start + 1,
            segment.windows + (window_size - 1),
        )
        return segment.withField("bytes", content)

    joined = fragments.join(segments_by_row.hint("shuffle_hash"), ROW_KEY)
    return joined.select(*ROW_KEY, F.inline(F.transform(contained, attach_bytes)))


def _iter_segments(
    batches: Iterator[pa.RecordBatch], window_size: int, n_kmers: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "bytes"):
        chunks = iter_chunks([batch], "bytes", _HASHED_BYTES_PER_CHUNK)
        yield pa.concat_batches(
            [_build_segment_batch(chunk, window_size, n_kmers) for chunk in chunks]
        )


def _build_segment_batch(
    fragments: pa.RecordBatch, window_size: int, n_kmers: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(fragments["bytes"])
    chunk_size = 2 * _HASHED_BYTES_PER_CHUNK
    chunks = (
        data[start : start + chunk_size + window_size - 1]
        for start in range(0, len(data) + 1, chunk_size)
    )
    anchors = np.concatenate(
        [_compute_minimizers(chunk, window_size, n_kmers) for chunk in chunks]
    )
    ends = offsets[1:] - window_size + 1
    bounds = np.unique(
        np.concatenate([find_run_offsets(anchors), offsets, np.maximum(ends, 0)])
    )
    fragment_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    # Split long runs, since the anchor never changes in periodic text.
    segment_offsets = sizes_to_offsets(
        -(-np.diff(bounds) // n_kmers) * (bounds[:-1] < ends[fragment_indices])
    )
    run = offsets_to_parent_indices(segment_offsets)
    starts = bounds[run] + n_kmers * (np.arange(len(run)) - segment_offsets[run])
    window_counts = np.minimum(bounds[run + 1] - starts, n_kmers)
    content = data.tobytes()
    counts = window_counts.tolist()
    segments = [
        content[start : start + n + window_size - 1]
        for start, n in zip(starts.tolist(), counts)
    ]
    # If a segment has two equal windows, the bytes common to all its windows recur later in it.
    is_periodic = [
        segment.find(segment[n - 1 : window_size], n) >= 0
        for segment, n in zip(segments, counts)
    ]
    columns = {
        "anchor": anchors[starts].view(np.int64),
        "digest": np.fromiter(map(xxh3_64_intdigest, segments), np.uint64).view(
            np.int64
        ),
        "periodic": np.array(is_periodic, bool),
        "single": fragments["single"].take(fragment_indices[run]),
    }
    return pa.record_batch(
        columns
        | _to_text_ranges(
            fragments, offsets, fragment_indices[run], starts, window_counts
        )
    )


def _compute_minimizers(data: np.ndarray, window_size: int, n_kmers: int) -> np.ndarray:
    """Return the minimum hash of the ``n_kmers`` equal-length substrings in each sliding window."""
    if len(data) < window_size:
        return np.zeros(0, np.uint64)
    kmer_size = window_size - n_kmers + 1
    if kmer_size < 8:
        return _reduce_sliding_windows(
            _reduce_sliding_windows(data.astype(np.uint64), 1, kmer_size, mixed),
            1,
            n_kmers,
            np.minimum,
        )
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    return _reduce_sliding_windows(
        _reduce_sliding_windows(uint64_windows, 8, kmer_size, mixed),
        1,
        n_kmers,
        np.minimum,
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _compare(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    for shard in iter_groups(batches, ["shard"]):
        data, offsets = flatten_bytes(shard["bytes"])
        candidate_counts = shard["windows"].to_numpy() * shard["single"].to_numpy(
            zero_copy_only=False
        )
        run_lengths = np.column_stack(
            [candidate_counts, np.diff(offsets) - candidate_counts]
        ).ravel()
        is_unique = np.repeat(
            np.tile([True, False], len(candidate_counts)), run_lengths
        )
        is_unique &= ~find_repeat_starts(data, offsets, window_size)
        bounds = np.union1d(find_run_offsets(is_unique), offsets)
        is_unique_run = is_unique[bounds[:-1]]
        starts = bounds[:-1][is_unique_run]
        window_counts = np.diff(bounds)[is_unique_run]
        fragment_indices = np.searchsorted(offsets, starts, side="right") - 1
        yield pa.record_batch(
            _to_text_ranges(shard, offsets, fragment_indices, starts, window_counts)
        )


def _to_text_ranges(
    fragments: pa.RecordBatch,
    offsets: np.ndarray,
    fragment_indices: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> dict:
    """Convert ranges in the flattened bytes of ``fragments`` to ranges in their source texts."""
    text_starts = (
        starts
        - offsets[fragment_indices]
        + fragments["start"].to_numpy()[fragment_indices]
    )
    keys = {name: fragments[name].to_numpy()[fragment_indices] for name in ROW_KEY}
    return keys | {
        "start": text_starts.astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }


def _merge_adjacent_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent sorted ranges, carrying the last one over in case the next batch extends it."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        ids, hashes, starts, window_counts = (
            column.to_numpy() for column in batch.columns
        )
        run_offsets = find_run_offsets(
            ids, hashes, starts - sizes_to_offsets(window_counts)[:-1]
        )[:-1]
        sums = np.add.reduceat(window_counts, run_offsets, dtype=np.int32)
        merged = pa.record_batch(
            [ids[run_offsets], hashes[run_offsets], starts[run_offsets], sums],
            batch.schema,
        )
        carryover = [merged[-1:]]
        yield merged[:-1]
    yield from carryover
