"""Blocking for the Jaccard join: any two similar documents share at least one block.

1. Prune documents with too many unique shingles to reach the threshold. A single shuffle of short
   hashes finds them, and they are usually most of the corpus.
2. Deduplicate identical sets among the remaining documents.
3. Apply the prefix filter (Chaudhuri, Ganti and Kaushik, 2006): two similar sets share one of
   their rarest shingles. Each prefix shingle maps to a block key, and a set is assigned to the
   blocks of its prefix. Any mapping would be exact; this one gives the shingles of a near-duplicate
   cluster the same key, so its members are shuffled once rather than once per shingle.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from forumlex.llm.batches import (
    to_list_array,
    iter_groups,
    iter_chunks,
    flatten_lists,
    mixed,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
)
from forumlex.llm.documents import BROADCAST_BYTES
from forumlex.llm.shingles import build_shingle_sets
from forumlex.plans.joins import lookup_join
from forumlex.plans.partitioning import shuffle_partitions
from forumlex.sources.scratch import materialize, materialize_step

# Each bucket holds the shingles of roughly this many bytes of text.
_TEXT_BYTES_PER_BUCKET = 12 * 2**20


def compute_set_sizes(texts: DataFrame, width: int) -> DataFrame:
    """Materialize ``doc_id``, ``n_shingles`` and ``n_bytes`` for each row."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text"):
            sizes = pa.array(np.diff(build_shingle_sets(batch["text"], width)[1]))
            yield batch.drop_columns("text").append_column("n_shingles", sizes)

    with_byte_counts = texts.withColumn("n_bytes", F.octet_length("text"))
    set_sizes = with_byte_counts.mapInArrow(
        count_shingles, "doc_id long, n_bytes int, n_shingles long"
    )
    return materialize(set_sizes, "set-sizes")


def find_candidate_sets(
    texts: DataFrame, sizes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id``, ``digest`` and ``tokens`` for documents that may have a near duplicate."""
    total_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    num_buckets = max(
        total_bytes // _TEXT_BYTES_PER_BUCKET, shuffle_partitions(texts.sparkSession)
    )
    postings = texts.filter("doc_id IS NOT NULL").mapInArrow(
        lambda batches: _build_postings(batches, width, num_buckets),
        "bucket int, hashes array<int>, docs array<long>, counts array<int>, shared array<int>",
    )
    partial_counts = _partition_by_bucket(postings).mapInArrow(
        lambda batches: _count_shared(batches, num_buckets),
        "bucket int, docs array<long>, shared array<int>",
    )
    shared_counts = _partition_by_bucket(partial_counts).mapInArrow(
        _sum_shared_counts, "doc_id long, shared long"
    )
    totals = (
        shared_counts.unionByName(
            sizes.filter("n_shingles > 0").drop("n_bytes"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(F.sum("shared").alias("shared"), F.min("n_shingles").alias("size"))
    )
    meets_threshold = (
        F.col("shared") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    candidate_ids = totals.filter(meets_threshold).select("doc_id")

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text"):
            tokens, offsets = build_shingle_sets(batch["text"], width)
            digests = [
                xxh3_128_digest(tokens[start:end]) for start, end in pairwise(offsets)
            ]
            token_lists = to_list_array(tokens, offsets)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": digests, "tokens": token_lists}
            )

    candidates = lookup_join(
        texts, candidate_ids, ["doc_id"], "left_semi", BROADCAST_BYTES
    )
    return candidates.mapInArrow(
        build_sets, "doc_id long, digest binary, tokens array<long>"
    )


def assign_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a row per distinct set and ``block``, with ``set_id``, ``size`` and ``typical`` score.

    ``sets`` must be a materialized table of ``set_id`` and ``tokens``.
    """

    def build_blocks() -> DataFrame:
        postings = sets.select("set_id", F.explode("tokens").alias("token"))
        token_freqs = (
            postings.groupBy("token").agg(F.count("*").alias("uses")).filter("uses > 1")
        )
        with_freqs = lookup_join(postings, token_freqs, ["token"], "left")
        by_set = (
            with_freqs.na.fill({"uses": 1})
            .repartition("set_id")
            .sortWithinPartitions("set_id")
        )
        schema = "set_id long, size long, typical double, home long, prefix array<long>"
        prefixes = by_set.mapInArrow(
            lambda batches: _extract_prefixes(batches, threshold), schema
        )
        prefix_tokens = materialize(prefixes, "prefixes").withColumn(
            "token", F.explode("prefix")
        )
        key_counts = prefix_tokens.groupBy("token", "home").count()
        block_keys = key_counts.groupBy("token").agg(
            F.max_by("home", "count").alias("block"), F.sum("count").alias("sets")
        )
        assignments = lookup_join(
            prefix_tokens.drop("prefix", "home"),
            block_keys.filter("sets > 1"),
            ["token"],
        )
        return assignments.select("block", "set_id", "size", "typical").distinct()

    return materialize_step(sets.sparkSession, "blocks", build_blocks)


def _partition_by_bucket(df: DataFrame) -> DataFrame:
    return df.repartition("bucket").sortWithinPartitions("bucket")


def _hash_to_bucket(doc_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return (mixed(doc_ids.view(np.uint64), 0) >> 32).astype(np.int64) % num_buckets


def _build_postings(
    batches: Iterator[pa.RecordBatch], width: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per bucket, where ``counts`` is the number of ``hashes`` for each of ``docs``.

    A shingle found in several documents of a batch is emitted once, after the other hashes, and
    only counted in those documents' ``shared`` values. This prevents skew from frequent shingles.
    """
    for batch in iter_chunks(batches, "text"):
        tokens, offsets = build_shingle_sets(batch["text"], width)
        num_rows, order = batch.num_rows, tokens.argsort()
        tokens = tokens[order]
        row_indices = offsets_to_parent_indices(offsets)[order]
        run_offsets = find_run_offsets(tokens)
        tokens = tokens[run_offsets[:-1]]
        row_indices = row_indices[run_offsets[:-1]]
        row_indices[np.diff(run_offsets) > 1] = num_rows
        shared_counts = (
            np.diff(offsets) - np.bincount(row_indices, minlength=num_rows)[:num_rows]
        )

        keys = (tokens >> 32) % num_buckets * (num_rows + 1) + row_indices
        order = keys.argsort()
        keys = keys[order]
        hashes = tokens[order].astype(np.int32)
        doc_ids = batch["doc_id"].to_numpy()
        doc_buckets = _hash_to_bucket(doc_ids, num_buckets)
        doc_keys = doc_buckets * (num_rows + 1) + np.arange(num_rows)
        entry_keys = np.sort(
            np.append(keys[keys % (num_rows + 1) < num_rows], doc_keys)
        )
        entry_keys = entry_keys[find_run_offsets(entry_keys)[:-1]]
        entry_buckets, entry_rows = np.divmod(entry_keys, num_rows + 1)
        counts = np.searchsorted(keys, entry_keys, side="right") - np.searchsorted(
            keys, entry_keys
        )
        entry_shared_counts = shared_counts[entry_rows] * (
            entry_keys == doc_keys[entry_rows]
        )

        hash_buckets = keys // (num_rows + 1)
        used_buckets = np.union1d(
            hash_buckets[find_run_offsets(hash_buckets)[:-1]], doc_buckets
        )
        bucket_bounds = np.append(used_buckets, num_buckets)
        entry_offsets = np.searchsorted(entry_buckets, bucket_bounds)
        yield pa.record_batch(
            {
                "bucket": used_buckets.astype(np.int32),
                "hashes": to_list_array(
                    hashes, np.searchsorted(hash_buckets, bucket_bounds)
                ),
                "docs": to_list_array(doc_ids[entry_rows], entry_offsets),
                "counts": to_list_array(counts.astype(np.int32), entry_offsets),
                "shared": to_list_array(
                    entry_shared_counts.astype(np.int32), entry_offsets
                ),
            }
        )


def _count_shared(
    batches: Iterator[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count each document's shared shingles, and bucket the partial counts by document id.

    Collisions between short hashes can cause overcounting, but never undercounting.
    """
    for bucket in iter_groups(batches, ["bucket"]):
        hashes, hash_offsets = flatten_lists(bucket["hashes"])
        (doc_ids, offsets), (counts, _) = flatten_lists(bucket["docs"]), flatten_lists(
            bucket["counts"]
        )
        keys = np.sort(hashes.astype(np.int64) << 32 | np.arange(len(hashes)))
        duplicate_indices = np.flatnonzero(keys[1:] >> 32 == keys[:-1] >> 32)
        is_shared = np.zeros(len(hashes), bool)
        is_shared[
            keys[np.append(duplicate_indices, duplicate_indices + 1)] & 0xFFFFFFFF
        ] = True
        shared_cumsum = sizes_to_offsets(is_shared)
        count_offsets = sizes_to_offsets(counts)
        starts = (
            count_offsets[:-1]
            + (hash_offsets - count_offsets[offsets])[
                offsets_to_parent_indices(offsets)
            ]
        )
        shared_counts = (
            shared_cumsum[starts + counts]
            - shared_cumsum[starts]
            + flatten_lists(bucket["shared"])[0]
        )
        doc_buckets = _hash_to_bucket(doc_ids[shared_counts > 0], num_buckets).astype(
            np.int32
        )
        order, doc_buckets = np.flatnonzero(shared_counts)[
            doc_buckets.argsort(kind="stable")
        ], np.sort(doc_buckets)
        run_offsets = find_run_offsets(doc_buckets)
        lists = [
            to_list_array(values[order], run_offsets)
            for values in (doc_ids, shared_counts.astype(np.int32))
        ]
        yield pa.record_batch(
            [doc_buckets[run_offsets[:-1]], *lists], ["bucket", "docs", "shared"]
        )


def _sum_shared_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket in iter_groups(batches, ["bucket"]):
        doc_ids, doc_indices = np.unique(
            flatten_lists(bucket["docs"])[0], return_inverse=True
        )
        sums = np.bincount(doc_indices, flatten_lists(bucket["shared"])[0]).astype(
            np.int64
        )
        yield pa.record_batch({"doc_id": doc_ids, "shared": sums})


def _extract_prefixes(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the shared tokens in each set's rarest-first prefix, and its preferred block key.

    That key, ``home``, is the set's lowest shared token with a frequency near its median. Near
    duplicates agree on it, and it is robust to boilerplate.
    """
    rows = []
    for group in iter_groups(batches, ["set_id"]):
        tokens = group["token"].to_numpy()
        freqs = group["uses"].to_numpy()
        order = np.lexsort((tokens, freqs))
        size = len(tokens)
        prefix_indices = order[: int(size * (1 - threshold)) + 1]
        prefix = tokens[prefix_indices[freqs[prefix_indices] > 1]]
        median_freq = freqs[order[size // 2]]
        if len(prefix):
            typical_tokens = tokens[
                (2 * freqs >= median_freq) & (freqs <= 2 * median_freq) & (freqs > 1)
            ]
            rows.append(
                (
                    group["set_id"][0].as_py(),
                    size,
                    len(typical_tokens) / size,
                    typical_tokens.min(),
                    prefix,
                )
            )
        if len(rows) == 1000:
            yield _build_prefix_batch(rows)
            rows = []
    if rows:
        yield _build_prefix_batch(rows)


def _build_prefix_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["set_id", "size", "typical", "home", "prefix"]
    return pa.record_batch([pa.array(column) for column in zip(*rows)], names)
