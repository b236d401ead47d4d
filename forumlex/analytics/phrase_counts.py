"""Exact top-N phrase counts per group, without shuffling every phrase.

Nearly every phrase occurs once, so comments are shuffled instead of phrases. Each group is split
into slices with a bounded number of tokens, and each slice emits its most frequent phrases. For a
single-slice group this is the final result. In larger groups, a slice's lowest emitted count is an
upper bound for any phrase it omits, which narrows the top N to a few candidates. If the counts are
too uniform for this pruning, all of the group's phrases are counted.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlex.operators.counting import (
    aggregate_word_counts,
    count_tokens,
    explode_words,
)
from forumlex.operators.ranking import top_counts_with_totals_row, top_words_from_counts
from forumlex.plans.joins import lookup_join, lookup_join_materialized
from forumlex.plans.partitioning import in_portions, small_scans, wide_shuffles
from forumlex.schema import GROUP_KEYS
from forumlex.sources.scratch import materialize, materialize_step, with_row_ids

TOKENS_PER_SLICE = 200_000
# Number of phrases each slice emits beyond the top N. Affects performance only, never the result.
_EXTRA_CANDIDATES = 200
_KEYS = ("phrase_length", *GROUP_KEYS)
_COUNT_COLUMNS = (*_KEYS, "word", "occurrences")


def count_top_phrases(
    comments: DataFrame, top_n: int, lengths: Sequence[int]
) -> DataFrame:
    """Apply :func:`top_words_from_counts` per group and ``phrase_length``; ``word`` is a phrase."""
    spark = comments.sparkSession
    max_length = max(lengths, default=0)

    def rank_phrases() -> DataFrame:
        indexed_comments = with_row_ids(comments.select(*GROUP_KEYS, "tokens"), "_row")
        group_sizes = materialize(count_tokens(indexed_comments), "sizes")
        total_tokens, max_group_tokens = group_sizes.agg(
            F.sum("total_tokens"), F.max("total_tokens")
        ).first()
        num_tasks = math.ceil((total_tokens or 0) / TOKENS_PER_SLICE)
        with wide_shuffles(spark, num_tasks):
            sliced = _explode_phrase_lengths(
                _partition_by_slice(indexed_comments, group_sizes, num_tasks), lengths
            )
            slice_counts = _top_counts_per_slice(
                _with_ngram_tokens(sliced, max_length), top_n
            )
            counts = slice_counts.filter("NOT divided").select(*_COUNT_COLUMNS)
            if (max_group_tokens or 0) > TOKENS_PER_SLICE:
                recount_input = _explode_phrase_lengths(
                    indexed_comments.drop("_row"), lengths
                )
                counts = counts.union(
                    _merge_slice_counts(
                        slice_counts.filter("divided"), recount_input, top_n, max_length
                    )
                )
            return materialize(top_words_from_counts(counts, top_n, _KEYS), "ranked")

    with small_scans(spark):
        return materialize_step(spark, "leaders", rank_phrases)


def _explode_phrase_lengths(comments: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return one row per comment and ``phrase_length`` that does not exceed its token count."""
    exploded = comments.withColumn("phrase_length", F.explode(F.lit(list(lengths))))
    return exploded.filter(F.size("tokens") >= F.col("phrase_length"))


def _with_ngram_tokens(comments: DataFrame, max_length: int) -> DataFrame:
    """Replace ``tokens`` with the comment's n-grams of ``phrase_length`` words."""
    length = F.col("phrase_length")

    def build_ngram(start: Column) -> Column:
        words = (
            F.when(length > offset, F.get("tokens", start + offset))
            for offset in range(max_length)
        )
        return F.concat_ws(" ", *words)

    starts = F.sequence(F.lit(0), F.size("tokens") - length)
    return comments.withColumn("tokens", F.transform(starts, build_ngram))


def _partition_by_slice(
    indexed_comments: DataFrame, group_sizes: DataFrame, num_tasks: int
) -> DataFrame:
    """Repartition comments by ``slice`` and flag multi-slice groups as ``divided``."""
    num_slices = F.ceil(F.col("total_tokens") / TOKENS_PER_SLICE).alias("slices")
    with_num_slices = lookup_join(
        indexed_comments,
        group_sizes.select(*GROUP_KEYS, num_slices).filter("slices > 1"),
        GROUP_KEYS,
        "left",
    )
    slice_id = F.xxhash64(*GROUP_KEYS, F.pmod(F.xxhash64("_row"), "slices")).alias(
        "slice"
    )
    sliced = with_num_slices.select(
        *GROUP_KEYS, "tokens", slice_id, F.isnotnull("slices").alias("divided")
    )
    # Range partitioning avoids skew; hashing could put several full slices in one partition.
    parallelism = indexed_comments.sparkSession.sparkContext.defaultParallelism
    return sliced.repartitionByRange(max(num_tasks, parallelism), "slice")


def _top_counts_per_slice(sliced: DataFrame, top_n: int) -> DataFrame:
    """Return each slice's top counts and an upper bound (``ceiling``) for any omitted phrase."""
    keys = ("divided", *_KEYS, "slice")
    limit = top_n + _EXTRA_CANDIDATES
    counts = aggregate_word_counts(sliced, keys).filter(
        "NOT divided OR occurrences > 1 OR word IS NULL"
    )
    cutoff_count = F.when(F.col("rank") > limit, F.col("occurrences")).otherwise(1)
    slice_counts = (
        top_counts_with_totals_row(counts, limit, keys)
        .filter(F.col("divided") | (F.col("rank") <= top_n + 1))
        .withColumn(
            "ceiling", F.max(cutoff_count).over(Window.partitionBy(*reversed(keys)))
        )
    )
    return materialize(
        slice_counts.select(*_COUNT_COLUMNS, "divided", "ceiling"), "lists"
    )


def _merge_slice_counts(
    slice_counts: DataFrame, comments: DataFrame, top_n: int, max_length: int
) -> DataFrame:
    """Return exact counts for multi-slice groups, including their totals and ``top_n`` phrases."""
    aggregations = (F.sum(name).alias(name) for name in ("occurrences", "ceiling"))
    merged = materialize(
        slice_counts.groupBy(*_KEYS, "word").agg(*aggregations), "sums"
    )
    # Every slice emits the totals row, so its ceiling bounds any phrase omitted by all slices.
    is_valid_threshold = (F.col("rank") == top_n) & (
        F.col("occurrences") > F.col("ceiling")
    )
    nth_phrases = top_words_from_counts(merged, top_n, _KEYS).filter(is_valid_threshold)
    thresholds = materialize(
        nth_phrases.selectExpr(*_KEYS, "occurrences AS bar", "ceiling AS unlisted"),
        "bars",
    )
    with_thresholds = lookup_join_materialized(merged, thresholds, _KEYS, "left")
    candidates = with_thresholds.filter("occurrences + unlisted - ceiling >= bar")

    counts = candidates.filter("ceiling = unlisted").select(*_COUNT_COLUMNS)
    phrases_to_recount = materialize(
        candidates.filter("ceiling < unlisted").select(*_KEYS, "word"), "unsure"
    )
    if not phrases_to_recount.isEmpty():
        counts = counts.union(
            _recount_candidates(comments, phrases_to_recount, max_length)
        )
    unpruned_groups = materialize(
        with_thresholds.filter("bar IS NULL AND word IS NULL").select(*_KEYS), "even"
    )
    if not unpruned_groups.isEmpty():
        counts = counts.union(
            _count_all_phrases(comments, unpruned_groups, top_n, max_length)
        )
    return counts


def _recount_candidates(
    comments: DataFrame, phrases: DataFrame, max_length: int
) -> DataFrame:
    group_comments = lookup_join(
        comments, phrases.select(*_KEYS).distinct(), _KEYS, "left_semi"
    )
    ngrams = explode_words(_with_ngram_tokens(group_comments, max_length), *_KEYS)
    matches = lookup_join_materialized(ngrams, phrases, phrases.columns, "left_semi")
    return matches.groupBy(*_KEYS, "word").agg(F.count("*").alias("occurrences"))


def _count_all_phrases(
    comments: DataFrame, groups: DataFrame, top_n: int, max_length: int
) -> DataFrame:
    with in_portions(
        lookup_join_materialized(comments, groups, _KEYS, "left_semi")
    ) as partitioned:
        top_counts = top_counts_with_totals_row(
            aggregate_word_counts(_with_ngram_tokens(partitioned, max_length), _KEYS),
            top_n,
            _KEYS,
        )
        return materialize(top_counts.select(*_COUNT_COLUMNS), "full")
