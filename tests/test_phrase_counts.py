"""Test that counting phrases in bounded-size slices matches a single global count."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from forumlex.analytics.phrases import top_phrases
from forumlex.plans import partitioning
from forumlex.sources.scratch import materialize
from tests.costs import NUM_TOKENS, measured, make_synthetic_comments
from tests.support import assert_same_rows, configured, clean_frame, collect_rows

SLICE_SIZE_TARGET = "forumlex.analytics.phrase_counts.TOKENS_PER_SLICE"


def brute_force_phrases(rows, top_n=10, lengths=(2, 3)):
    counts = defaultdict(Counter)
    for year, subreddit, _, tokens in rows:
        for length in lengths:
            ngrams = (
                tokens[start : start + length]
                for start in range(len(tokens) - length + 1)
            )
            counts[year, subreddit, length].update(map(" ".join, ngrams))
    for key, phrase_counts in counts.items():
        ranked = sorted(phrase_counts.items(), key=lambda entry: (-entry[1], entry[0]))
        for rank, (phrase, count) in enumerate(ranked[:top_n], 1):
            yield *key, phrase, count, phrase_counts.total(), rank


def make_mixed_comments():
    """Generate groups with skewed counts, near ties, all ties, few phrases and a null subreddit."""
    rng = random.Random(3)
    words = [f"word{number}" for number in range(60)]
    zipf_weights = [1 / rank for rank in range(1, 61)]
    docs_by_group = {
        "skewed": [
            rng.choices(words, zipf_weights, k=rng.randint(1, 20)) for _ in range(900)
        ],
        "close": [rng.choices(words[:20], k=12) for _ in range(700)],
        "notices": [words[:15]] * 300 + [rng.sample(words, 9) for _ in range(200)],
        "ties": [
            [f"once{number}x{position}" for position in range(5)]
            for number in range(900)
        ],
        "chant": [["roses"] * 5000, ["tulip"], ["roses", "tulip"]],
        "small": [["rosé", "roses", "tulip"]] * 2,
        None: [rng.choices(words, zipf_weights, k=10) for _ in range(400)],
    }
    return [
        (2020, name, 1.0, tokens)
        for name, docs in docs_by_group.items()
        for tokens in docs
    ]


def test_shuffles_comments_instead_of_phrases(spark, tmp_path):
    comments_df = make_synthetic_comments(spark)
    with measured(spark, tmp_path) as metrics:
        assert_same_rows(
            top_phrases(comments_df), brute_force_phrases(collect_rows(comments_df))
        )
    assert sum(metrics.shuffled) < NUM_TOKENS / 10


@pytest.mark.parametrize(
    "tokens, top_n, lengths, broadcast",
    [(300, 10, (2, 3), "10m"), (3000, 10, (2, 3), "10m"), (1000, 25, (1, 2, 4), "-1")],
)
def test_sliced_groups_are_ranked_exactly(
    spark, monkeypatch, tokens, top_n, lengths, broadcast
):
    monkeypatch.setattr(SLICE_SIZE_TARGET, tokens)
    rows = make_mixed_comments()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        result_df = top_phrases(clean_frame(spark, rows), top_n, lengths)
    assert_same_rows(result_df, brute_force_phrases(rows, top_n, lengths))


def test_large_group_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SLICE_SIZE_TARGET, 1000)
    rows = [(2020, "garden", 1.0, [f"word{number}" for number in range(20)])] * 2000
    comments_df = clean_frame(spark, rows).coalesce(1)
    with measured(spark, tmp_path) as metrics:
        assert_same_rows(top_phrases(comments_df), brute_force_phrases(rows))
    *rows_per_task, comments_written = sorted(metrics.written)
    rows_per_slice = (19 + 1) + (18 + 1)
    assert comments_written == len(rows)
    assert (
        rows_per_task.count(rows_per_slice) >= 25
        and max(rows_per_task) <= 3 * rows_per_slice
    )


def test_highly_compressed_table_is_read_in_small_partitions(spark):
    with partitioning.small_scans(spark):
        stored_df = materialize(
            spark.range(2_000_000, numPartitions=1).select(F.lit(1)), "ones"
        )
        partition_sizes = stored_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row_count for _, row_count in partition_sizes) <= 400_000
