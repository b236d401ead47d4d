"""Test that high-cardinality rankings scale by adding tasks rather than increasing task size."""

import pytest
from pyspark.sql import functions as F

from forumlex.analytics.keywords import top_words_by_reach
from forumlex.analytics.phrases import top_phrases
from forumlex.analytics.quality import top_word_concentration
from forumlex.plans import partitioning
from forumlex.sources.scratch import materialize
from tests.costs import NUM_TOKENS, measured, make_synthetic_comments
from tests.support import assert_same_rows, configured, collect_rows

KEYS_PER_TOKEN = {
    top_phrases: 2,
    top_words_by_reach: 1,
    top_word_concentration: 1,
}


@pytest.mark.parametrize("ranking", KEYS_PER_TOKEN)
def test_shuffle_records_per_task_are_bounded(spark, tmp_path, monkeypatch, ranking):
    input_df = make_synthetic_comments(spark).withColumn("author", F.get("tokens", 0))
    expected = collect_rows(ranking(input_df))
    num_partitions = partitioning.shuffle_partitions(spark)
    monkeypatch.setattr(partitioning, "FILE_BYTES_PER_PORTION", 6000)
    monkeypatch.setattr(partitioning, "_SHUFFLE_BYTES_PER_PORTION", 6000)
    small_partition_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}
    with configured(spark, small_partition_conf), measured(spark, tmp_path) as metrics:
        assert_same_rows(ranking(input_df), expected)
    assert max(metrics.shuffled) < KEYS_PER_TOKEN[ranking] * NUM_TOKENS / 8
    assert partitioning.shuffle_partitions(spark) == num_partitions


@pytest.mark.parametrize("from_files", [True, False])
def test_partitions_are_sized_by_token_count_even_for_small_files(spark, from_files):
    input_df = spark.range(60_000, numPartitions=1).select(
        F.array_repeat(F.lit("roses"), 100).alias("tokens")
    )
    with partitioning.in_portions(
        materialize(input_df, "same") if from_files else input_df
    ) as df:
        partition_sizes = (
            df.groupBy(F.spark_partition_id()).agg(F.sum(F.size("tokens"))).collect()
        )
    assert [token_count for _, token_count in partition_sizes] == [1_000_000] * 6
