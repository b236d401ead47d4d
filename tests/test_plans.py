"""Test that skew-aware plans return the same results as plain windows and joins."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forumlex.plans.joins import (
    fits_broadcast,
    tiled_join,
    lookup_join,
    repeated_lookups,
    build_word_period_grid,
    threshold_join,
)
from forumlex.plans.partitioning import broadcast_limit, cached, spread
from forumlex.plans.top_k import top_per_group
from forumlex.plans.windows import with_group_totals, with_rank, with_prefix_sum
from forumlex.sources.scratch import materialize
from tests.support import assert_same_rows, configured, collect_rows


@pytest.fixture(autouse=True)
def as_for_large_input(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    with configured(spark, settings):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot" if n % 4 else f"cold{n % 50}" for n in range(800)]
    rows = [(key, n, rng.randrange(1, 30)) for n, key in enumerate(keys)]
    return spark.createDataFrame(rows, "key string, item int, value bigint")


def largest_task_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_per_group_with_and_without_salting(spark, skewed, threshold):
    order = [F.desc("value"), "item"]
    rank = F.row_number().over(Window.partitionBy("key").orderBy(*order))
    expected = collect_rows(skewed.withColumn("rank", rank).filter("rank <= 7"))
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        assert_same_rows(top_per_group(skewed, ["key"], order, 7), expected)


def test_rank_matches_window_across_partitions(skewed):
    order = [F.desc("value"), "item"]
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*", F.sum("value").over(window), F.rank().over(window.orderBy(*order))
    )
    ranked_df = with_rank(skewed, ["key"], order, total="value")
    assert_same_rows(ranked_df, collect_rows(expected_df))
    assert largest_task_share(ranked_df) < 0.3


def test_group_totals_split_hot_key(skewed):
    expected_df = skewed.select("*", F.sum("value").over(Window.partitionBy("key")))
    totals_df = with_group_totals(skewed, ["key"], "item", total="value")
    assert_same_rows(totals_df, collect_rows(expected_df))
    assert largest_task_share(totals_df) < 0.3


def test_prefix_sum_matches_window_across_slices(skewed):
    window = Window.partitionBy("key")
    total = F.sum("value")
    prefix_sum = total.over(window.orderBy("item")) - F.col("value")
    result_df = with_prefix_sum(
        skewed, ["key"], "item", "value", F.floor(F.col("item") / 25)
    )
    assert_same_rows(
        result_df, collect_rows(skewed.select("*", prefix_sum, total.over(window)))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_key_above_broadcast_limit(skewed, how):
    missing_key = "hot" if how == "left_anti" else "cold0"
    lookup_df = skewed.filter(F.col("key") != missing_key).groupBy("key").count()
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, collect_rows(skewed.join(lookup_df, "key", how)))
    assert largest_task_share(joined_df) < 0.3


def test_salted_lookup_join_supports_unhashable_columns(skewed):
    input_df = skewed.withColumn("notes", F.create_map("key", "item"))
    assert (
        lookup_join(input_df, skewed.select("key").distinct(), ["key"]).count()
        == skewed.count()
    )


def test_lookup_join_avoids_shuffle_within_broadcast_limit(spark, skewed, capsys):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "2MB"}):
        assert broadcast_limit(spark) == 2 * 2**20
        lookup_join(skewed, skewed.groupBy("key").count(), ["key"]).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_repeated_lookups_split_hot_key_and_shuffle_only_lookup_side(skewed, capsys):
    with repeated_lookups(skewed, "key") as join_with:
        for lookup_df in (
            skewed.groupBy("key").count(),
            skewed.groupBy("key").max("item"),
        ):
            joined_df = join_with(lookup_df)
            assert_same_rows(joined_df, collect_rows(skewed.join(lookup_df, "key")))
            assert largest_task_share(joined_df) < 0.3
        join_with(lookup_df).explain()
    assert "Exchange" not in capsys.readouterr().out.partition("InMemoryTableScan")[0]


def test_fits_broadcast_does_not_underestimate_compressed_table(spark):
    zeros_df = materialize(spark.range(1_000_000).select(F.lit(0)), "zeros")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert not fits_broadcast(zeros_df)
        assert fits_broadcast(zeros_df, max_bytes=2**25)


def test_tiled_join_handles_many_tiles_per_key(spark):
    input_df = spark.range(100).selectExpr("0 AS key", "100 AS rows", "id")
    joined_df = tiled_join(
        input_df, input_df.toDF("key", "rows", "other"), ["key"], "rows", 1
    )
    assert joined_df.distinct().count() == joined_df.count() == 100**2


def test_tiled_join_emits_each_match_once(skewed):
    input_df = skewed.filter("item < 100").withColumn("rows", F.lit(75))
    left = input_df.drop("value")
    right = input_df.selectExpr("key", "rows", "item AS other")
    joined_df = tiled_join(left, right, ["key"], "rows", rows_per_tile=10)
    assert_same_rows(joined_df, collect_rows(left.join(right, ["key", "rows"])))
    assert largest_task_share(joined_df) < 0.3


def test_threshold_join_returns_all_matches(skewed):
    left = skewed.withColumn("rows", F.lit(25_000))
    right = left.selectExpr("key", "rows", "item AS other", "value - 1 AS their_value")
    condition = F.expr("value * their_value >= 750 OR item = 5")
    joined_df = threshold_join(left, right, "key", "rows", ["their_value"], condition)
    expected_df = left.join(right, ["key", "rows"]).filter(condition)
    assert_same_rows(
        joined_df.select("item", "other"),
        collect_rows(expected_df.select("item", "other")),
    )


def test_word_period_grid_contains_every_combination(spark):
    words_df = spark.createDataFrame([("roses",), ("tulip",)], "word string")
    expected = [(word, year) for word in ("roses", "tulip") for year in range(3)]
    assert_same_rows(build_word_period_grid(words_df, spark.range(3)), expected)


def test_spread_repartitions_only_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert (
        spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == parallelism
    )


def test_cached_unpersists_on_error(spark):
    df = spark.range(10)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useDisk
        raise KeyError
    assert not df.storageLevel.useDisk
