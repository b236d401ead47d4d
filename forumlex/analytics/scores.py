"""Score percentiles and per-word score statistics. NaN and infinite scores are always excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.functions.numbers import is_finite, signed_log
from forumlex.operators.counting import explode_mentions
from forumlex.plans.joins import lookup_join
from forumlex.plans.windows import with_prefix_sum
from forumlex.schema import GROUP_KEYS
from forumlex.sources.scratch import materialize

# Distinct scores are bucketed on a log scale; a bucket spans about 0.1% of a large score.
_BUCKETS_PER_LOG_UNIT = 1024


def score_quantiles(
    comments: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles per group from a score histogram, without interpolation."""
    scored = comments.filter(is_finite("score"))
    histogram = materialize(scored.groupBy(*GROUP_KEYS, "score").count(), "histogram")
    bucket = F.floor(signed_log("score") * _BUCKETS_PER_LOG_UNIT)
    cumulative = with_prefix_sum(histogram, GROUP_KEYS, "score", "count", bucket)

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * (
            F.col("sum_before") + F.col("count")
        ) >= percent * F.col("group_sum")
        return F.min(F.when(reaches_percentile, F.col("score"))).alias(f"p{percent}")

    return cumulative.groupBy(*GROUP_KEYS).agg(
        F.sum("count").alias("comments"),
        F.min("score").alias("min_score"),
        *map(percentile, percentiles),
        F.max("score").alias("max_score"),
    )


def word_scores(comments: DataFrame, min_comments: int = 5) -> DataFrame:
    """Compute each word's mean comment score and its expected score based on group means."""
    group_word_stats = materialize(
        explode_mentions(comments.filter(is_finite("score")), *GROUP_KEYS, "score")
        .groupBy(*GROUP_KEYS, "word")
        .agg(
            F.count("*").alias("uses"),
            F.sum("score").alias("score_sum"),
            F.count_if(F.col("score") < 0).alias("negative"),
        ),
        "word-scores",
    )
    group_means = group_word_stats.filter(F.isnull("word")).select(
        *GROUP_KEYS, (F.col("score_sum") / F.col("uses")).alias("group_mean")
    )
    comment_count = F.sum("uses")
    return (
        lookup_join(
            group_word_stats.filter(F.isnotnull("word")), group_means, GROUP_KEYS
        )
        .groupBy("word")
        .agg(
            comment_count.alias("word_comments"),
            (F.sum("score_sum") / comment_count).alias("avg_score"),
            (F.sum(F.col("uses") * F.col("group_mean")) / comment_count).alias(
                "expected_score"
            ),
            (F.sum("negative") / comment_count).alias("negative_share"),
        )
        .filter(F.col("word_comments") >= min_comments)
    )
