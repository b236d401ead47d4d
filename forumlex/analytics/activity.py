"""Subreddit activity per year and year over year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlex.analytics.years import with_previous_year
from forumlex.operators.counting import comment_stats
from forumlex.operators.ranking import top_words
from forumlex.plans.top_k import top_per_group
from forumlex.schema import DEFAULT_TOP_N, GROUP_KEYS
from forumlex.sources.scratch import materialize


def most_active_subreddits(
    comments: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each year's top subreddits by comment count, with their comment share and top word."""
    group_stats = materialize(
        top_words(comments, 1).select(*GROUP_KEYS, "comments", "word"), "groups"
    )
    year_totals = group_stats.groupBy("year").agg(
        F.sum("comments").alias("year_comments")
    )
    most_active = top_per_group(
        group_stats, ["year"], [F.desc("comments"), "subreddit"], top_n
    )
    return most_active.join(year_totals, "year").select(
        *GROUP_KEYS,
        "comments",
        (F.col("comments") / F.col("year_comments")).alias("share"),
        F.col("word").alias("top_word"),
        "rank",
    )


def yearly_change(comments: DataFrame) -> DataFrame:
    """Compute each subreddit's yearly growth and status: new, continued, silent or returned."""
    group_stats = materialize(
        comment_stats(comments).select(*GROUP_KEYS, "comments"), "groups"
    )
    first_years = group_stats.groupBy("subreddit").agg(
        F.min("year").alias("first_year")
    )
    current = F.col("comments")
    previous = F.col("previous_comments")
    status = (
        F.when(current == 0, "silent")
        .when(previous > 0, "continued")
        .when(F.col("first_year") < F.col("year"), "returned")
        .otherwise("new")
    )
    growth = F.try_divide(current - previous, previous)
    return (
        with_previous_year(group_stats, ["subreddit"], "comments")
        .fillna(0)
        .join(group_stats.select("year").distinct(), "year")
        .join(first_years, "subreddit")
        .select(
            *GROUP_KEYS,
            current,
            previous,
            growth.alias("growth"),
            status.alias("status"),
        )
    )
