"""Entry points that run each streaming job over all available input in a data folder.

If ``state`` is set, the job resumes from the checkpoint under that path and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from forumlex.sources.scratch import scratch_path
from forumlex.sources.tables import read_comments, read_word_list, table_path
from forumlex.streaming.activity import CurrentActivity, WeeklyActivity
from forumlex.streaming.bursts import WordBursts
from forumlex.streaming.intake import CleanComments, WatchAlerts
from forumlex.streaming.rankings import HeavyHitters, SlidingTopWords, TopWords


def stream_clean_comments(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Append valid comments to a table and return it, quarantining rejected rows."""
    return CleanComments(spark, _folder(spark, state)).catch_up(
        _comments_path(data_dir)
    )


def stream_top_words(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Update and return the top-word ranking for each year and subreddit."""
    return TopWords(spark, _folder(spark, state)).catch_up(_comments_path(data_dir))


def stream_sliding_top_words(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Return the forum-wide top words over four-week windows that slide by one week."""
    return SlidingTopWords(spark, _folder(spark, state)).catch_up(
        _comments_path(data_dir)
    )


def stream_heavy_words(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Return each year's heavy hitters, using state that does not grow with the vocabulary."""
    return HeavyHitters(spark, _folder(spark, state)).catch_up(_comments_path(data_dir))


def stream_word_bursts(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Return words with a month-over-month spike in usage."""
    return WordBursts(spark, _folder(spark, state)).catch_up(_comments_path(data_dir))


def stream_watch_alerts(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Return deduplicated alerts for comments that contain a word on the analyst's watchlist."""
    job = WatchAlerts(
        spark, _folder(spark, state), read_word_list(spark, data_dir, "watch")
    )
    return job.catch_up(_comments_path(data_dir))


def stream_weekly_activity(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Return weekly metrics by subreddit, dropping duplicates and counting late rows separately."""
    return WeeklyActivity(spark, _folder(spark, state)).catch_up(
        _comments_path(data_dir)
    )


def stream_current_activity(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Return metrics by year and subreddit that reflect new, edited, moved and deleted comments."""
    job = CurrentActivity(spark, _folder(spark, state), read_comments(spark, data_dir))
    return job.catch_up(table_path(data_dir, "comment_updates"))


def _folder(spark: SparkSession, state: str | None) -> str:
    return state or scratch_path(spark, "stream")


def _comments_path(data_dir: str) -> str:
    return table_path(data_dir, "forum_comments")
