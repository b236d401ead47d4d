"""Queries that build incremental tables from the history and deliveries in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forumlex.incremental.deliveries import IncrementalTable, catch_up
from forumlex.incremental.revisions import RevisedRanking
from forumlex.incremental.versions import CommentVersions
from forumlex.incremental.word_counts import StoredWordCounts
from forumlex.sources.scratch import scratch_path
from forumlex.sources.tables import read_comments, read_table


def comment_upsert(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Return each comment's latest version, updating the table at the ``state`` path if given."""
    return _run_incremental(CommentVersions, spark, data_dir, state)


def word_count_merge(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Merge word counts from newly delivered comments into the historical counts."""
    return _run_incremental(StoredWordCounts, spark, data_dir, state)


def top_words_after_revisions(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Return the word ranking for the latest comment versions, refreshed after each delivery."""
    return _run_incremental(RevisedRanking, spark, data_dir, state)


def _run_incremental(
    table_cls: type[IncrementalTable],
    spark: SparkSession,
    data_dir: str,
    state: str | None,
) -> DataFrame:
    target = table_cls(spark, state or scratch_path(spark, "state"))
    updates = read_table(spark, data_dir, "comment_updates")
    return catch_up(target, read_comments(spark, data_dir), updates)
