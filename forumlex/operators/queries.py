"""Cleaning, ranking and comparison queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forumlex.corpus import read_kept, read_valid
from forumlex.functions.tokenizer import Tokenizer
from forumlex.operators import audit, cleaning, comparison, counting, ranking
from forumlex.schema import INPUT_COLUMNS, CLEAN_COLUMNS
from forumlex.sources.tables import (
    read_comments,
    read_documents,
    read_table,
    read_word_list,
)


def valid_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid comments, trimmed and parsed."""
    valid = cleaning.valid_comments(read_table(spark, data_dir, "forum_comments"))
    return valid.select("comment_id", "year", "subreddit", "score", "body")


def tokenized_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kept comment with its tokens."""
    return read_kept(spark, data_dir).select(*CLEAN_COLUMNS)


def rejected_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows excluded from the ranking, with the rejection reason."""
    return cleaning.rejected_comments(
        read_comments(spark, data_dir).select("comment_id", *INPUT_COLUMNS)
    )


def group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comment count, mean score and token total per year and subreddit."""
    return counting.group_activity(read_kept(spark, data_dir))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full vocabulary of each year and subreddit by frequency."""
    return ranking.word_frequencies(read_kept(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten most frequent words per year and subreddit in a single pass."""
    return ranking.top_words(read_kept(spark, data_dir))


def top_words_rank_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top words in one pass, then join group statistics from a second pass."""
    return ranking.top_words_rank_first(read_kept(spark, data_dir))


def top_words_custom_tokenizer(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 25,
    min_length: int = 3,
    stop_list: str = "stop",
) -> DataFrame:
    """Rank the top words with a custom limit, minimum word length and stop word list."""
    comments = cleaning.with_tokens_except(
        read_valid(spark, data_dir),
        "body",
        read_word_list(spark, data_dir, stop_list),
        Tokenizer(min_length),
    )
    return ranking.top_words(comments, top_n)


def top_words_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words for each known author."""
    with_author = ranking.clean_group_keys(read_kept(spark, data_dir), ["author"])
    return ranking.top_words(with_author, keys=["author"])


def top_words_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words in the document collection per language and source."""
    documents = read_documents(spark, data_dir)
    return ranking.top_words_of_texts(documents, keys=["lang", "source"], text="text")


def top_words_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words per year, per subreddit and overall."""
    return ranking.top_words_rollup(read_kept(spark, data_dir))


def compare_differing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the two saved runs, with their count in each."""
    return comparison.diff_rows(*_read_saved_runs(spark, data_dir))


def compare_with_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words on which the two saved runs differ beyond floating-point tolerance."""
    return comparison.diff_words(*_read_saved_runs(spark, data_dir))


def compare_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word overlap and rank changes per group between the two saved runs."""
    return comparison.compute_list_overlap(*_read_saved_runs(spark, data_dir))


def saved_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups in the second saved run that fail validation, with the failed checks."""
    return audit.audit_ranking(read_table(spark, data_dir, "saved_run_b"))


def _read_saved_runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "saved_run_a"), read_table(
        spark, data_dir, "saved_run_b"
    )
