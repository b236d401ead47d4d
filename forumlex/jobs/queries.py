"""Run jobs on the tables in a data folder, writing their output to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from forumlex.jobs import backfill, concordance, dump_top_words, sample, store
from forumlex.sources.csv_files import read_ranking
from forumlex.sources.scratch import scratch_path
from forumlex.sources.tables import (
    read_comments,
    read_dump_lines,
    read_table,
    read_word_list,
)


def dump_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranking for well-formed dump lines, quarantining malformed ones."""
    output_path = scratch_path(spark, "dump-top-words")
    lines = read_dump_lines(spark, data_dir)
    dump_top_words.run(lines, f"{output_path}/ranking", f"{output_path}/quarantine")
    return read_ranking(spark, f"{output_path}/ranking")


def dump_lenient_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranking for the dumps, parsing each line permissively."""
    output_path = scratch_path(spark, "dump-top-words")
    dump_top_words.run_lenient(read_dump_lines(spark, data_dir), output_path)
    return read_ranking(spark, output_path)


def clean_comment_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tokenized comment store and return stored and quarantined counts per year."""
    return store.run(read_comments(spark, data_dir), scratch_path(spark, "store"))


def top_words_yearly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ranking by year and return a summary of each year partition."""
    return backfill.run(read_comments(spark, data_dir), scratch_path(spark, "years"))


def development_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all rows for a 5% sample of the comments."""
    return sample.run(
        read_table(spark, data_dir, "forum_comments"), scratch_path(spark, "sample")
    )


def word_concordance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the comments, then return each occurrence of a watchlist term with its context."""
    index_path = scratch_path(spark, "concordance")
    concordance.build_index(read_comments(spark, data_dir), index_path)
    return concordance.search(index_path, read_word_list(spark, data_dir, "watch"))
