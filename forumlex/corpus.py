"""Readers for the comments in a data directory at different stages of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from forumlex.operators.cleaning import (
    kept_comments,
    clean_without_tokenizing,
    valid_comments,
)
from forumlex.sources.tables import read_comments


def read_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid comments with all columns, trimmed and cast to their types."""
    return valid_comments(read_comments(spark, data_dir))


def read_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comments that pass cleaning, with all columns plus ``tokens``."""
    return kept_comments(read_comments(spark, data_dir))


def read_untokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comments that pass cleaning, without tokenizing them."""
    return clean_without_tokenizing(read_comments(spark, data_dir))
