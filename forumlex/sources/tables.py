"""Readers for the named Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.functions.text import trim
from forumlex.plans.partitioning import spread


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table by name without transforming it."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw comments with enough partitions to use all cores."""
    return spread(read_table(spark, data_dir, "forum_comments"))


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV dump lines with enough partitions to use all cores."""
    return spread(read_table(spark, data_dir, "dump_lines"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents in balanced partitions. They are long, so a row group can span many splits."""
    return spread(read_table(spark, data_dir, "documents"), tasks_per_core=1)


def read_word_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Read an analyst-maintained word list into a normalized ``word`` column."""
    word_lists_df = read_table(spark, data_dir, "word_lists")
    return normalize_words(word_lists_df.filter(F.col("list_name") == list_name))


def read_word_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file with one entry per line into a normalized ``word`` column."""
    return normalize_words(spark.read.text(path).toDF("word"))


def normalize_words(words_df: DataFrame) -> DataFrame:
    """Trim, lowercase and deduplicate manually curated words, dropping null and empty values."""
    normalized_df = words_df.select(F.lower(trim("word")).alias("word"))
    return normalized_df.filter(F.col("word") != "").distinct()
