"""Subreddit similarity queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forumlex.corpus import read_kept
from forumlex.similarity.approximate import approximate_neighbours
from forumlex.similarity.exact import nearest_neighbours
from forumlex.similarity.families import find_families


def _rename_to_subreddit(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("name", "subreddit")
