"""Top-k rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forumlex.plans.partitioning import salt


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank`` column.

    For small limits, Spark applies the window group limit before the shuffle, so a skewed group
    shuffles only ``limit`` rows per task. Above that threshold, a salted first pass does the same.
    """
    spark = df.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = _rank_and_limit(df, [*keys, salt(spark, *df.columns)], order, limit).drop(
            "rank"
        )
    return _rank_and_limit(df, keys, order, limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1).drop("rank")


def group_window(
    keys: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return the ranking window. Reusing it on the top-k rows needs no extra shuffle or sort."""
    # Spark's sort compares a prefix of the leading key before comparing whole rows, so the
    # most selective key, by convention the last, goes first.
    return Window.partitionBy(*reversed(keys)).orderBy(*order)


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    rank = F.row_number().over(group_window(keys, order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)
