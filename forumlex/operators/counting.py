"""Aggregations over kept comments. All use map-side partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.schema import GROUP_KEYS


def explode_words(comments: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per token, with ``columns`` and ``word``."""
    return comments.select(*columns, F.explode("tokens").alias("word"))


def explode_mentions(comments: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per comment and distinct ``word``, plus one null-word row per comment.

    A single aggregation by word then yields both document frequencies and the total comment count.
    """
    return comments.select(
        *columns, explode_words_with_total(F.array_distinct("tokens"))
    )


def explode_bigrams(comments: DataFrame, *columns: str) -> DataFrame:
    """Return one row per bigram in each comment, as ``first_word`` and ``second_word``."""
    tokens = comments.select(
        *columns, "tokens", F.posexplode("tokens").alias("index", "word")
    )
    return tokens.filter(F.col("index") > 0).select(
        *columns,
        F.get("tokens", F.col("index") - 1).alias("first_word"),
        F.col("word").alias("second_word"),
    )


def count_words(comments: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Count the ``occurrences`` of each word per group."""
    return (
        explode_words(comments, *keys)
        .groupBy(*keys, "word")
        .agg(F.count("*").alias("occurrences"))
    )


def count_tokens(comments: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Compute ``total_tokens`` per group."""
    return comments.groupBy(*keys).agg(_token_total())


def comment_stats(comments: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Compute the number of ``comments`` and their ``avg_score`` per group."""
    return comments.groupBy(*keys).agg(*_count_and_mean())


def group_activity(comments: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Compute comment count, mean score and token total per group. Non-finite scores propagate."""
    return comments.groupBy(*keys).agg(*_count_and_mean(), _token_total())


def aggregate_word_counts(
    comments: DataFrame, keys: Sequence[str], /, **measures: Column
) -> DataFrame:
    """Compute word counts and group totals in a single aggregation.

    Each group has one row per word plus a *totals row* whose ``word`` is null. In that row,
    ``occurrences`` is the group's total token count and each of ``measures`` is summed over the
    group's comments; measures are null in all other rows. Results are additive across inputs.
    """
    exploded = comments.select(
        *keys,
        *(expr.alias(name) for name, expr in measures.items()),
        F.size("tokens").alias("token_count"),
        explode_words_with_total(F.col("tokens")),
    )
    is_total = F.isnull("word")
    return exploded.groupBy(*keys, "word").agg(
        F.sum(F.when(is_total, F.col("token_count")).otherwise(1)).alias("occurrences"),
        *(F.sum(F.when(is_total, F.col(name))).alias(name) for name in measures),
    )


def aggregate_ranking_counts(
    comments: DataFrame, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Run :func:`aggregate_word_counts` with ranking measures ``comments`` and ``score_sum``."""
    return aggregate_word_counts(
        comments, keys, comments=F.lit(1), score_sum=F.col("score")
    )


def explode_words_with_total(words: Column) -> Column:
    """Explode an array into ``word`` rows, plus a null sentinel row used for totals."""
    return F.explode(F.concat(words, F.array(F.lit(None).cast("string")))).alias("word")


def _count_and_mean() -> list[Column]:
    return [F.count("*").alias("comments"), F.avg("score").alias("avg_score")]


def _token_total() -> Column:
    return F.sum(F.size("tokens")).alias("total_tokens")
