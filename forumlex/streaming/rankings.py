"""Streaming jobs that maintain top-word rankings and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.functions.dates import week_start
from forumlex.operators.cleaning import kept_comments
from forumlex.operators.counting import aggregate_ranking_counts, aggregate_word_counts
from forumlex.operators.ranking import (
    top_counts_with_totals_row,
    ranking_from_counts,
    top_words_from_counts,
)
from forumlex.schema import DEFAULT_TOP_N, GROUP_KEYS, RANKING_SCHEMA
from forumlex.sketches.frequent import frequent_words
from forumlex.sources.batch_tables import KeyedTable
from forumlex.sources.settings import record_or_validate_settings
from forumlex.streaming.base import StatefulJob


class TopWords(StatefulJob):
    """Maintains the top-word ranking by year and subreddit over all comments processed so far."""

    def __init__(self, spark: SparkSession, path: str, top_n: int = DEFAULT_TOP_N):
        super().__init__(spark, path)
        record_or_validate_settings(spark, path, top_n=top_n)
        self._top_n = top_n
        self._ranking = KeyedTable(spark, f"{path}/ranking", RANKING_SCHEMA, GROUP_KEYS)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return aggregate_ranking_counts(kept_comments(raw_df))

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return top_counts_with_totals_row(batch_df, self._top_n, GROUP_KEYS).drop(
            "rank"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = _top_word_candidates(batch_df, self._ranking, GROUP_KEYS)
        self._ranking.write(batch_id, ranking_from_counts(candidates_df, self._top_n))

    def read(self) -> DataFrame:
        return self._ranking.read()


class SlidingTopWords(StatefulJob):
    """Maintains forum-wide top words over multi-week sliding windows that start every Monday."""

    _KEYS = ("window_start",)
    _SCHEMA = "window_start date, word string, occurrences bigint, total_tokens bigint, rank int"

    def __init__(
        self, spark: SparkSession, path: str, top_n: int = DEFAULT_TOP_N, weeks: int = 4
    ):
        super().__init__(spark, path)
        record_or_validate_settings(spark, path, top_n=top_n, weeks=weeks)
        self._top_n = top_n
        self._weeks = weeks
        self._ranking = KeyedTable(spark, f"{path}/ranking", self._SCHEMA, self._KEYS)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        window_starts = [
            F.date_sub(week_start("created_at"), 7 * i) for i in range(self._weeks)
        ]
        comments_df = kept_comments(raw_df.filter(F.isnotnull("created_at")))
        windowed_df = comments_df.withColumn(
            "window_start", F.explode(F.array(*window_starts))
        )
        return aggregate_word_counts(windowed_df, self._KEYS)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return top_counts_with_totals_row(batch_df, self._top_n, self._KEYS).drop(
            "rank"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = _top_word_candidates(batch_df, self._ranking, self._KEYS)
        self._ranking.write(
            batch_id, top_words_from_counts(candidates_df, self._top_n, self._KEYS)
        )

    def read(self) -> DataFrame:
        return self._ranking.read()


class HeavyHitters(StatefulJob):
    """Tracks words with at least ``min_share`` of a year's tokens, using a sketch per year.

    The fixed-size sketch never underestimates, so there are no false negatives. It overestimates
    by less than 0.1% of the year's tokens, so words just below the threshold may be included.
    """

    _SCHEMA = "year int, word string, estimated_occurrences bigint, total_tokens bigint"

    def __init__(self, spark: SparkSession, path: str, min_share: float = 0.002):
        super().__init__(spark, path)
        self._min_share = min_share
        self._words = KeyedTable(spark, f"{path}/words", self._SCHEMA, ["year"])

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return frequent_words(kept_comments(raw_df), ["year"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        words_df = batch_df.select(
            "*", F.inline("frequent").alias("word", "estimated_occurrences")
        )
        is_heavy_hitter = (
            F.col("estimated_occurrences") / F.col("total_tokens") >= self._min_share
        )
        self._words.write(batch_id, words_df.filter(is_heavy_hitter), clear=batch_df)

    def read(self) -> DataFrame:
        return self._words.read()


def _top_word_candidates(
    updates_df: DataFrame, ranking: KeyedTable, keys: Sequence[str]
) -> DataFrame:
    """Return the candidate word counts needed to re-rank the updated groups.

    ``updates_df`` holds the highest running totals among the words in this batch. Counts never
    decrease, so a word absent from both it and the previous ranking cannot enter the new ranking.
    """
    changed_keys_df = updates_df.filter(F.isnull("word")).select(*keys)
    previous_df = ranking.read(only=changed_keys_df).select(
        *keys, "word", "occurrences"
    )
    metric_cols = [name for name in updates_df.columns if name not in (*keys, "word")]
    combined_df = updates_df.unionByName(previous_df, allowMissingColumns=True)
    return combined_df.groupBy(*keys, "word").agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )
