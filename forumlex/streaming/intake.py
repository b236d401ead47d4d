"""Append-only streaming jobs for cleaned comments and watchlist alerts."""

from pyspark.sql import DataFrame, SparkSession

from forumlex.operators.cleaning import kept_comments, rejected_comments
from forumlex.operators.counting import explode_mentions
from forumlex.plans.joins import lookup_join_materialized
from forumlex.schema import INPUT_COLUMNS, CLEAN_SCHEMA, REJECTED_SCHEMA
from forumlex.sources.batch_tables import BatchTable
from forumlex.sources.scratch import materialize
from forumlex.streaming.base import StatefulJob, StreamJob
from forumlex.streaming.repeats import deduplicate_stream


class CleanComments(StreamJob):
    """Appends valid, tokenized comments to one table and rejected rows to a quarantine table."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._kept = BatchTable(spark, f"{path}/comments", CLEAN_SCHEMA)
        self._rejected = BatchTable(spark, f"{path}/quarantine", REJECTED_SCHEMA)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select("comment_id", *INPUT_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._kept.write(batch_id, kept_comments(batch_df))
        self._rejected.write(batch_id, rejected_comments(batch_df))

    def read(self) -> DataFrame:
        return self._kept.read()

    def read_quarantine(self) -> DataFrame:
        """Read the raw rejected rows with their rejection reasons."""
        return self._rejected.read()


class WatchAlerts(StatefulJob):
    """Appends one alert per comment, subreddit and watchlist word, ignoring duplicate deliveries.

    Only matches are kept in state, so it grows with the number of alerts, not the input volume.
    """

    def __init__(self, spark: SparkSession, path: str, watch_words: DataFrame):
        super().__init__(spark, path)
        self._watch_words = materialize(watch_words, "watch-words")
        schema = "comment_id bigint, subreddit string, word string"
        self._alerts = BatchTable(spark, f"{path}/alerts", schema)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        mentions_df = explode_mentions(kept_comments(raw_df), "comment_id", "subreddit")
        return deduplicate_stream(
            lookup_join_materialized(
                mentions_df, self._watch_words, ["word"], "left_semi"
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.write(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._alerts.read()
