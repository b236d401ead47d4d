"""Word counts updated incrementally per delivery. Historical comments are tokenized only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.incremental.deliveries import HISTORY_BATCH
from forumlex.operators.cleaning import kept_comments
from forumlex.operators.counting import count_words
from forumlex.plans.joins import lookup_join
from forumlex.schema import GROUP_KEYS
from forumlex.sources.batch_tables import CountTable, KeyedTable

_SCHEMA = "year int, subreddit string, word string, occurrences bigint, added bigint"


class StoredWordCounts:
    """Stores total ``occurrences`` per group and word, and the portion ``added`` by deliveries.

    Delivered rows whose ``comment_id`` exists in the history are skipped. All other rows are
    counted without deduplication, consistent with the ranking.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._known = KeyedTable(
            spark, f"{path}/known", "comment_id bigint", ["comment_id"]
        )
        self._counts = CountTable(
            spark, f"{path}/counts", _SCHEMA, [*GROUP_KEYS, "word"]
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Add word counts for the history or one delivery, skipping batches already applied."""
        if self._counts.holds(batch_id):
            return
        ids = batch_df.select("comment_id").distinct()
        if batch_id == HISTORY_BATCH:
            self._known.write(batch_id, ids)
            added = F.lit(0).cast("bigint")
        else:
            batch_df = lookup_join(
                batch_df, self._known.read(only=ids), ["comment_id"], "left_anti"
            )
            added = F.col("occurrences")
        self._counts.write(
            batch_id, count_words(kept_comments(batch_df)).withColumn("added", added)
        )

    def read(self) -> DataFrame:
        """Return the current word counts."""
        return self._counts.read()
