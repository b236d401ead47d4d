"""Streaming jobs that maintain comment counts, average scores and token totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.functions.dates import week_start
from forumlex.incremental.deliveries import HISTORY_BATCH, as_delivery
from forumlex.incremental.revisions import RevisedActivity
from forumlex.operators.cleaning import kept_comments
from forumlex.schema import UPDATE_SCHEMA
from forumlex.sources.batch_tables import CountTable
from forumlex.streaming.base import StatefulJob, StreamJob
from forumlex.streaming.repeats import deduplicate_stream

LATENESS_THRESHOLD = timedelta(days=7)


class WeeklyActivity(StatefulJob):
    """Maintains metrics by creation week and subreddit, counting each fetch of a comment once.

    Fetches more than ``LATENESS_THRESHOLD`` after creation count only toward ``late_comments``.
    Lateness depends only on the row itself, so the metrics are independent of arrival order.
    """

    _KEYS = ("week_start", "subreddit")
    _SCHEMA = (
        "week_start date, subreddit string, comments bigint, total_tokens bigint, "
        "score_sum double, late_comments bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._weeks = CountTable(spark, f"{path}/weeks", self._SCHEMA, self._KEYS)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        fetches_df = kept_comments(raw_df.filter(F.isnotnull("created_at"))).select(
            "comment_id",
            "fetched_at",
            week_start("created_at").alias("week_start"),
            "subreddit",
            "score",
            F.size("tokens").alias("token_count"),
            (
                F.col("fetched_at") <= F.col("created_at") + F.lit(LATENESS_THRESHOLD)
            ).alias("on_time"),
        )
        return deduplicate_stream(fetches_df)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        on_time = F.col("on_time")
        return batch_df.groupBy(*self._KEYS).agg(
            F.count_if(on_time).alias("comments"),
            F.sum(F.when(on_time, F.col("token_count")).otherwise(0)).alias(
                "total_tokens"
            ),
            F.sum(F.when(on_time, F.col("score"))).alias("score_sum"),
            F.count_if(~on_time).alias("late_comments"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._weeks.write(batch_id, batch_df)

    def read(self) -> DataFrame:
        avg_score = F.try_divide("score_sum", "comments").alias("avg_score")
        metric_cols = ["comments", "total_tokens", avg_score, "late_comments"]
        return self._weeks.read().select(*self._KEYS, *metric_cols)


class CurrentActivity(StreamJob):
    """Maintains metrics by year and subreddit over the latest version of each comment.

    Streamed updates include ``delivered_on`` and are applied on top of ``history``, which is
    loaded the first time the job is initialized at its path.
    """

    input_schema = UPDATE_SCHEMA

    def __init__(self, spark: SparkSession, path: str, history: DataFrame):
        super().__init__(spark, path)
        self._activity = RevisedActivity(spark, path)
        self._activity.apply(HISTORY_BATCH, as_delivery(history))

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.drop("author", "created_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._activity.apply(HISTORY_BATCH + 1 + batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._activity.read()
