"""Streaming job that detects month-over-month spikes in word usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.functions.dates import month_start
from forumlex.functions.numbers import exact_product
from forumlex.operators.cleaning import kept_comments
from forumlex.operators.counting import explode_mentions
from forumlex.plans.windows import with_group_totals
from forumlex.sources.batch_tables import CountTable, KeyedTable
from forumlex.streaming.base import StreamJob

# A burst requires a word to appear in at least 3 comments and at least 1 in 200 of the month's
# comments. Its share must also be at least 3 times the previous month's share, which is smoothed
# by adding 1 to the word's comment count.
MIN_COMMENTS = 3
MIN_SHARE_DENOMINATOR = 200
MIN_RATIO = 3

_COUNT_SCHEMA = "month_start date, word string, word_comments bigint"
_FLAG_SCHEMA = f"{_COUNT_SCHEMA}, previous_word_comments bigint, ratio double"


class WordBursts(StreamJob):
    """Maintains burst flags. A late comment can add or remove flags for its month and the next."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._counts = CountTable(
            spark, f"{path}/counts", _COUNT_SCHEMA, ["month_start", "word"]
        )
        self._flags = KeyedTable(spark, f"{path}/flags", _FLAG_SCHEMA, ["month_start"])

    def transform(self, raw_df: DataFrame) -> DataFrame:
        comments_df = kept_comments(raw_df.filter(F.isnotnull("created_at")))
        return comments_df.select(
            month_start("created_at").alias("month_start"), "tokens"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped_mentions = explode_mentions(batch_df, "month_start").groupBy(
            "month_start", "word"
        )
        self._counts.write(
            batch_id, grouped_mentions.agg(F.count("*").alias("word_comments"))
        )
        months_df = self._counts.read_batch(batch_id).filter(F.isnull("word"))
        affected_df = _shift_months(months_df, [0, 1])
        flags_df = find_bursts(
            self._counts.read(only=_shift_months(months_df, [-1, 0, 1]))
        )
        self._flags.write(
            batch_id,
            flags_df.join(affected_df, "month_start", "left_semi"),
            clear=affected_df,
        )

    def read(self) -> DataFrame:
        return self._flags.read()


def find_bursts(counts_df: DataFrame) -> DataFrame:
    """Detect bursts in monthly ``word_comments``. Rows with a null word hold the monthly totals."""
    lagged_df = counts_df.select(
        F.add_months("month_start", 1).alias("month_start"),
        "word",
        F.col("word_comments").alias("previous_word_comments"),
    )
    curr_count = F.col("word_comments")
    prev_count = F.col("previous_word_comments")
    monthly_df = (
        counts_df.unionByName(lagged_df, allowMissingColumns=True)
        .fillna(0)
        .groupBy("month_start", "word")
        .agg(
            F.sum(curr_count).alias("word_comments"),
            F.sum(prev_count).alias("previous_word_comments"),
        )
    )
    is_total = F.isnull("word")
    totals = {
        "all_now": F.when(is_total, curr_count),
        "all_before": F.when(is_total, prev_count),
    }
    with_totals_df = with_group_totals(monthly_df, ["month_start"], "word", **totals)
    observed = exact_product(curr_count, F.col("all_before"))
    expected = exact_product(prev_count + 1, F.col("all_now"))
    bursts_df = with_totals_df.filter(
        ~is_total
        & (curr_count >= MIN_COMMENTS)
        & (MIN_SHARE_DENOMINATOR * curr_count >= F.col("all_now"))
        & (observed >= MIN_RATIO * expected)
    )
    ratio = observed.cast("double") / expected.cast("double")
    return bursts_df.select(
        "month_start", "word", curr_count, prev_count, ratio.alias("ratio")
    )


def _shift_months(months_df: DataFrame, offsets: list[int]) -> DataFrame:
    shifted_months = F.array(
        *(F.add_months("month_start", offset) for offset in offsets)
    )
    return months_df.select(F.explode(shifted_months).alias("month_start")).distinct()
