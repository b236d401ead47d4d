"""Word usage trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlex.analytics.years import with_previous_year
from forumlex.functions.numbers import exact_product
from forumlex.operators.counting import count_words, explode_words
from forumlex.operators.ranking import frequency_order
from forumlex.plans.joins import lookup_join, build_word_period_grid
from forumlex.plans.top_k import top_per_group
from forumlex.plans.windows import with_rank
from forumlex.schema import DEFAULT_TOP_N, GROUP_KEYS
from forumlex.sources.scratch import materialize


def top_word_turnover(comments: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Classify the year-over-year rank movement of each subreddit's top words.

    Both ranks are reported even outside the top N. The rank is null if the word was not used.
    """
    ranked = with_rank(count_words(comments), GROUP_KEYS, frequency_order())
    rank = F.col("rank")
    prev_rank = F.col("previous_rank")
    keys = ["subreddit", "word"]
    candidates = lookup_join(
        ranked, ranked.filter(rank <= top_n).select(*keys).distinct(), keys
    )
    top_words = with_previous_year(candidates, keys, "rank").filter(
        F.least(rank, prev_rank) <= top_n
    )
    window = Window.partitionBy(*GROUP_KEYS)
    has_both_years = (F.count(rank).over(window) > 0) & (
        F.count(prev_rank).over(window) > 0
    )
    movement = (
        F.when(prev_rank.isNull() | (prev_rank > top_n), "entered")
        .when(rank.isNull() | (rank > top_n), "left")
        .when(rank < prev_rank, "up")
        .when(rank > prev_rank, "down")
        .otherwise("same")
    )
    return (
        top_words.withColumn("comparable", has_both_years)
        .filter("comparable")
        .select(*GROUP_KEYS, "word", rank, prev_rank, movement.alias("movement"))
    )


def rising_and_falling_words(comments: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the words with the largest increase and decrease in token share for each year."""
    counts = materialize(count_words(comments, ["year"]), "counts")
    yearly_totals = counts.groupBy("year").agg(F.sum("occurrences").alias("tokens"))
    paired_totals = with_previous_year(yearly_totals, [], "tokens").dropna()
    paired_counts = with_previous_year(counts, ["word"], "occurrences").fillna(0)
    with_totals = lookup_join(paired_counts, paired_totals, ["year"])
    count = F.col("occurrences")
    prev_count = F.col("previous_occurrences")
    tokens = F.col("tokens")
    prev_tokens = F.col("previous_tokens")
    # Compare integer numerators over the year's common denominator so that ties are exact.
    scaled_delta = exact_product(count, prev_tokens) - exact_product(prev_count, tokens)
    changes = with_totals.filter(scaled_delta != 0).select(
        "year",
        "word",
        F.when(scaled_delta > 0, "rising").otherwise("falling").alias("direction"),
        count,
        prev_count,
        (scaled_delta.cast("double") / (tokens.cast("double") * prev_tokens)).alias(
            "change"
        ),
        F.abs(scaled_delta).alias("distance"),
    )
    top_changes = top_per_group(
        changes, ["direction", "year"], [F.desc("distance"), "word"], top_n
    )
    return top_changes.drop("distance")


def word_origin_and_spread(comments: DataFrame) -> DataFrame:
    """Return where and when each word first appeared, and the days taken to reach five subreddits."""
    adoptions = materialize(
        explode_words(
            comments.filter(F.isnotnull("created_at")), "subreddit", "created_at"
        )
        .groupBy("word", "subreddit")
        .agg(
            F.min("created_at").alias("adopted"), F.max("created_at").alias("last_used")
        ),
        "adoptions",
    )
    origins = (
        top_per_group(adoptions, ["word"], ["adopted", "subreddit"], 5)
        .groupBy("word")
        .agg(
            F.min_by("subreddit", "rank").alias("first_subreddit"),
            F.to_date(F.min("adopted")).alias("first_date"),
            F.to_date(F.max(F.when(F.col("rank") == 5, F.col("adopted")))).alias(
                "fifth_date"
            ),
        )
    )
    usage = adoptions.groupBy("word").agg(
        F.to_date(F.max("last_used")).alias("last_date"),
        F.count("*").alias("subreddits"),
    )
    days = F.datediff("fifth_date", "first_date")
    return (
        origins.join(usage, "word").withColumn("days_to_fifth", days).drop("fifth_date")
    )


def watch_word_trends(comments: DataFrame, watch_words: DataFrame) -> DataFrame:
    """Return usage metrics and the overall rank for every watched ``word`` in every year."""
    usage = (
        count_words(comments)
        .groupBy("year", "word")
        .agg(
            F.sum("occurrences").alias("occurrences"), F.count("*").alias("subreddits")
        )
    )
    ranked = with_rank(usage, ["year"], frequency_order(), tokens="occurrences")
    watched = ranked.join(watch_words, "word", "left_semi").withColumn(
        "per_million", F.col("occurrences") * 1e6 / F.col("tokens")
    )
    years = ranked.filter(F.col("rank") == 1).select("year")
    metric_columns = ["occurrences", "subreddits", "per_million"]
    series = build_word_period_grid(watch_words, years).join(
        watched, ["word", "year"], "left"
    )
    return series.fillna(0, metric_columns).select(
        "word", "year", *metric_columns, "rank"
    )
