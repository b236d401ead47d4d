"""Vocabulary richness, drift and growth metrics per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlex.analytics.years import with_previous_year
from forumlex.operators.counting import count_words, explode_words
from forumlex.plans.windows import with_group_totals
from forumlex.schema import GROUP_KEYS
from forumlex.sources.scratch import materialize


def vocabulary_richness(comments: DataFrame) -> DataFrame:
    """Compute distinct and single-use word counts, entropy and top-word coverage per group.

    All metrics derive from the frequency spectrum (the number of words per occurrence count).
    A group of T tokens has fewer than sqrt(2T) distinct counts, so window partitions stay small
    even for the largest group.
    """
    spectrum = (
        count_words(comments)
        .groupBy(*GROUP_KEYS, "occurrences")
        .agg(F.count("*").alias("words"))
    )
    freq = F.col("occurrences")
    num_words = F.col("words")
    total = F.col("total_tokens")
    group_window = Window.partitionBy(*GROUP_KEYS)
    cumulative_window = group_window.orderBy(freq.desc())
    running_totals = spectrum.withColumns(
        {
            "total_tokens": F.sum(num_words * freq).over(group_window),
            "words_above": F.sum(num_words).over(cumulative_window) - num_words,
            "tokens_above": F.sum(num_words * freq).over(cumulative_window)
            - num_words * freq,
        }
    )

    def clamp_word_count(count: Column) -> Column:
        return F.greatest(F.least(count, num_words), F.lit(0))

    words_in_top_ten = clamp_word_count(10 - F.col("words_above"))
    words_in_first_half = clamp_word_count(
        F.ceil((total - 2 * F.col("tokens_above")) / (2 * freq))
    )
    return running_totals.groupBy(*GROUP_KEYS, "total_tokens").agg(
        F.sum(num_words).alias("distinct_words"),
        F.sum(F.when(freq == 1, num_words).otherwise(0)).alias("single_use_words"),
        F.sum(num_words * freq / total * F.log2(total / freq)).alias("entropy_bits"),
        (F.sum(words_in_top_ten * freq) / total).alias("top_ten_share"),
        F.sum(words_in_first_half).alias("words_for_half"),
    )


def vocabulary_drift(comments: DataFrame) -> DataFrame:
    """Compute the year-over-year Jensen-Shannon divergence of each subreddit's word distribution."""
    counts = materialize(count_words(comments), "counts")
    with_totals = with_group_totals(
        counts, GROUP_KEYS, "word", total_tokens="occurrences"
    )
    shares = with_totals.withColumn(
        "share", F.col("occurrences") / F.col("total_tokens")
    )
    paired_shares = with_previous_year(shares, ["subreddit", "word"], "share").fillna(
        0.0
    )
    curr_share = F.col("share")
    prev_share = F.col("previous_share")

    def kl_term(share: Column) -> Column:
        return F.when(
            share > 0, share * F.log2(2 * share / (curr_share + prev_share))
        ).otherwise(0.0)

    divergence = F.sum(kl_term(curr_share) + kl_term(prev_share)) / 2
    drift = paired_shares.groupBy(*GROUP_KEYS).agg(
        F.greatest(F.least(divergence, F.lit(1.0)), F.lit(0.0)).alias("divergence"),
        F.count_if((curr_share > 0) & (prev_share > 0)).alias("shared_words"),
        F.count_if(prev_share == 0).alias("new_words"),
        F.count_if(curr_share == 0).alias("lost_words"),
    )
    active_in_both_years = (
        F.col("shared_words") + F.least("new_words", "lost_words") > 0
    )
    return drift.filter(active_in_both_years)


def vocabulary_growth(comments: DataFrame) -> DataFrame:
    """Count distinct words, first-time words and the cumulative vocabulary per subreddit and year."""
    word_window = Window.partitionBy("word", "subreddit")
    distinct_words = explode_words(comments, *GROUP_KEYS).distinct()
    group_counts = (
        distinct_words.withColumn(
            "is_debut", F.col("year") == F.min("year").over(word_window)
        )
        .groupBy(*GROUP_KEYS)
        .agg(
            F.count("*").alias("distinct_words"),
            F.count_if("is_debut").alias("first_time_words"),
        )
    )
    cumulative_window = Window.partitionBy("subreddit").orderBy("year")
    return group_counts.withColumn(
        "words_so_far", F.sum("first_time_words").over(cumulative_window)
    )
