"""Data quality reports: discarded tokens, name variants, year mismatches, stop words and bots."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlex.functions.text import empty_as_null, trim
from forumlex.functions.tokenizer import (
    DEFAULT_TOKENIZER,
    LINK_PATTERN,
    Tokenizer,
    extract_words,
)
from forumlex.operators.counting import count_words, explode_words
from forumlex.operators.ranking import frequency_order
from forumlex.plans.partitioning import in_portions
from forumlex.plans.top_k import top_per_group
from forumlex.schema import DEFAULT_TOP_N, GROUP_KEYS
from forumlex.sources.scratch import materialize


def count_discarded_tokens(
    valid_comments: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Count the links, short words and stop words that the tokenizer discards in each group."""
    long_words = F.filter(
        "runs", lambda word: F.octet_length(word) >= tokenizer.min_length
    )
    tokenized = (
        valid_comments.withColumn("runs", extract_words("body"))
        .withColumn("long_runs", long_words)
        .withColumn("kept", F.size(tokenizer.without_stop_words(F.col("long_runs"))))
    )
    return tokenized.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("valid_comments"),
        F.count_if(F.col("kept") == 0).alias("emptied_comments"),
        F.sum(F.regexp_count(F.lower("body"), F.lit(LINK_PATTERN))).alias("links"),
        F.sum(F.size("runs") - F.size("long_runs")).alias("short_words"),
        F.sum(F.size("long_runs") - F.col("kept")).alias("stop_words"),
        F.sum("kept").alias("total_tokens"),
    )


def find_spelling_variants(comments: DataFrame) -> DataFrame:
    """Find subreddit names that differ only in ASCII case or no-break spaces.

    Each row includes ``main_spelling``, the variant with the most comments.
    """
    normalized_name = F.translate(
        "subreddit", ascii_uppercase + "\N{NO-BREAK SPACE}", ascii_lowercase
    )
    spellings = comments.groupBy("subreddit").agg(F.count("*").alias("comments"))
    spellings = spellings.withColumn("folded_name", normalized_name)
    name_stats = spellings.groupBy("folded_name").agg(
        F.count("*").alias("spellings"),
        F.sum("comments").alias("all_comments"),
        F.min_by("subreddit", F.struct(-F.col("comments"), "subreddit")).alias(
            "main_spelling"
        ),
    )
    return spellings.join(
        name_stats.filter(F.col("spellings") > 1), "folded_name"
    ).select("subreddit", "folded_name", "comments", "all_comments", "main_spelling")


def stop_word_candidates(
    comments: DataFrame, top_n: int = DEFAULT_TOP_N, min_percent: int = 2
) -> DataFrame:
    """Find words that rank in the ``top_n`` of at least ``min_percent`` percent of all groups."""
    counts = materialize(count_words(comments), "counts")
    num_groups = counts.agg(F.count_distinct(*GROUP_KEYS)).scalar()
    candidates = (
        top_per_group(counts, GROUP_KEYS, frequency_order(), top_n)
        .groupBy("word")
        .agg(F.count("*").alias("groups_listing"))
        .filter(100 * F.col("groups_listing") >= min_percent * num_groups)
        .withColumn("listed_share", F.col("groups_listing") / num_groups)
    )
    word_totals = counts.groupBy("word").agg(
        F.count("*").alias("groups_using"), F.sum("occurrences").alias("occurrences")
    )
    return candidates.join(word_totals, "word").select(
        "word", "groups_listing", "groups_using", "listed_share", "occurrences"
    )


def year_mismatches(comments: DataFrame) -> DataFrame:
    """Count comments whose ranking ``year`` differs from their ``created_year``.

    ``share`` is their fraction of all comments in ``year`` with a non-null ``created_at``.
    """
    year_counts = (
        comments.filter(F.isnotnull("created_at"))
        .groupBy("year", F.year("created_at").alias("created_year"))
        .agg(
            F.count("*").alias("comments"),
            F.count_distinct("subreddit").alias("subreddits"),
        )
    )
    share = F.col("comments") / F.sum("comments").over(Window.partitionBy("year"))
    return year_counts.withColumn("share", share).filter("year != created_year")


def top_word_concentration(
    comments: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each group's top words with their most frequent author and that author's share.

    Ties are broken by ascending name. Author and share are null if the word has no known author.
    """
    author_sort_key = F.when(
        F.isnotnull("author"), F.struct((-F.col("count")).alias("negated"), "author")
    )
    with in_portions(comments) as partitioned:
        words = explode_words(
            partitioned, *GROUP_KEYS, empty_as_null(trim("author")).alias("author")
        )
        by_author = words.groupBy(*GROUP_KEYS, "word", "author").count()
        word_stats = by_author.groupBy(*GROUP_KEYS, "word").agg(
            F.sum("count").alias("occurrences"),
            F.min(author_sort_key).alias("heaviest"),
        )
        top_words = materialize(
            top_per_group(word_stats, GROUP_KEYS, frequency_order(), top_n), "leaders"
        )
    author = F.col("heaviest.author").alias("leading_author")
    share = (-F.col("heaviest.negated") / F.col("occurrences")).alias("author_share")
    return top_words.select(*GROUP_KEYS, "word", "occurrences", "rank", author, share)
