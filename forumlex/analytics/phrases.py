"""Multi-word statistics: top n-grams, collocations and word co-occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlex.analytics.phrase_counts import count_top_phrases
from forumlex.operators.counting import explode_bigrams
from forumlex.plans.joins import lookup_join
from forumlex.plans.windows import with_group_totals
from forumlex.schema import DEFAULT_TOP_N, GROUP_KEYS
from forumlex.sources.scratch import materialize, with_row_ids


def top_phrases(
    comments: DataFrame, top_n: int = DEFAULT_TOP_N, lengths: Sequence[int] = (2, 3)
) -> DataFrame:
    """Return each group's most frequent n-grams, ranked separately for each length."""
    top_counts = count_top_phrases(comments, top_n, lengths)
    renamed = top_counts.withColumnsRenamed(
        {"word": "phrase", "total_tokens": "total_phrases"}
    )
    return renamed.select(
        *GROUP_KEYS, "phrase_length", "phrase", "occurrences", "total_phrases", "rank"
    )


def find_collocations(comments: DataFrame, min_occurrences: int = 5) -> DataFrame:
    """Return frequent bigrams with their pointwise mutual information (``pmi``) in bits."""
    first, second = bigram_cols = ("first_word", "second_word")
    counts = materialize(
        explode_bigrams(comments)
        .groupBy(*bigram_cols)
        .agg(F.count("*").alias("occurrences")),
        "pairs",
    )
    frequent = counts.filter(F.col("occurrences") >= min_occurrences)
    frequent = with_group_totals(
        frequent, [first], second, of=counts, left="occurrences"
    )
    frequent = with_group_totals(
        frequent, [second], first, of=counts, right="occurrences"
    )
    total_bigrams = counts.agg(F.sum("occurrences")).scalar()
    observed = F.col("occurrences").cast("double") * total_bigrams
    expected = F.col("left").cast("double") * F.col("right")
    return frequent.select(
        *bigram_cols, "occurrences", F.log2(observed / expected).alias("pmi")
    )


def word_cooccurrence(
    comments: DataFrame, min_comments: int = 3, support_divisor: int = 1000
) -> DataFrame:
    """Return word pairs that frequently occur in the same comment, with their lift.

    Minimum support is the larger of ``min_comments`` and ``1 / support_divisor`` of all comments.
    A pair is never more frequent than its words, so only words with minimum support are paired.
    Regardless of corpus size, their number is at most ``support_divisor`` times the average words
    per comment. Comments with identical word sets, such as bot notices, generate pairs only once.
    """
    distinct_words = F.array_distinct("tokens").alias("words")
    word_sets = with_row_ids(comments.groupBy(distinct_words).count(), "set_id")
    total_comments = word_sets.agg(F.sum("count")).first()[0] or 0
    min_support = max(min_comments, -(-total_comments // support_divisor))

    mentions = word_sets.select("set_id", "count", F.explode("words").alias("word"))
    doc_frequencies = mentions.groupBy("word").agg(F.sum("count").alias("comments"))
    frequent = with_row_ids(
        doc_frequencies.filter(F.col("comments") >= min_support), "id"
    )
    pair_counts = _count_pairs(
        lookup_join(mentions, frequent.select("word", "id"), ["word"])
    )
    pairs = pair_counts.filter(F.col("together") >= min_support)
    for side in "ab":
        word_stats = F.struct("word", "comments").alias(side)
        pairs = pairs.join(
            frequent.select(F.col("id").alias(f"id_{side}"), word_stats), f"id_{side}"
        )
    a, b = F.least("a", "b"), F.greatest("a", "b")
    lift = (
        F.col("together")
        * float(total_comments)
        / (a.comments.cast("double") * b.comments)
    )
    return pairs.select(
        a.word.alias("word_a"),
        b.word.alias("word_b"),
        "together",
        a.comments.alias("comments_a"),
        b.comments.alias("comments_b"),
        lift.alias("lift"),
    )


def _count_pairs(mentions: DataFrame) -> DataFrame:
    """Count the comments containing each pair of word ids, weighting each word set by ``count``."""
    itemsets = (
        mentions.groupBy("set_id", "count")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .groupBy("ids")
        .agg(F.sum("count").alias("count"))
    )
    return (
        itemsets.select("ids", "count", F.posexplode("ids").alias("index", "id_b"))
        .select(
            "id_b", "count", F.explode(F.slice("ids", 1, F.col("index"))).alias("id_a")
        )
        .groupBy("id_a", "id_b")
        .agg(F.sum("count").alias("together"))
    )
