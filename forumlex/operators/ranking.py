"""Word frequency rankings per group of comments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.functions.numbers import is_finite
from forumlex.functions.text import trim
from forumlex.functions.tokenizer import DEFAULT_TOKENIZER, Tokenizer
from forumlex.operators.cleaning import with_tokens
from forumlex.operators.counting import (
    comment_stats,
    group_activity,
    aggregate_ranking_counts,
    aggregate_word_counts,
    count_tokens,
    count_words,
)
from forumlex.plans.top_k import group_window, top_per_group
from forumlex.plans.windows import with_rank
from forumlex.schema import DEFAULT_TOP_N, GROUP_KEYS

_WORD_COLUMNS = ("word", "occurrences", "total_tokens", "relative_frequency", "rank")


def frequency_order() -> list[Column]:
    """Return the sort order for all rankings: most frequent first, ties broken alphabetically."""
    return [F.desc("occurrences"), F.asc_nulls_first("word")]


def relative_frequency() -> Column:
    """Return a word's occurrences as a fraction of its group's total tokens."""
    return F.col("occurrences") / F.col("total_tokens")


def top_words(
    comments: DataFrame, top_n: int = DEFAULT_TOP_N, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Return each group's ``top_n`` words, with its comment count, mean score and token total.

    Expects kept comments. The input is scanned once, and the plan has two shuffles and no join.
    """
    return ranking_from_counts(aggregate_ranking_counts(comments, keys), top_n, keys)


def top_words_rank_first(
    comments: DataFrame, top_n: int = DEFAULT_TOP_N, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Compute :func:`top_words` in two passes: one to rank words, one for group statistics."""
    ranked = top_per_group(count_words(comments, keys), keys, frequency_order(), top_n)
    return _format_ranking(
        ranked.join(group_activity(comments, keys), list(keys)), keys
    )


def top_words_three_scan(
    comments: DataFrame, top_n: int = DEFAULT_TOP_N, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Compute :func:`top_words` in three scans: word counts, token totals and statistics."""
    ranked = top_per_group(count_words(comments, keys), keys, frequency_order(), top_n)
    with_totals = ranked.join(count_tokens(comments, keys), list(keys))
    return _format_ranking(
        with_totals.join(comment_stats(comments, keys), list(keys)), keys
    )


STRATEGIES = {
    "one_pass": top_words,
    "rank_first": top_words_rank_first,
    "three_scan": top_words_three_scan,
}


def top_counts_with_totals_row(
    counts: DataFrame, top_n: int, keys: Sequence[str]
) -> DataFrame:
    """Return each group's totals row, at ``rank`` 1, and its ``top_n`` words.

    No word count exceeds its group's token total, so the totals row sorts first and is always kept.
    """
    return top_per_group(counts, keys, frequency_order(), top_n + 1)


def top_words_from_counts(
    counts: DataFrame, top_n: int, keys: Sequence[str]
) -> DataFrame:
    """Select each group's ``top_n`` words and attach the values from its totals row."""
    measures = [
        name for name in counts.columns if name not in (*keys, "word", "occurrences")
    ]
    window = group_window(keys, frequency_order())
    ranked = top_counts_with_totals_row(counts, top_n, keys).withColumns(
        {
            **{name: F.first(name).over(window) for name in measures},
            "total_tokens": F.first("occurrences").over(window),
            "rank": F.col("rank") - 1,
        }
    )
    words = ranked.filter(F.col("rank") > 0).withColumn(
        "relative_frequency", relative_frequency()
    )
    return words.select(*keys, *measures, *_WORD_COLUMNS)


def ranking_from_counts(
    counts: DataFrame, top_n: int, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Build the ranking from word counts with the ``comments`` and ``score_sum`` measures."""
    mean = F.col("score_sum") / F.col("comments")
    return _format_ranking(
        top_words_from_counts(counts, top_n, keys).withColumn("avg_score", mean), keys
    )


def clean_group_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim string grouping keys and drop rows where any key is null or empty."""
    for key in keys:
        df = df.withColumn(key, trim(key)).filter(F.col(key) != "")
    return df


def top_words_of_texts(
    df: DataFrame,
    keys: Sequence[str],
    text: str,
    top_n: int = DEFAULT_TOP_N,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Rank words in any table of unscored texts; ``documents`` counts the texts with tokens."""
    documents = with_tokens(clean_group_keys(df, keys), text, tokenizer)
    return top_words_from_counts(
        aggregate_word_counts(documents, keys, documents=F.lit(1)), top_n, keys
    )


def top_words_rollup(comments: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank words per year, per subreddit and overall, labeling each row with its ``level``.

    A word can be in the overall top N without being in any group's, so the rollup uses the full
    word counts. ``avg_score`` only includes finite scores, since a single NaN would propagate to
    the higher rollup levels.
    """
    finite_score = F.when(is_finite("score"), F.col("score"))
    measures = {
        "comments": F.lit(1),
        "scored": finite_score.isNotNull().cast("int"),
        "score_sum": finite_score,
    }
    rollup_counts = (
        aggregate_word_counts(comments, GROUP_KEYS, **measures)
        .groupingSets(
            [["year", "word"], ["subreddit", "word"], ["word"]], *GROUP_KEYS, "word"
        )
        .agg(*(F.sum(name).alias(name) for name in ("occurrences", *measures)))
    )
    ranked = top_words_from_counts(rollup_counts, top_n, GROUP_KEYS).withColumns(
        {"level": rollup_level(), "avg_score": F.try_divide("score_sum", "scored")}
    )
    return _format_ranking(ranked, ("level", *GROUP_KEYS))


def rollup_level() -> Column:
    """Derive a row's rollup level from its non-null keys: group, year, subreddit or all."""
    has_year = F.isnotnull("year")
    has_subreddit = F.isnotnull("subreddit")
    return (
        F.when(has_year & has_subreddit, "group")
        .when(has_year, "year")
        .when(has_subreddit, "subreddit")
        .otherwise("all")
    )


def word_frequencies(
    comments: DataFrame, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Rank the full vocabulary of each group, with no top-N limit."""
    counts = count_words(comments, keys)
    ranked = with_rank(counts, keys, frequency_order(), total_tokens="occurrences")
    with_frequency = ranked.withColumn("relative_frequency", relative_frequency())
    return with_frequency.select(*keys, *_WORD_COLUMNS)


def _format_ranking(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    with_frequency = ranked.withColumn("relative_frequency", relative_frequency())
    return with_frequency.select(*keys, "comments", "avg_score", *_WORD_COLUMNS)
