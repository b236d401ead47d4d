"""Keyword reports that measure word importance beyond raw frequency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.functions.numbers import is_finite
from forumlex.functions.text import empty_as_null, trim
from forumlex.functions.tokenizer import DEFAULT_TOKENIZER, Tokenizer
from forumlex.operators.cleaning import with_tokens
from forumlex.operators.counting import count_words, explode_words
from forumlex.operators.ranking import frequency_order
from forumlex.plans.joins import lookup_join
from forumlex.plans.partitioning import in_portions
from forumlex.plans.top_k import first_per_group, top_per_group
from forumlex.plans.windows import with_group_totals
from forumlex.schema import DEFAULT_TOP_N, GROUP_KEYS
from forumlex.sources.scratch import materialize

# Chi-squared critical value for one degree of freedom at p = 0.0001.
SIGNIFICANT_LOG_LIKELIHOOD = 15.13


def distinctive_words(comments: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each group's top words by TF-IDF, treating that year's subreddits as the documents."""
    counts = materialize(count_words(comments), "counts")
    year_totals = counts.groupBy("year").agg(
        F.count_distinct("subreddit").alias("subreddits")
    )
    doc_frequencies = (
        counts.groupBy("year", "word")
        .agg(F.count("*").alias("subreddits_using"))
        .join(year_totals, "year")
        .filter(F.col("subreddits_using") < F.col("subreddits"))
    )
    with_totals = with_group_totals(
        counts, GROUP_KEYS, "word", total_tokens="occurrences"
    )
    idf = F.log(F.col("subreddits") / F.col("subreddits_using"))
    tf_idf = F.col("occurrences") / F.col("total_tokens") * idf
    weighted = lookup_join(with_totals, doc_frequencies, ["year", "word"]).select(
        *GROUP_KEYS, "word", "occurrences", "subreddits_using", tf_idf.alias("weight")
    )
    return top_per_group(
        weighted, GROUP_KEYS, [F.round("weight", 12).desc(), "word"], top_n
    )


def overused_words(
    comments: DataFrame,
    min_occurrences: int = 5,
    min_log_likelihood: float = SIGNIFICANT_LOG_LIKELIHOOD,
) -> DataFrame:
    """Find words a group uses more than that year's other subreddits, by a log-likelihood test."""
    counts = materialize(count_words(comments), "counts")
    year_totals = counts.groupBy("year").agg(F.sum("occurrences").alias("year_tokens"))
    year_word_counts = (
        counts.groupBy("year", "word")
        .agg(F.sum("occurrences").alias("year_occurrences"))
        .filter(F.col("year_occurrences") >= min_occurrences)
        .join(year_totals, "year")
    )
    candidates = with_group_totals(
        counts.filter(F.col("occurrences") >= min_occurrences),
        GROUP_KEYS,
        "word",
        of=counts,
        group_tokens="occurrences",
    )
    group_count = F.col("occurrences")
    group_tokens = F.col("group_tokens")
    reference_count = F.col("year_occurrences") - group_count
    reference_tokens = F.col("year_tokens") - group_tokens
    pooled_rate = F.col("year_occurrences") / F.col("year_tokens")
    log_likelihood = 2 * (
        _log_likelihood_term(group_count, group_tokens * pooled_rate)
        + _log_likelihood_term(reference_count, reference_tokens * pooled_rate)
    )
    return (
        lookup_join(candidates, year_word_counts, ["year", "word"])
        .filter(
            group_count / group_tokens > F.try_divide(reference_count, reference_tokens)
        )
        .withColumns(
            {"occurrences_elsewhere": reference_count, "log_likelihood": log_likelihood}
        )
        .filter(F.col("log_likelihood") >= min_log_likelihood)
        .select(
            *GROUP_KEYS,
            "word",
            "occurrences",
            "occurrences_elsewhere",
            "log_likelihood"
        )
    )


def top_words_by_reach(comments: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each group's top words by distinct authors, then comments, ignoring repeated uses."""
    order = [F.desc("authors"), F.desc("word_comments"), "word"]
    with in_portions(comments) as partitioned:
        return materialize(
            top_per_group(_aggregate_word_reach(partitioned), GROUP_KEYS, order, top_n),
            "leaders",
        )


def _aggregate_word_reach(comments: DataFrame) -> DataFrame:
    author = empty_as_null(trim("author")).alias("author")
    # Sorting makes duplicate tokens adjacent, so first occurrences are found without a shuffle.
    sorted_tokens = comments.select(
        *GROUP_KEYS, author, F.sort_array("tokens").alias("tokens")
    )
    is_first_occurrence = ~F.col("word").eqNullSafe(F.get("tokens", F.col("index") - 1))
    by_author = (
        sorted_tokens.select("*", F.posexplode("tokens").alias("index", "word"))
        .groupBy(*GROUP_KEYS, "word", "author")
        .agg(
            F.count_if(is_first_occurrence).alias("word_comments"),
            F.count("*").alias("occurrences"),
        )
    )
    return by_author.groupBy(*GROUP_KEYS, "word").agg(
        F.count("author").alias("authors"),
        F.sum("word_comments").alias("word_comments"),
        F.sum("occurrences").alias("occurrences"),
    )


def word_home_subreddits(comments: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each word's top subreddits by occurrences across all years."""
    counts = materialize(count_words(comments, ["subreddit"]), "counts")
    top_subreddits = top_per_group(
        counts, ["word"], [F.desc("occurrences"), "subreddit"], top_n
    )
    word_totals = counts.groupBy("word").agg(F.sum("occurrences").alias("everywhere"))
    with_totals = with_group_totals(
        top_subreddits.join(word_totals, "word"),
        ["subreddit"],
        "word",
        of=counts,
        tokens="occurrences",
    )
    return with_totals.select(
        "word",
        "subreddit",
        "occurrences",
        (F.col("occurrences") / F.col("everywhere")).alias("share_of_word"),
        (F.col("occurrences") / F.col("tokens")).alias("relative_frequency"),
        "rank",
    )


def top_word_examples(
    valid_comments: DataFrame,
    top_n: int = DEFAULT_TOP_N,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Return each top word with the highest-scoring valid comment in its group that contains it.

    The counting pass also records each word's maximum score, so bodies are not shuffled with the
    tokens. A second pass tokenizes only the comments that match one of their group's maxima.
    """
    finite_score = F.when(is_finite("score"), F.col("score")).alias("score")
    counts = (
        explode_words(
            with_tokens(valid_comments, "body", tokenizer), *GROUP_KEYS, finite_score
        )
        .groupBy(*GROUP_KEYS, "word")
        .agg(F.count("*").alias("occurrences"), F.max("score").alias("score"))
    )
    top_words = materialize(
        top_per_group(counts, GROUP_KEYS, frequency_order(), top_n), "leaders"
    )
    words_by_score = top_words.groupBy(*GROUP_KEYS, "score").agg(
        F.collect_list("word").alias("wanted")
    )
    matches = with_tokens(
        lookup_join(valid_comments, words_by_score, [*GROUP_KEYS, "score"]),
        "body",
        tokenizer,
    ).select(
        *GROUP_KEYS,
        F.explode(F.array_intersect("tokens", "wanted")).alias("word"),
        "comment_id",
        "body"
    )
    examples = first_per_group(matches, [*GROUP_KEYS, "word"], ["comment_id", "body"])
    return top_words.join(examples, [*GROUP_KEYS, "word"], "left").select(
        *GROUP_KEYS, "word", "rank", "comment_id", "score", "body"
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(
        observed > 0, observed * F.log(F.try_divide(observed, expected))
    ).otherwise(0.0)
