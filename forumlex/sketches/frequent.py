"""Frequent words from Spark's frequent-items sketch, a mergeable Misra-Gries summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlex.operators.counting import explode_words
from forumlex.plans.joins import lookup_join
from forumlex.plans.top_k import group_window, top_per_group
from forumlex.schema import DEFAULT_TOP_N, GROUP_KEYS
from forumlex.sources.scratch import materialize

# This many counters fill a 4096-slot hash table. The sketch never underestimates, and it
# overestimates by at most 3.5 / 4096 of all tokens, which is less than 0.1%.
COUNTERS = 3072


def frequent_words(
    comments: DataFrame, keys: Sequence[str], num_counters: int = COUNTERS
) -> DataFrame:
    """Return each group's exact ``total_tokens`` and a ``frequent`` array of items and counts.

    Each task holds and shuffles one sketch per group, regardless of vocabulary size. Supports
    streaming DataFrames.
    """
    sketch = F.call_function(
        "approx_top_k", F.col("word"), F.lit(num_counters), F.lit(num_counters)
    )
    grouped_tokens = explode_words(comments, *keys).groupBy(*reversed(keys))
    return grouped_tokens.agg(
        F.count("*").alias("total_tokens"), sketch.alias("frequent")
    )


def approx_top_words(
    comments: DataFrame, top_n: int = DEFAULT_TOP_N, num_counters: int = COUNTERS
) -> DataFrame:
    """Return each group's top words by ``estimated_occurrences``.

    For a large group with few heavy hitters, the sketch may return fewer than ``top_n`` words.
    All other counts are then below the sketch's error bound, so any word is acceptable: the result
    is padded with the group's alphabetically first words, each with an estimate of 1.
    """
    entries = F.transform(
        "frequent",
        lambda entry: F.struct((-entry["count"]).alias("rarity"), entry["item"]),
    )
    sketches = materialize(
        frequent_words(comments, GROUP_KEYS, num_counters).withColumn(
            "frequent", F.slice(F.sort_array(entries), 1, max(top_n, 0))
        ),
        "frequent-words",
    )
    covered_tokens = F.aggregate(
        "frequent.rarity", F.lit(0).cast("bigint"), lambda acc, x: acc - x
    )
    is_complete = (F.size("frequent") >= top_n) | (
        covered_tokens == F.col("total_tokens")
    )
    estimates = sketches.select("*", F.inline("frequent")).selectExpr(
        *GROUP_KEYS, "total_tokens", "item AS word", "-rarity AS estimate"
    )
    incomplete_groups = sketches.filter(~is_complete).select(
        *GROUP_KEYS, "total_tokens"
    )
    if not incomplete_groups.isEmpty():
        words = explode_words(
            lookup_join(comments, incomplete_groups, GROUP_KEYS),
            *incomplete_groups.columns
        )
        ranked_by_word = words.withColumn(
            "place", F.dense_rank().over(group_window(GROUP_KEYS, ["word"]))
        )
        padding = ranked_by_word.filter(F.col("place") <= top_n).select(
            *incomplete_groups.columns, "word", F.lit(1)
        )
        by_word = estimates.union(padding).groupBy(*incomplete_groups.columns, "word")
        estimates = by_word.agg(F.max("estimate").alias("estimate"))
    ranked = top_per_group(estimates, GROUP_KEYS, [F.desc("estimate"), "word"], top_n)
    estimate = F.col("estimate").alias("estimated_occurrences")
    return ranked.select(*GROUP_KEYS, "word", estimate, "total_tokens", "rank")
