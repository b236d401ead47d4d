"""Maintain top-N word lists from count deltas without scanning the full vocabulary.

Each group's shortlist is one row. ``words`` holds the top N plus extra candidates, in rank order
with exact counts, and ``ceiling`` is an upper bound on any other word's count. As long as at least
N candidates exceed that bound, the top words are among them, so large groups rarely need a rebuild.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.operators.ranking import frequency_order
from forumlex.plans.top_k import top_per_group
from forumlex.schema import GROUP_KEYS

SCHEMA = "words array<struct<word: string, occurrences: bigint>>, ceiling bigint"

EXTRA_CANDIDATES = 90


def build_shortlists(
    counts: DataFrame, top_n: int, runners_up: int = EXTRA_CANDIDATES
) -> DataFrame:
    """Build a shortlist for each group from its complete word counts."""
    candidates = top_per_group(
        counts, GROUP_KEYS, frequency_order(), top_n + runners_up
    )
    shortlists = candidates.groupBy(*GROUP_KEYS).agg(
        _collect_sorted_words(F.lit(True)).alias("words"),
        F.min("occurrences").alias("ceiling"),
    )

    def should_retain(entry: Column, index: Column) -> Column:
        return (index < top_n) | (entry.occurrences > F.col("ceiling"))

    return shortlists.withColumn("words", F.filter("words", should_retain))


def update_shortlists(
    shortlists: DataFrame, deltas: DataFrame, top_n: int
) -> DataFrame:
    """Apply word count ``deltas``, marking a shortlist ``settled`` if its top N is provably exact."""
    candidates = shortlists.select(*GROUP_KEYS, "ceiling", F.inline("words"))
    merged_counts = (
        candidates.unionByName(
            deltas.select(*GROUP_KEYS, "word", "occurrences"), allowMissingColumns=True
        )
        .groupBy(*GROUP_KEYS, "word")
        .agg(
            F.sum("occurrences").alias("occurrences"), F.max("ceiling").alias("ceiling")
        )
    )
    # Only deltas are known for non-candidates, so raise the upper bound by their largest increase.
    is_candidate = F.isnotnull("ceiling")
    count = F.col("occurrences")
    max_increase = F.max(F.when(is_candidate, 0).otherwise(count))
    updated = merged_counts.groupBy(*GROUP_KEYS).agg(
        _collect_sorted_words(is_candidate & (count > 0)).alias("words"),
        (F.max("ceiling") + max_increase).alias("ceiling"),
    )
    top_n_exceeds_bound = F.get("words", top_n - 1).occurrences > F.col("ceiling")
    return updated.withColumn("settled", F.coalesce(top_n_exceeds_bound, F.lit(False)))


def explode_top_words(shortlists: DataFrame, top_n: int) -> DataFrame:
    """Explode shortlists to one row per top word, adding ``word``, ``occurrences`` and ``rank``."""
    top_words = F.posexplode(F.slice("words", 1, max(top_n, 0))).alias("index", "entry")
    return shortlists.select("*", top_words).select(
        "*", "entry.*", (F.col("index") + 1).alias("rank")
    )


def _collect_sorted_words(condition: Column) -> Column:
    sort_key = F.struct((-F.col("occurrences")).alias("rarity"), "word")
    return F.transform(
        F.sort_array(F.collect_list(F.when(condition, sort_key))),
        lambda entry: F.struct(
            entry.word.alias("word"), (-entry.rarity).alias("occurrences")
        ),
    )
