"""A count-min sketch per year (Cormode and Muthukrishnan, 2005), stored as a table of counters.

Each token increments one counter in each sketch row. The minimum of a word's counters never
underestimates its true count. At this depth and width, it overestimates by more than 0.02% of the
year's tokens for fewer than one word in two thousand.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.operators.counting import explode_words
from forumlex.plans.joins import build_word_period_grid

DEPTH = 3
WIDTH = 2**16


def build_yearly_counters(comments: DataFrame) -> DataFrame:
    """Build a storable sketch of at most ``DEPTH * WIDTH`` (``counter``, ``count``) rows per year."""
    return (
        explode_words(comments, "year")
        .select("year", _explode_counter_indices())
        .groupBy("year", "counter")
        .count()
    )


def estimate_occurrences(counters: DataFrame, words: DataFrame) -> DataFrame:
    """Compute ``estimated_occurrences`` per ``word`` and year using only the sketch counters."""
    yearly_totals = counters.groupBy("year").agg(
        F.expr(f"sum(count) div {DEPTH}").alias("total_tokens")
    )
    probes = build_word_period_grid(words, yearly_totals).select(
        "*", _explode_counter_indices()
    )
    return (
        probes.join(counters, ["year", "counter"], "left")
        .groupBy("word", "year", "total_tokens")
        .agg(F.min(F.coalesce("count", F.lit(0))).alias("estimated_occurrences"))
        .select("word", "year", "estimated_occurrences", "total_tokens")
    )


def _explode_counter_indices() -> Column:
    buckets = [
        F.pmod(F.xxhash64(F.lit(row), "word"), F.lit(WIDTH)) for row in range(DEPTH)
    ]
    indices = [(row * WIDTH + bucket).cast("int") for row, bucket in enumerate(buckets)]
    return F.explode(F.array(*indices)).alias("counter")
