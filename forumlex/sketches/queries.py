"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forumlex.corpus import read_kept, read_untokenized
from forumlex.sketches import count_min, frequent, quantiles, vocabulary
from forumlex.sources.scratch import materialize
from forumlex.sources.tables import read_word_list


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-exact top words per year and subreddit without counting the whole vocabulary."""
    return frequent.approx_top_words(read_kept(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct words per group, year, subreddit and overall from per-group sketches."""
    sketches = vocabulary.vocabulary_sketches(read_kept(spark, data_dir))
    return vocabulary.vocabulary_sizes(materialize(sketches, "vocabulary-sketches"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per year without sorting the scores."""
    return quantiles.approx_score_quantiles(read_untokenized(spark, data_dir))


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly counts of watchlist words from a count-min sketch built over all words."""
    counters = materialize(
        count_min.build_yearly_counters(read_kept(spark, data_dir)), "counters"
    )
    return count_min.estimate_occurrences(
        counters, read_word_list(spark, data_dir, "watch")
    )
