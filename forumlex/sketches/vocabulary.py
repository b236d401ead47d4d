"""Vocabulary sizes from HyperLogLog sketches, which can be merged without double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlex.operators.counting import explode_words
from forumlex.operators.ranking import rollup_level
from forumlex.schema import GROUP_KEYS

# 2^13 registers: at most 8 KB per sketch, and a standard error of about 1.1%.
PRECISION_BITS = 13


def vocabulary_sketches(
    comments: DataFrame, precision_bits: int = PRECISION_BITS
) -> DataFrame:
    """Return one row per group with its exact ``total_tokens`` and a storable HLL ``sketch``."""
    grouped_tokens = explode_words(comments, *GROUP_KEYS).groupBy(*reversed(GROUP_KEYS))
    sketch = F.hll_sketch_agg("word", precision_bits)
    return grouped_tokens.agg(
        F.count("*").alias("total_tokens"), sketch.alias("sketch")
    )


def vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Compute ``estimated_words`` at each ``level``: group, year, subreddit and overall."""
    cubed = sketches.cube(*reversed(GROUP_KEYS)).agg(
        F.sum("total_tokens").alias("total_tokens"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimated_words"),
    )
    return cubed.select(
        rollup_level().alias("level"), *GROUP_KEYS, "total_tokens", "estimated_words"
    )
