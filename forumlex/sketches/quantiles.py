"""Score percentiles from Spark's mergeable KLL sketch (Karnin, Lang and Liberty, 2016)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlex.functions.numbers import is_finite
from forumlex.plans.partitioning import salt_count

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# At this size, the rank error is below 0.04% of the year's comments with 99% confidence.
SKETCH_SIZE = 8192


def approx_score_quantiles(
    comments: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Estimate the percentiles of each year's finite scores. The sketch is non-deterministic.

    Each scan task builds one sketch per year. These are first merged by salt bucket, so that no
    single task has to merge a sketch from every scan task.
    """
    salt_bucket = F.spark_partition_id() % salt_count(comments.sparkSession)
    salted_scores = comments.filter(is_finite("score")).select(
        "year", "score", salt_bucket.alias("stripe")
    )
    partial_sketches = salted_scores.groupBy("year", "stripe").agg(
        F.count("*").alias("comments"),
        F.kll_sketch_agg_double("score", sketch_size).alias("sketch"),
    )
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch", sketch_size), probabilities
    )
    yearly_quantiles = partial_sketches.groupBy("year").agg(
        F.sum("comments").alias("comments"), quantiles.alias("scores")
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "scores"))
    exploded = yearly_quantiles.select(
        "year", "comments", by_percentile.alias("percentile", "score")
    )
    return exploded.select("year", "percentile", "comments", "score")
