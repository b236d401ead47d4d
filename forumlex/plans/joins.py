"""Skew-tolerant joins that make no assumptions about table size or key distribution."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.plans.partitioning import (
    broadcast_limit,
    cached,
    salt,
    salt_count,
    shuffle_partitions,
)
from forumlex.sources.scratch import materialize, stored_bytes

ROWS_PER_TILE = 1_000
_INDEXED_ROWS_PER_TILE = 10_000
_SALTS_PER_TASK = 8
# Lower bound on the estimated row size, regardless of compression.
_MIN_ROW_BYTES = 16


def fits_broadcast(materialized: DataFrame, max_bytes: int | None = None) -> bool:
    """Check a materialized table's size and row count against ``max_bytes`` or the session limit.

    Always returns False if broadcast joins are disabled for the session.
    """
    limit = broadcast_limit(materialized.sparkSession)
    if limit >= 0 and max_bytes is not None:
        limit = max_bytes
    return (
        stored_bytes(materialized) <= limit
        and materialized.count() * _MIN_ROW_BYTES <= limit
    )


def lookup_join(
    detail: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int | None = None,
) -> DataFrame:
    """Join ``detail``, with any number of rows per key, to a lookup table with one or a few.

    The lookup table is materialized and, if :func:`fits_broadcast` allows, broadcast so that
    ``detail`` is not shuffled. Otherwise an extra pass over ``detail`` finds the hot keys, which
    are salted, and their lookup rows are replicated for each salt. Identical rows get the same
    salt; adaptive query execution splits that partition if it is large.
    """
    return lookup_join_materialized(
        detail, materialize(lookup, "lookup"), keys, how, max_bytes
    )


def lookup_join_materialized(
    detail: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int | None = None,
) -> DataFrame:
    """Like :func:`lookup_join`, for a lookup table that is already materialized.

    ``detail`` may be a stream. Its hot keys are then unknown in advance, so all keys are salted.
    """
    keys = list(keys)
    if fits_broadcast(lookup, max_bytes):
        return detail.join(F.broadcast(lookup), keys, how)

    if detail.isStreaming:
        num_salts = F.lit(salt_count(detail.sparkSession))
        salted = detail.withColumn("_stripe", _row_salt(detail, num_salts))
        replicated = lookup.withColumn("_stripe", _explode_salts(num_salts))
    else:
        hot = _find_hot_keys(detail, keys)
        salted = _salt_hot_keys(detail, hot, keys)
        replicated = _replicate_hot_keys(lookup, hot, keys)
    return salted.join(replicated.hint("merge"), [*keys, "_stripe"], how).drop(
        "_stripe"
    )


@contextmanager
def repeated_lookups(
    detail: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the materialized ``detail`` table to successive lookup tables.

    ``detail`` is salted, repartitioned and cached once, so each join only shuffles the lookup side.
    """
    hot = _find_hot_keys(detail, [key])
    num_partitions = shuffle_partitions(detail.sparkSession)
    with cached(
        _salt_hot_keys(detail, hot, [key]).repartition(num_partitions, key, "_stripe")
    ) as salted:

        def join(lookup: DataFrame) -> DataFrame:
            replicated = _replicate_hot_keys(lookup, hot, [key]).hint("shuffle_hash")
            return salted.join(replicated, [key, "_stripe"]).drop("_stripe")

        yield join


def build_word_period_grid(words: DataFrame, periods: DataFrame) -> DataFrame:
    """Build the cross product of each listed ``word`` and each period, for a gap-free report.

    Every generated row appears in the report. Words are salted and periods are replicated for each
    salt, so neither side has to be broadcast or fit in a single task.
    """
    spark = words.sparkSession
    all_salts = _explode_salts(F.lit(salt_count(spark)))
    salted = words.withColumn("_slice", salt(spark, "word"))
    return salted.join(periods.withColumn("_slice", all_salts), "_slice").drop("_slice")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_rows: str,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Run a many-to-many join that distributes the matches for each hot key across tasks.

    ``key_rows`` names a column, present on both sides, with the row count for the key. Hot keys are
    salted on both sides, and each pair of salts forms its own tile. Rare keys have a single tile,
    so their rows are not replicated.
    """
    num_salts = F.ceil(F.col(key_rows) / rows_per_tile)
    salted_left = left.withColumn("_row", _row_salt(left, num_salts))
    salted_left = salted_left.withColumn("_column", _explode_salts(num_salts))
    salted_right = right.withColumn("_column", _row_salt(right, num_salts))
    salted_right = salted_right.withColumn("_row", _explode_salts(num_salts))
    # Spark's size estimates ignore exploded rows, so force a sort-merge join to avoid a broadcast.
    joined = salted_left.join(
        salted_right.hint("merge"), [*keys, key_rows, "_row", "_column"]
    )
    return joined.drop("_row", "_column")


def threshold_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    key_rows: str,
    measures: Sequence[str],
    condition: Column,
) -> DataFrame:
    """Join on ``key`` and ``condition``, pruning most non-matching pairs before they are generated.

    ``measures`` are the columns of ``right`` used in the condition. They must be non-negative, and
    the condition must be monotonic: increasing a measure never makes it false. Each key's rows are
    bucketed by their measures, with finer buckets for larger ``key_rows``. A left row is joined to
    a bucket only if the bucket's maximum measures satisfy the condition, so no match is lost.
    ``right`` is read twice, so pass a materialized table.
    """
    buckets_per_doubling = F.col(key_rows) ** 0.25 / 4
    bucket_indices = [
        (F.log2(name) * buckets_per_doubling).cast("int") for name in measures
    ]
    bucketed = right.withColumn("_cell", F.hash(*bucket_indices))
    bounds = bucketed.groupBy(key, "_cell").agg(
        *(F.max(name).alias(name) for name in measures)
    )
    candidates = lookup_join(left, bounds, [key]).filter(condition).drop(*measures)
    joined = tiled_join(
        candidates, bucketed, [key, "_cell"], key_rows, _INDEXED_ROWS_PER_TILE
    )
    return joined.filter(condition).drop("_cell")


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that need more than one salt, with their salt count in ``_stripes``.

    A budget of a few salts per shuffle partition is allocated in proportion to row count, which
    bounds the number of hot keys.
    """
    total_salts = _SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
    counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    num_salts = F.ceil(
        total_salts * (F.col("_rows") / counts.agg(F.sum("_rows")).scalar())
    )
    return materialize(
        counts.select(*keys, num_salts.alias("_stripes")).filter("_stripes > 1"), "hot"
    )


def _salt_hot_keys(
    detail: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    row_salt = _row_salt(detail, F.coalesce("_stripes", F.lit(1)))
    joined = detail.join(F.broadcast(hot_keys), keys, "left")
    return joined.withColumn("_stripe", row_salt).drop("_stripes")


def _replicate_hot_keys(
    lookup: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    joined = lookup.join(F.broadcast(hot_keys), keys, "left")
    replicated = joined.withColumn(
        "_stripe", _explode_salts(F.coalesce("_stripes", F.lit(1)))
    )
    return replicated.drop("_stripes")


def _row_salt(df: DataFrame, num_salts: Column) -> Column:
    hashable = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.pmod(F.xxhash64(*hashable), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))
