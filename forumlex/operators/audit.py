"""Invariant checks for a saved ranking, to catch errors that comparing two runs would miss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlex.functions.numbers import is_finite, parse_double
from forumlex.operators.comparison import FLOAT_TOLERANCE
from forumlex.schema import GROUP_KEYS

# Sort order is checked within blocks of this many ranks, then across blocks, so that even the full
# ranking of a very large group is distributed across tasks.
RANK_BLOCK_SIZE = 4096

_INTEGER_COLUMNS = ("comments", "occurrences", "total_tokens", "rank")
_TEXT_COLUMNS = (*GROUP_KEYS, "avg_score", "word")


def audit_ranking(ranking: DataFrame, rank_block: int = RANK_BLOCK_SIZE) -> DataFrame:
    """Validate a ranking read as strings and return one row per group and ``problem``.

    ``group_rows`` is the group's row count. ``unreadable_row`` flags a missing value or an invalid
    number. The other problems apply only to readable rows: ``repeated_word``, ``bad_ranks`` (not 1
    to k), ``bad_order`` (ranks inconsistent with the counts), ``mixed_totals`` (totals that vary
    within a group) and ``bad_frequency``.
    """
    flagged = ranking.withColumn("readable", _is_readable())
    readable = flagged.filter("readable").withColumns(
        {name: F.col(name).try_cast("bigint") for name in ("occurrences", "rank")}
    )
    results = _check_rows(flagged)
    for check_result in (
        _check_duplicate_words(readable),
        _check_consistent_totals(readable),
        _check_ranks(readable, rank_block),
    ):
        results = results.unionByName(check_result, allowMissingColumns=True)

    check_names = [
        name for name in results.columns if name not in (*GROUP_KEYS, "group_rows")
    ]
    failures = F.array_compact(
        F.array(*(F.when(F.bool_or(name), name) for name in check_names))
    )
    groups = results.groupBy(*GROUP_KEYS).agg(
        failures.alias("all"), F.sum("group_rows").alias("group_rows")
    )
    return groups.select(*GROUP_KEYS, F.explode("all").alias("problem"), "group_rows")


def _is_readable() -> Column:
    readable = is_finite(parse_double(F.col("relative_frequency")))
    for name in _TEXT_COLUMNS:
        readable &= F.col(name) != ""
    for name in _INTEGER_COLUMNS:
        readable &= F.col(name).rlike(r"\A(?!0+\z)[0-9]{1,18}\z")
    return F.coalesce(readable, F.lit(False))


def _check_rows(df: DataFrame) -> DataFrame:
    count, total = (
        F.col(name).try_cast("bigint") for name in ("occurrences", "total_tokens")
    )
    ratio = F.try_divide(count, total)
    mismatch = (
        F.abs(parse_double(F.col("relative_frequency")) - ratio)
        > FLOAT_TOLERANCE * ratio
    )
    return df.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("group_rows"),
        F.bool_or(~F.col("readable")).alias("unreadable_row"),
        F.bool_or(F.col("readable") & mismatch).alias("bad_frequency"),
    )


def _check_duplicate_words(df: DataFrame) -> DataFrame:
    words = df.groupBy(*GROUP_KEYS, "word").agg(
        (F.count("*") > 1).alias("repeated_word")
    )
    return words.filter("repeated_word").drop("word")


def _check_consistent_totals(df: DataFrame) -> DataFrame:
    distinct_totals = df.select(
        *GROUP_KEYS, "comments", "avg_score", "total_tokens"
    ).distinct()
    return distinct_totals.groupBy(*GROUP_KEYS).agg(
        (F.count("*") > 1).alias("mixed_totals")
    )


def _check_ranks(df: DataFrame, rank_block: int) -> DataFrame:
    """Validate ranks by aggregating per rank, block and group, checking order at each boundary."""
    sort_key = F.struct((-F.col("occurrences")).alias("rarity"), "word")
    ranks = df.groupBy(*reversed(GROUP_KEYS), "rank").agg(
        F.min(sort_key).alias("best"),
        F.max(sort_key).alias("worst"),
        F.count("*").alias("rows"),
        F.lit(1).alias("ranks"),
        F.lit(False).alias("bad_order"),
    )
    with_block = ranks.withColumn("block", F.col("rank") - F.col("rank") % rank_block)
    groups = _merge_spans(_merge_spans(with_block, (*GROUP_KEYS, "block")), GROUP_KEYS)
    is_consecutive = (F.col("ranks") == F.col("rows")) & (
        F.col("rank") == F.col("rows")
    )
    return groups.select(*GROUP_KEYS, "bad_order", (~is_consecutive).alias("bad_ranks"))


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    previous_worst = F.lag("worst").over(Window.partitionBy(*keys).orderBy("rank"))
    checked = spans.withColumn(
        "bad_order", F.col("bad_order") | (previous_worst > F.col("best"))
    )
    return checked.groupBy(*keys).agg(
        F.max("rank").alias("rank"),
        F.min("best").alias("best"),
        F.max("worst").alias("worst"),
        F.sum("rows").alias("rows"),
        F.sum("ranks").alias("ranks"),
        F.bool_or("bad_order").alias("bad_order"),
    )
