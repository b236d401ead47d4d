"""Comparison of two rankings, A and B, using the string values in their files.

Row order is ignored and duplicates count. Empty strings are treated as null, and equality is
null-safe. Both sides share one aggregation, so each is scanned once and duplicate rows are combined
before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.functions.numbers import is_close, parse_double, parse_int
from forumlex.functions.text import empty_as_null
from forumlex.schema import GROUP_KEYS, RANKING_COLUMNS

# Floating-point sums depend on summation order; smaller relative differences are rounding error.
FLOAT_TOLERANCE = 1e-9

_KEY_COLUMNS = (*GROUP_KEYS, "word")
_FLOAT_COLUMNS = ("avg_score", "relative_frequency")


def diff_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between A and B, with both counts."""
    row_counts = (
        _union_sides(a, b)
        .groupBy(*RANKING_COLUMNS)
        .agg(*_count_rows_per_side("copies"))
    )
    return row_counts.filter(F.col("copies_in_a") != F.col("copies_in_b"))


def compare_rankings(
    a: DataFrame, b: DataFrame, score_tolerance: float | None = None
) -> DataFrame:
    """Return one row with the ``only_in_a`` and ``only_in_b`` counts and an ``identical`` flag.

    With ``score_tolerance``, rows that differ only in ``avg_score`` match if all their scores are
    within that relative tolerance of each other.
    """
    delta = F.col("copies_in_a") - F.col("copies_in_b")
    unmatched = diff_rows(a, b).withColumns(
        {
            "only_in_a": F.greatest(delta, F.lit(0)),
            "only_in_b": F.greatest(-delta, F.lit(0)),
        }
    )
    if score_tolerance is not None:
        unmatched = _match_close_scores(unmatched, score_tolerance)
    totals = unmatched.agg(
        *(
            F.coalesce(F.sum(side), F.lit(0)).alias(side)
            for side in ("only_in_a", "only_in_b")
        )
    )
    return totals.withColumn("identical", F.col("only_in_a") + F.col("only_in_b") == 0)


def diff_words(
    a: DataFrame, b: DataFrame, tolerance: float = FLOAT_TOLERANCE
) -> DataFrame:
    """Return one row per year, subreddit and word that differs between A and B.

    ``status`` is ``only_a``, ``only_b``, ``repeated`` or ``changed``. For changed rows,
    ``changed_columns`` lists the columns that differ. Floats within ``tolerance`` count as equal.
    """
    value_columns = sorted(set(RANKING_COLUMNS) - set(_KEY_COLUMNS))
    paired = (
        _union_sides(a, b)
        .groupBy(*reversed(_KEY_COLUMNS))
        .agg(
            *_count_rows_per_side("rows"),
            F.any_value(F.when(F.col("in_a"), F.struct(*value_columns)), True).alias(
                "a"
            ),
            F.any_value(F.when(~F.col("in_a"), F.struct(*value_columns)), True).alias(
                "b"
            ),
        )
    )
    changes = F.concat_ws(
        ",", *(F.when(~_values_match(c, tolerance), c) for c in value_columns)
    )
    status = (
        F.when(F.col("rows_in_b") == 0, "only_a")
        .when(F.col("rows_in_a") == 0, "only_b")
        .when(F.col("rows_in_a") + F.col("rows_in_b") > 2, "repeated")
        .when(changes != "", "changed")
    )
    flagged = paired.withColumn("status", status).filter(F.isnotnull("status"))
    changed_columns = F.when(F.col("status") == "changed", changes).alias(
        "changed_columns"
    )
    return flagged.select(
        *_KEY_COLUMNS, "status", "rows_in_a", "rows_in_b", changed_columns
    )


def compute_list_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Compute the overlap between the two word lists of each group, regardless of their metrics.

    ``overlap`` is the Jaccard similarity of the word sets. ``moved_words`` counts shared words
    whose best parseable rank differs. Rows without a word are ignored.
    """
    in_a = F.col("in_a")
    rank = parse_int(F.col("rank"))
    rank_in_a = F.min(F.when(in_a, rank))
    rank_in_b = F.min(F.when(~in_a, rank))
    words = (
        _union_sides(a, b)
        .dropna(subset="word")
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.bool_or(in_a).alias("in_a"),
            F.bool_or(~in_a).alias("in_b"),
            rank_in_a.eqNullSafe(rank_in_b).alias("stayed"),
        )
    )
    in_both = in_a & F.col("in_b")
    return words.groupBy(*GROUP_KEYS).agg(
        F.count_if("in_a").alias("words_in_a"),
        F.count_if("in_b").alias("words_in_b"),
        F.count_if(in_both).alias("shared_words"),
        F.count_if(in_both & ~F.col("stayed")).alias("moved_words"),
        (F.count_if(in_both) / F.count("*")).alias("overlap"),
    )


def _union_sides(a: DataFrame, b: DataFrame) -> DataFrame:
    columns = [
        empty_as_null(F.col(name).cast("string")).alias(name)
        for name in RANKING_COLUMNS
    ]
    return a.select(*columns, F.lit(True).alias("in_a")).union(
        b.select(*columns, F.lit(False))
    )


def _count_rows_per_side(prefix: str) -> list[Column]:
    in_a = F.col("in_a")
    return [
        F.count_if(in_a).alias(f"{prefix}_in_a"),
        F.count_if(~in_a).alias(f"{prefix}_in_b"),
    ]


def _values_match(name: str, tolerance: float) -> Column:
    left, right = F.col("a")[name], F.col("b")[name]
    if name in _FLOAT_COLUMNS:
        return left.eqNullSafe(right) | is_close(
            parse_double(left), parse_double(right), tolerance
        )
    return left.eqNullSafe(right)


def _match_close_scores(unmatched: DataFrame, tolerance: float) -> DataFrame:
    score = F.coalesce(parse_double(F.col("avg_score")), F.lit(float("nan")))
    count_a = F.sum("only_in_a")
    count_b = F.sum("only_in_b")
    within_tolerance = is_close(F.min(score), F.max(score), tolerance)
    matched = F.when(within_tolerance, F.least(count_a, count_b)).otherwise(0)
    return unmatched.groupBy(
        *(name for name in RANKING_COLUMNS if name != "avg_score")
    ).agg(
        (count_a - matched).alias("only_in_a"), (count_b - matched).alias("only_in_b")
    )
