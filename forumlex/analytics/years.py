"""Helpers for year-over-year comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_previous_year(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return ``value_column`` and ``previous_<value_column>`` per year and key that has either.

    A missing value is null. ``df`` must have one row per year and key. This is equivalent to a
    full outer self-join, but uses a single aggregation so the input is scanned only once.
    """
    previous_column = f"previous_{value_column}"
    shifted = df.withColumn("shift", F.explode(F.lit([0, 1])))
    return (
        shifted.withColumn("year", F.try_add("year", "shift"))
        .filter(F.isnotnull("year"))
        .groupBy("year", *keys)
        .agg(
            F.max(F.when(F.col("shift") == 0, F.col(value_column))).alias(value_column),
            F.max(F.when(F.col("shift") == 1, F.col(value_column))).alias(
                previous_column
            ),
        )
    )
