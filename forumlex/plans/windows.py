"""Skew-resistant window functions for groups too large for one task.

``Window.partitionBy(group)`` sends a whole group to a single task. Each function here splits the
groups into slices, applies the window to one partial aggregate per slice, and joins the results
back on the group keys and slice. Group keys must not be null.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlex.plans.partitioning import salt
from forumlex.sources.scratch import materialize


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    of: DataFrame | None = None,
    **sums: Column | str,
) -> DataFrame:
    """Add a group total column for each entry in ``sums``.

    ``spread_by`` is the column to salt on and should vary within a group. If given, ``of`` is a
    superset of the rows to compute the totals from. Otherwise ``df`` is scanned twice, so
    materialize it first.
    """
    slice_id = salt(df.sparkSession, spread_by)
    source = df if of is None else of
    partial_aggs = source.groupBy(*keys, slice_id.alias("_slice")).agg(*_sums(sums))
    totals = partial_aggs.select(*keys, "_slice", *_group_sums(sums, keys))
    sliced = df.withColumn("_slice", slice_id)
    return sliced.join(totals, [*keys, "_slice"]).select(*df.columns, *sums)


def with_prefix_sum(
    df: DataFrame, keys: Sequence[str], order: str, value: str, slice_of: Column
) -> DataFrame:
    """Add the exclusive prefix sum (``sum_before``) and total (``group_sum``) of ``value`` per group.

    ``order`` must be unique within a group, and ``slice_of`` must be non-decreasing in ``order``.
    ``df`` is scanned twice, so materialize it first.
    """
    sliced = df.withColumn("_slice", slice_of)
    partial_aggs = sliced.groupBy(*keys, "_slice").agg(F.sum(value).alias("group_sum"))
    offsets = partial_aggs.select(
        *keys,
        "_slice",
        _exclusive_prefix_sum("group_sum", keys, "_slice").alias("_offset"),
        *_group_sums(["group_sum"], keys),
    )
    slice_prefix_sum = _exclusive_prefix_sum(value, [*keys, "_slice"], order)
    return sliced.join(offsets, [*keys, "_slice"]).select(
        *df.columns,
        (F.col("_offset") + slice_prefix_sum).alias("sum_before"),
        "group_sum",
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **sums: Column | str,
) -> DataFrame:
    """Add a 1-based row number within each group as ``rank``, and the group totals of ``sums``.

    The slices are the range partitions of a global sort, so they are balanced even on skewed data.
    """
    sorted_df = df.orderBy(*reversed(keys), *order)
    numbered = with_position(sorted_df, keys, F.spark_partition_id(), **sums)
    return numbered.withColumn("rank", F.col("position").cast("int")).drop("position")


def with_position(
    df: DataFrame, keys: Sequence[str], slice_of: Column, **sums: Column | str
) -> DataFrame:
    """Add a 1-based ``position`` within each group and the totals of ``sums`` to pre-sorted rows.

    A group's rows with equal ``slice_of`` must be contiguous within one partition. The rows are
    materialized first so that a task retry cannot number them differently.
    """
    helper_cols = {"_slice": slice_of, "_row": F.monotonically_increasing_id()}
    sliced = materialize(df.withColumns(helper_cols), "numbered")
    partial_aggs = sliced.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_row").alias("_first"), *_sums(sums)
    )
    offset = _exclusive_prefix_sum("_rows", keys, "_slice") - F.col("_first") + 1
    offsets = partial_aggs.select(
        *keys, "_slice", offset.alias("_offset"), *_group_sums(sums, keys)
    )
    position = (F.col("_row") + F.col("_offset")).alias("position")
    return sliced.join(offsets, [*keys, "_slice"]).select(*df.columns, *sums, position)


def _sums(sums: dict[str, Column | str]) -> list[Column]:
    return [F.sum(value).alias(name) for name, value in sums.items()]


def _group_sums(col_names: Iterable[str], keys: Sequence[str]) -> list[Column]:
    return [
        F.sum(name).over(Window.partitionBy(*keys)).alias(name) for name in col_names
    ]


def _exclusive_prefix_sum(value: str, keys: Sequence[str], order: str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(running_window) - F.col(value)
