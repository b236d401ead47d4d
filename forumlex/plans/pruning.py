"""Join key predicate pushdown for data skipping in sorted Parquet files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Writer options for tables that are read by key: a page is the smallest unit a scan can skip.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "parquet.dictionary.page.size": "16384",
}
_MAX_IN_LIST_VALUES = 128


def prune_by_keys(
    df: DataFrame, keys_df: DataFrame, predicate: Column | None = None
) -> DataFrame:
    """Filter ``df`` with a pushdown predicate that keeps at least the rows matching ``keys_df``.

    To prune several tables by the same keys, build ``predicate`` once with
    :func:`build_key_predicate`.
    """
    return df.filter(build_key_predicate(keys_df) if predicate is None else predicate)


def build_key_predicate(keys_df: DataFrame) -> Column:
    """Build a predicate matching low-cardinality key columns by value and the rest by range."""
    agg_funcs = (F.min, F.max, F.approx_count_distinct)
    stats = keys_df.agg(
        *(F.struct(*(func(name) for func in agg_funcs)) for name in keys_df.columns)
    ).first()
    predicate, in_list_cols = F.lit(True), []
    for name, (min_value, max_value, distinct_count) in zip(keys_df.columns, stats):
        predicate &= F.col(name).between(min_value, max_value)
        if min_value != max_value and distinct_count <= _MAX_IN_LIST_VALUES:
            in_list_cols.append(name)
    if in_list_cols:
        for name, values in zip(
            in_list_cols, keys_df.agg(*map(F.collect_set, in_list_cols)).first()
        ):
            predicate &= _equals_any(name, values)
    return predicate


def _equals_any(col_name: str, values: list) -> Column:
    # Parquet pushdown widens a long IN list to a range, but skips pages for each term of an OR.
    if len(values) == 1:
        return F.col(col_name) == values[0]
    return _equals_any(col_name, values[::2]) | _equals_any(col_name, values[1::2])
