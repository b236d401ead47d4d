"""Optimizer barrier that keeps expensive expressions from being evaluated repeatedly per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Like ``withColumns``, but downstream filters reuse the values instead of recomputing them.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    cannot do that with the output of a generator.
    """
    values = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    other_columns = (name for name in df.columns if name not in columns)
    column_order = dict.fromkeys([*df.columns, *columns])
    return df.select(*other_columns, F.inline(F.array(values))).select(*column_order)
