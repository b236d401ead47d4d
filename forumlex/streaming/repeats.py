"""Deduplication of redelivered rows in a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires ``update`` mode.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas aggregation
    combines them map-side. A row is new if all its occurrences have the same batch timestamp. Spark
    checkpoints that timestamp, so a replayed batch produces the same rows.
    """
    timestamped_df = df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(df.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )
