"""Read text files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.plans.windows import with_position


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` as ``file_name``, ``line_no`` (1-based) and ``line``.

    Large files are split across tasks, so line numbers use cumulative line counts across splits.
    """
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
    numbered_df = with_position(lines_df, ["file_name"], F.col("block"))
    return numbered_df.select("file_name", F.col("position").alias("line_no"), "line")
