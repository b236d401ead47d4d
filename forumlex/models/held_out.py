"""Hold out comments from training for model evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_OUT_MODULUS = 5


def split_held_out(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training and held-out sets by id, so all versions of a comment share a split."""
    is_held_out = F.col("comment_id") % HELD_OUT_MODULUS == 0
    return comments.filter(~is_held_out), comments.filter(is_held_out)
