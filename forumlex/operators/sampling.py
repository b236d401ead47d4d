"""Deterministic sampling of the raw input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**32


def sample_comments(
    raw: DataFrame, fraction: float, seed: int, key: str = "comment_id"
) -> DataFrame:
    """Sample a ``fraction`` of the comments and return all of their rows.

    Selection is based on a hash of the seed and the ID, so all versions of a comment stay together
    and the choice is unaffected by row order, file layout or additional rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("bigint"), F.col(key).cast("string")),
        F.lit(_HASH_BUCKETS),
    )
    return raw.filter(bucket < fraction * _HASH_BUCKETS)
