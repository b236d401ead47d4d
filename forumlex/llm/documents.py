"""Document table projections and join keys shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shuffling full texts is expensive, so broadcast lookup tables whose measured size is at most this.
BROADCAST_BYTES = 16 * 2**20
ROW_KEY = ["row_id", "row_hash"]


def null_as_empty(name: str) -> Column:
    """Replace nulls in column ``name`` with the empty string."""
    return F.coalesce(name, F.lit("")).alias(name)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs.select(F.col("doc_id").cast("long"), null_as_empty("text"))


def row_key() -> list[Column]:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    doc_id = F.col("doc_id").cast("long")
    content_hash = F.xxhash64(doc_id.isNull(), F.coalesce("text", F.lit("")))
    return [
        F.coalesce(doc_id, F.lit(0)).alias("row_id"),
        content_hash.alias("row_hash"),
    ]
