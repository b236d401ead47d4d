"""Size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame


def sample_bottom_k(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest 64-bit ``hash_col``, in ascending order.

    With a plain limit, every task could send ``max_rows`` rows to a single partition. Prefiltering
    on the hash cuts the shuffle to about twice the sample size.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(hash_col / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_col)
        .limit(max_rows)
    )
