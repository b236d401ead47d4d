"""Load historical data and subsequent daily deliveries into a table, one batch at a time."""

from collections.abc import Iterator
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_BATCH = 0


class IncrementalTable(Protocol):
    """A persisted result that applies each numbered batch of raw comments at most once."""

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply a batch or resume a partially applied one. A completed batch is a no-op."""

    def read(self) -> DataFrame:
        """Return the current result."""


def catch_up(
    target: IncrementalTable, history: DataFrame, updates: DataFrame
) -> DataFrame:
    """Apply pending batches to ``target`` and return its contents. Safe to rerun if interrupted.

    Each daily delivery is applied once, so it must be complete when it first appears in ``updates``.
    """
    target.apply(HISTORY_BATCH, as_delivery(history))
    for batch_id, batch_df in iter_daily_batches(updates):
        target.apply(batch_id, batch_df)
    return target.read()


def as_delivery(history: DataFrame) -> DataFrame:
    """Add a null ``delivered_on`` so that historical rows sort before every delivery."""
    return history.withColumn("delivered_on", F.lit(None).cast("date"))


def iter_daily_batches(updates: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each day's batch ID (e.g. 20240108) and rows in chronological order."""
    for (day,) in sorted(updates.select("delivered_on").distinct().collect()):
        yield int(f"{day:%Y%m%d}"), updates.filter(F.col("delivered_on") == day)
