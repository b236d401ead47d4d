"""Parquet tables with exactly-once writes of sequentially numbered batches.

Each batch is written to its own partition and is committed once its marker file exists. Updates
therefore write only changed rows, partial writes are invisible, and replayed batches are skipped.
Batches are periodically compacted into a snapshot to keep reads cheap. Partitions older than the
last two snapshots are no longer read; deleting their data is left to the storage owner.
Files are sorted by key so that key lookups can skip unrelated Parquet pages.

A table supports one writer at a time, and batch IDs must be increasing.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumlex.plans.pruning import SMALL_PAGE_OPTIONS, prune_by_keys
from forumlex.sources import paths

SNAPSHOT_EVERY = 16

_COMMIT_MARKER = "_COMMITTED"


class BatchTable:
    """An append-only table with idempotent batch writes."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._batches = self._committed("change")

    def holds(self, batch_id: int) -> bool:
        """Return whether the given batch has been committed."""
        return batch_id in self._batches

    def is_new(self) -> bool:
        """Return whether the table has no committed batches."""
        return not self._batches

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch_id``, unless that batch is already committed."""
        if self.holds(batch_id):
            return
        if self._batches and batch_id < self._batches[-1]:
            raise ValueError(
                f"batch {batch_id} is older than {self._batches[-1]} in {self.path}"
            )
        self._commit(self._folder("change", batch_id), df)
        self._batches.append(batch_id)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._scan(
            [self._folder("change", batch_id) for batch_id in self._batches]
        ).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan([self._folder("change", batch_id)]).drop("batch")

    def _commit(self, folder: str, df: DataFrame) -> None:
        df.select(*self.columns).write.mode("overwrite").options(
            **SMALL_PAGE_OPTIONS
        ).parquet(folder)
        paths.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, kind string, batch bigint")
        if folders:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*folders).drop("kind")

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/kind={kind}/batch={batch_id}"

    def _committed(self, kind: str) -> list[int]:
        parent = f"{self.path}/kind={kind}"
        return sorted(
            int(name.removeprefix("batch="))
            for name in paths.list_folder(self.spark, parent)
            if paths.exists(self.spark, f"{parent}/{name}/{_COMMIT_MARKER}")
        )


class MergeOnReadTable(BatchTable, ABC):
    """A table that stores batches of changes and merges them by key at read time.

    Rows matching the ``apart`` predicate are clustered so they can be read without the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_EVERY,
        apart: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._order = self.keys if apart is None else [apart, *self.keys]
        self._snapshots = self._committed("snapshot")

    def write(self, batch_id: int, df: DataFrame) -> None:
        super().write(batch_id, df)
        if len(self._folders_before(math.inf)) > self.snapshot_every:
            latest_batch_id = self._batches[-1]
            self._commit(
                self._folder("snapshot", latest_batch_id), self._fold(None, math.inf)
            )
            self._snapshots.append(latest_batch_id)

    def read(
        self,
        only: DataFrame | None = None,
        before: float = math.inf,
        bounds: Column | None = None,
    ) -> DataFrame:
        """Read the current contents, or the contents prior to batch ``before``.

        ``only`` holds values of a subset of the key columns; non-matching rows are dropped before
        merging. Pass precomputed ``bounds`` for those values to avoid the scans that compute them.
        """
        return self._fold(only, before, bounds)

    def read_unfolded(
        self,
        only: DataFrame | None = None,
        before: float = math.inf,
        bounds: Column | None = None,
    ) -> DataFrame:
        """Read the rows that :meth:`read` would merge, including their ``batch`` column."""
        df = self._scan(self._folders_before(before))
        if only is None or not self._folders_before(before):
            return df
        return prune_by_keys(df, only, bounds).join(only, only.columns, "left_semi")

    def _commit(self, folder: str, df: DataFrame) -> None:
        super()._commit(folder, df.sortWithinPartitions(*self._order))

    @abstractmethod
    def _combine(self, changes_df: DataFrame) -> DataFrame:
        """Merge changes from multiple batches into the equivalent of a single batch."""

    @abstractmethod
    def _is_live(self) -> Column:
        """Return a predicate matching the merged rows that are visible to readers."""

    def _fold(
        self, only: DataFrame | None, before: float, bounds: Column | None = None
    ) -> DataFrame:
        df = self.read_unfolded(only, before, bounds)
        if len(self._folders_before(before)) > 1:
            df = self._combine(df)
        return df.filter(self._is_live()).select(*self.columns)

    def _folders_before(self, before: float) -> list[str]:
        snapshot_id = max(
            (batch_id for batch_id in self._snapshots if batch_id < before), default=-1
        )
        snapshot_folders = (
            [self._folder("snapshot", snapshot_id)] if snapshot_id >= 0 else []
        )
        change_ids = [
            batch_id for batch_id in self._batches if snapshot_id < batch_id < before
        ]
        return snapshot_folders + [
            self._folder("change", batch_id) for batch_id in change_ids
        ]


class CountTable(MergeOnReadTable):
    """A table of counts by key. Each batch has one row of positive or negative deltas per key."""

    def _combine(self, changes_df: DataFrame) -> DataFrame:
        # Repartition by the full key: partitioning inherited from a partial-key join may be skewed.
        grouped = changes_df.repartition(*self.keys).groupBy(*self.keys)
        return grouped.agg(*(F.sum(name).alias(name) for name in self._counts))

    def _is_live(self) -> Column:
        return F.expr(" OR ".join(f"{name} != 0" for name in self._counts))

    @property
    def _counts(self) -> list[str]:
        return [name for name in self.columns if name not in self.keys]


class KeyedTable(MergeOnReadTable):
    """A table with a few rows per key. Each batch replaces all rows for the keys it contains."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, f"{schema}, cleared boolean", keys, **options)

    def write(
        self, batch_id: int, df: DataFrame, clear: DataFrame | None = None
    ) -> None:
        """Upsert ``df``. Existing rows for keys in ``clear`` are deleted even if not replaced."""
        changes_df = df.withColumn("cleared", F.lit(False))
        if clear is not None and not self.is_new():
            tombstones_df = clear.select(*self.keys, F.lit(True).alias("cleared"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        super().write(batch_id, changes_df)

    def read(
        self,
        only: DataFrame | None = None,
        before: float = math.inf,
        bounds: Column | None = None,
    ) -> DataFrame:
        return super().read(only, before, bounds).drop("cleared")

    def read_batch(self, batch_id: int) -> DataFrame:
        return super().read_batch(batch_id).filter(self._is_live()).drop("cleared")

    def _combine(self, changes_df: DataFrame) -> DataFrame:
        latest_batch_id = F.max("batch").over(Window.partitionBy(*reversed(self.keys)))
        return changes_df.withColumn("latest", latest_batch_id).filter("batch = latest")

    def _is_live(self) -> Column:
        return ~F.col("cleared")
