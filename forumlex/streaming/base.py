"""Base classes for streaming jobs: file source, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forumlex.schema import COMMENT_SCHEMA
from forumlex.sources.scratch import scratch_path

# Applied unless overridden in the session. State grows with the vocabulary or the number of
# comments, so it is stored on disk rather than on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that maintain a result under ``path`` from a stream of raw comments.

    Spark checkpoints under the same path and replays an incomplete batch with the same ID. Table
    writes are idempotent per batch ID, so restarts neither lose nor duplicate data. No watermark
    is used: comments can be fetched years after creation, and late data is never dropped.
    """

    input_schema = COMMENT_SCHEMA
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def arrivals(
        self, source_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read existing and new Parquet files at ``source_path`` as a stream of raw rows."""
        reader = self.spark.readStream.schema(self.input_schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a single file path, but accepts a glob matching a file or folder.
        parent, separator, name = source_path.rstrip("/").rpartition("/")
        # The default maxFileAge would skip files over a week older than the newest file.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{parent}{separator}{{{name}}}"
        )

    @abstractmethod
    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored result with one micro-batch of transformed rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result."""

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger every ``interval`` (e.g. "5 minutes")."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(raw_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
            .foreachBatch(self._take_batch)
        )
        with _session_defaults(raw_df.sparkSession, STATE_STORE_DEFAULTS):
            return writer.start()

    def catch_up(
        self, source_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all available files at ``source_path`` and return the stored result."""
        self.start(self.arrivals(source_path, files_per_batch)).awaitTermination()
        return self.read()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)


class StatefulJob(StreamJob):
    """Base class for jobs that use Spark's state store and emit only updated rows."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._staging = scratch_path(spark, "batch")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Filter or aggregate a micro-batch's updated rows down to what :meth:`store` needs."""
        return batch_df

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging evaluates every partition once, which Spark requires to commit state even if the
        # tables already contain the batch. It also keeps later actions from accessing state again.
        reduced_df = self.condense(batch_df)
        reduced_df.write.mode("overwrite").parquet(self._staging)
        self.store(
            self.spark.read.schema(reduced_df.schema).parquet(self._staging), batch_id
        )


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
