"""Partitioning, salting and shuffle tuning helpers."""

import math
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.sources.paths import size_in_bytes

# Counting the words or phrases in a partition of this size takes a few hundred MB of memory.
FILE_BYTES_PER_PORTION = 6 * 2**20
TOKENS_PER_PORTION = 1_000_000
_SHUFFLE_BYTES_PER_PORTION = 16 * 2**20
_BYTES_PER_SCAN = 16 * 2**20
_ROWS_PER_FILE = 100_000
_MAX_SALTS = 1024


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets. More buckets than shuffle partitions would not help."""
    return min(shuffle_partitions(spark), _MAX_SALTS)


def salt(spark: SparkSession, *columns: str) -> Column:
    """Return a deterministic salt below :func:`salt_count` to split a skewed key across tasks."""
    return F.pmod(F.xxhash64(*columns), F.lit(salt_count(spark)))


def spread(df: DataFrame, tasks_per_core: float = 0.5) -> DataFrame:
    """Repartition a file scan across all cores if it has at most ``tasks_per_core`` tasks per core.

    This applies to small inputs and to inputs of a few non-splittable files, such as gzip or
    multi-line CSV. Large splittable inputs are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > tasks_per_core * cores
        else df.repartition(cores)
    )


@contextmanager
def in_portions(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield ``frame`` with its partition count scaled to its size, for high-cardinality aggregations.

    The ``tokens`` are counted because file size underestimates highly compressed input and is
    unavailable without input files. The block runs under :func:`wide_shuffles`.
    """
    spark = frame.sparkSession
    input_bytes = sum(
        size_in_bytes(spark, unquote(path)) for path in frame.inputFiles()
    )
    token_count = frame.agg(F.sum(F.size("tokens"))).first()[0] or 0
    num_partitions = math.ceil(
        max(input_bytes / FILE_BYTES_PER_PORTION, token_count / TOKENS_PER_PORTION)
    )
    with wide_shuffles(spark, num_partitions):
        is_small = num_partitions <= spark.sparkContext.defaultParallelism
        yield frame if is_small else frame.repartition(num_partitions)


def wide_shuffles(spark: SparkSession, tasks: int) -> AbstractContextManager[None]:
    """Use at least ``tasks`` shuffle partitions for actions that run inside the block.

    AQE coalesces only small partitions, so per-task hash tables and sorts do not grow with the
    input. Materialize the result before leaving the block.
    """
    settings = {
        "spark.sql.shuffle.partitions": max(tasks, shuffle_partitions(spark)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_BYTES_PER_PORTION,
    }
    return _override_conf(spark, settings)


def small_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Write small files and limit scan partitions to a few megabytes inside the block.

    Tokens are many times larger in memory than on disk, and a task buffers them until the shuffle.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": _BYTES_PER_SCAN,
        "spark.sql.files.maxRecordsPerFile": _ROWS_PER_FILE,
    }
    return _override_conf(spark, settings)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each action inside the block as soon as the action ends.

    Otherwise they accumulate on disk until the next garbage collection.
    """
    return _override_conf(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` in memory or on disk for the duration of the block.

    Lineage is preserved, so partitions can be recomputed if an executor is lost.
    """
    frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frame
    finally:
        frame.unpersist()
