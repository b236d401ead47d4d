"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor, unlike a cache or a file on a local disk.
"""

import functools
import os
import posixpath
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.sources.paths import (
    create_temporary_folder,
    size_in_bytes,
    temporary_folder,
)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in shared storage, scoped to the step or application."""
    return f"{_step_folder.get() or _run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage and gives downstream plans column pruning and accurate size
    statistics. Upstream shuffle files are released as soon as the write completes.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, label))


def materialize_step(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete its intermediate scratch tables."""
    path = scratch_path(spark, label)
    with temporary_folder(spark, f"{path}-work") as folder:
        reset_token = _step_folder.set(folder)
        try:
            return _write_and_reload(build(), path)
        finally:
            _step_folder.reset(reset_token)


def stored_bytes(df: DataFrame) -> int:
    """Return the on-disk size of a table returned by :func:`materialize`."""
    folders = {posixpath.dirname(file_path) for file_path in df.inputFiles()}
    return sum(size_in_bytes(df.sparkSession, unquote(folder)) for folder in folders)


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row ID and materialize the result so IDs are stable across task retries."""
    return materialize(
        df.withColumn(id_col, F.monotonically_increasing_id()), "numbered"
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which is required except in local mode.

    Local mode falls back to the ``FORUMLEX_SCRATCH`` environment variable, then to the warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return os.environ.get("FORUMLEX_SCRATCH") or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return spark.read.schema(df.schema).parquet(path)


@functools.cache
def _run_folder(spark: SparkSession) -> str:
    folder = f"{shared_folder(spark).rstrip('/')}/forumlex-{uuid.uuid4().hex}"
    create_temporary_folder(spark, folder)
    return folder
