"""Spark task metrics collected from an event log, and synthetic data for performance tests."""

import json
import random
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forumlex.sources.scratch import materialize
from tests.support import clean_frame

NUM_COMMENTS = 3000
NUM_TOKENS = 20 * NUM_COMMENTS


@dataclass
class TaskMetrics:
    """Per-task counts of records ``read``, ``shuffled`` and ``written``."""

    read: list[int] = field(default_factory=list)
    shuffled: list[int] = field(default_factory=list)
    written: list[int] = field(default_factory=list)


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[TaskMetrics]:
    """Collect task metrics for actions run in the block. The result is populated on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = TaskMetrics()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        if task := json.loads(line).get("Task Metrics"):
            metrics.read.append(task["Input Metrics"]["Records Read"])
            metrics.shuffled.append(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
            )
            metrics.written.append(task["Output Metrics"]["Records Written"])


def make_synthetic_comments(spark: SparkSession, subreddits: int = 3) -> DataFrame:
    """Generate comments with 20 words each, sampled from a 300-word vocabulary."""
    rng = random.Random(12)
    words = [f"word{number}" for number in range(300)]
    texts = (rng.sample(words, NUM_TOKENS // NUM_COMMENTS) for _ in range(NUM_COMMENTS))
    rows = [
        (2020, f"forum{n % subreddits}", n % 7 * 1.0, text)
        for n, text in enumerate(texts)
    ]
    return materialize(clean_frame(spark, rows), "wordy")
