"""Backfill the ranking as CSV partitioned by year. An interrupted run can be resumed."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.jobs.launch import JobParser, job_session
from forumlex.operators.cleaning import kept_comments
from forumlex.operators.ranking import top_words
from forumlex.schema import DEFAULT_TOP_N, RANKING_COLUMNS, RANKING_SCHEMA
from forumlex.sources.csv_files import MULTILINE_OPTIONS, csv_writer, read_comments_csv
from forumlex.sources.paths import exists, validate_output_path, touch
from forumlex.sources.settings import record_or_validate_settings

DEFAULT_STEPS = 20


def run(
    raw_comments: DataFrame,
    output_path: str,
    top_n: int = DEFAULT_TOP_N,
    steps: int = DEFAULT_STEPS,
) -> DataFrame:
    """Write the years not yet marked finished and return the :func:`summarize_output` result.

    The input is scanned once and its ranking is checkpointed under ``output_path``. A restart
    resumes from that checkpoint and fails if ``top_n`` has changed. Years are published in order,
    in at most ``steps`` batches, with small years batched together.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, not {steps}")
    spark = raw_comments.sparkSession
    record_or_validate_settings(spark, output_path, top_n=top_n)
    finished_years = read_finished_years(spark, output_path).toDF("year")
    pending_rows = _load_or_compute_ranking(
        raw_comments, f"{output_path}/ranking", top_n
    ).join(finished_years, "year", "anti")
    probabilities = [step / steps for step in range(1, steps + 1)]
    end_years = sorted(
        set(map(int, pending_rows.approxQuantile("year", probabilities, 0.001)))
    )
    for prev_end, end in pairwise([-(2**32), *end_years]):
        publish_years(
            pending_rows.filter(F.col("year").between(prev_end + 1, end)), output_path
        )
    return summarize_output(spark, output_path)


def publish_years(ranking: DataFrame, output_path: str) -> None:
    """Overwrite the year partitions in ``ranking``, marking them finished only after the write.

    A large year is written by several tasks; reading its files in name order preserves the sort.
    """
    keyed_ranking = ranking.withColumn("for_year", F.col("year"))
    sorted_ranking = keyed_ranking.orderBy("for_year", "subreddit", "rank")
    writer = (
        csv_writer(sorted_ranking)
        .partitionBy("for_year")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.csv(f"{output_path}/years")
    keyed_ranking.select("for_year").distinct().write.mode("append").parquet(
        f"{output_path}/finished"
    )


def read_finished_years(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the years whose partitions are fully written, as a ``for_year`` column."""
    return spark.read.schema("for_year int").parquet(
        *_existing_paths(spark, f"{output_path}/finished")
    )


def read_years(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the ranking rows from all year partitions."""
    reader = spark.read.schema(RANKING_SCHEMA).options(header=True, **MULTILINE_OPTIONS)
    return reader.csv(_existing_paths(spark, f"{output_path}/years")).select(
        *RANKING_COLUMNS
    )


def summarize_output(spark: SparkSession, output_path: str) -> DataFrame:
    """Read back the published ranking and return summary counts per year."""
    is_top_ranked = F.col("rank") == 1
    return (
        read_years(spark, output_path)
        .groupBy("year")
        .agg(
            F.count_if(is_top_ranked).alias("subreddits"),
            F.count("*").alias("ranking_rows"),
            F.sum(F.when(is_top_ranked, F.col("comments"))).alias("comments"),
            F.sum(F.when(is_top_ranked, F.col("total_tokens"))).alias("total_tokens"),
            F.sum("occurrences").alias("ranked_occurrences"),
        )
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from the command line and show the summary."""
    parser = JobParser("backfill", __doc__)
    parser.add_path("input", "headered CSV file or folder of comments")
    parser.add_path(
        "output", "folder for the years and the progress record", "output/by-year"
    )
    parser.add_top_n()
    parser.add_csv_options()
    parser.add_argument(
        "--steps", type=int, default=DEFAULT_STEPS, help="points to resume from"
    )
    args = parser.parse_args(argv)
    with job_session(parser.prog) as spark:
        validate_output_path(spark, args.input, args.output)
        raw_comments = read_comments_csv(spark, args.input, dict(args.csv_options))
        run(raw_comments, args.output, args.top_n, args.steps).orderBy(
            F.desc("comments")
        ).show()
    return 0


def _load_or_compute_ranking(
    raw_comments: DataFrame, ranking_path: str, top_n: int
) -> DataFrame:
    spark = raw_comments.sparkSession
    commit_marker = f"{ranking_path}/_COMMITTED"
    if not exists(spark, commit_marker):
        ranking = top_words(kept_comments(raw_comments), top_n)
        ranking.sortWithinPartitions("year").write.mode("overwrite").parquet(
            ranking_path
        )
        touch(spark, commit_marker)
    return spark.read.schema(RANKING_SCHEMA).parquet(ranking_path)


def _existing_paths(spark: SparkSession, path: str) -> list[str]:
    return [path] if exists(spark, path) else []


if __name__ == "__main__":
    raise SystemExit(main())
