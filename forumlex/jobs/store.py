"""Clean and tokenize the raw comments once, into a table for downstream analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.functions.numbers import parse_int
from forumlex.jobs.launch import JobParser, job_session
from forumlex.operators.cleaning import kept_comments, rejected_comments
from forumlex.schema import INPUT_COLUMNS, CLEAN_COLUMNS, CLEAN_SCHEMA, REJECTED_SCHEMA
from forumlex.sources.paths import validate_output_path


def run(raw_comments: DataFrame, store_path: str, compact: bool = False) -> DataFrame:
    """Write each row to the store or quarantine and return the :func:`summarize_store` result.

    Both tables are fully overwritten, so reruns are idempotent, even after an interruption.
    Each task writes one file per year in its partition. If the input is not clustered by year,
    ``compact`` produces fewer, evenly sized files at the cost of one shuffle.
    """
    cleaned_rows = kept_comments(raw_comments).select(*CLEAN_COLUMNS)
    if compact:
        cleaned_rows = cleaned_rows.hint("rebalance", "year")
    cleaned_rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(f"{store_path}/comments", partitionBy="year")
    rejected_rows = rejected_comments(raw_comments.select("comment_id", *INPUT_COLUMNS))
    rejected_rows.write.mode("overwrite").parquet(f"{store_path}/quarantine")
    return summarize_store(raw_comments.sparkSession, store_path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the cleaned comments. Filtering on ``year`` enables partition pruning."""
    return (
        spark.read.schema(CLEAN_SCHEMA)
        .parquet(f"{store_path}/comments")
        .select(*CLEAN_COLUMNS)
    )


def read_quarantine(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the quarantined rows with their raw values and rejection reason."""
    return spark.read.schema(REJECTED_SCHEMA).parquet(f"{store_path}/quarantine")


def summarize_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Count stored rows, stored tokens and quarantined rows per year (null if unparseable)."""
    metric_columns = ("stored_rows", "stored_tokens", "quarantined_rows")
    stored_counts = read_store(spark, store_path).select(
        "year", F.lit(1), F.size("tokens"), F.lit(0)
    )
    rejected_counts = read_quarantine(spark, store_path).select(
        parse_int(F.col("year")), F.lit(0), F.lit(0), F.lit(1)
    )
    counts = stored_counts.union(rejected_counts).toDF("year", *metric_columns)
    return counts.groupBy("year").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from the command line and show the summary."""
    parser = JobParser("store", __doc__)
    parser.add_path("input", "Parquet table of raw comments")
    parser.add_path("output", "folder for the store and its quarantine", "output/store")
    parser.add_argument(
        "--compact", action="store_true", help="shuffle into few, even files"
    )
    args = parser.parse_args(argv)
    with job_session(parser.prog) as spark:
        validate_output_path(spark, args.input, args.output)
        summary = run(spark.read.parquet(args.input), args.output, args.compact)
        summary.orderBy(F.desc("stored_rows")).show()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
