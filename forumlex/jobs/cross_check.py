"""Run the baseline and main jobs on the same input. Exits with status 1 if the outputs differ."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.jobs import baseline, top_words
from forumlex.jobs.launch import DEFAULT_INPUT, JobParser, job_session
from forumlex.jobs.top_words import Settings
from forumlex.operators.comparison import FLOAT_TOLERANCE, compare_rankings
from forumlex.plans.partitioning import shuffle_cleanup
from forumlex.sources.csv_files import read_ranking_text


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write both rankings under ``output_path``, read them back and return a one-row comparison.

    The jobs share their cleaning logic, so the input is cleaned once. Each aggregates separately.
    """
    with top_words.cleaned_once(
        spark, input_path, settings
    ) as comments, shuffle_cleanup(spark):
        baseline.run(spark, input_path, f"{output_path}/baseline", settings, comments)
        top_words.run(spark, input_path, f"{output_path}/main", settings, comments)
    baseline_ranking = read_ranking_text(spark, f"{output_path}/baseline")
    main_ranking = read_ranking_text(spark, f"{output_path}/main")
    comparison = compare_rankings(baseline_ranking, main_ranking, FLOAT_TOLERANCE)
    # Rows match one-to-one, so the main row count can be derived from the baseline row count.
    matched_count = F.col("baseline_rows") - F.col("only_in_a")
    return comparison.withColumn(
        "baseline_rows", baseline_ranking.agg(F.count("*")).scalar()
    ).select(
        "baseline_rows",
        (matched_count + F.col("only_in_b")).alias("main_rows"),
        F.col("only_in_a").alias("only_in_baseline"),
        F.col("only_in_b").alias("only_in_main"),
        "identical",
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from the command line and print the comparison result."""
    parser = JobParser("cross-check", __doc__)
    parser.add_path("input", "headered CSV file or folder of comments", DEFAULT_INPUT)
    parser.add_path("output", "folder for both results", "output/cross-check")
    parser.add_top_n()
    parser.add_csv_options()
    parser.add_many_files()
    args = parser.parse_args(argv)
    with job_session(parser.prog) as spark:
        settings = Settings(
            args.top_n, dict(args.csv_options), single_file=args.single_file
        )
        result = run(spark, args.input, args.output, settings).first()
    if result.identical:
        print(f"Both jobs wrote the same {result.main_rows} rows.")
        return 0
    print(
        f"The jobs disagree: {result.only_in_baseline} rows only from the baseline, "
        f"{result.only_in_main} only from the main job."
    )
    return 1


if __name__ == "__main__":
    raise SystemExit(main())
