"""Check whether two result folders contain the same rows. Exits with status 1 if they differ."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forumlex.jobs.launch import JobParser, job_session
from forumlex.operators.comparison import compare_rankings
from forumlex.sources.csv_files import read_ranking_text
from forumlex.sources.paths import exists


def run(
    spark: SparkSession,
    folder_a: str,
    folder_b: str,
    score_tolerance: float | None = None,
    by_line: bool = False,
) -> DataFrame:
    """Compare two rankings; return one row with ``only_in_a``, ``only_in_b`` and ``identical``."""
    ranking_a, ranking_b = (
        read_ranking_text(spark, folder, by_line) for folder in (folder_a, folder_b)
    )
    return compare_rankings(ranking_a, ranking_b, score_tolerance)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from the command line and print the comparison result."""
    parser = JobParser("compare", __doc__)
    parser.add_path("folder_a", "the first result folder")
    parser.add_path("folder_b", "the second result folder")
    parser.add_argument(
        "--score-tolerance", type=float, help="relative slack for mean scores"
    )
    parser.add_argument(
        "--by-line",
        action="store_true",
        help="split large files; no value may hold a line break",
    )
    args = parser.parse_args(argv)
    with job_session(parser.prog) as spark:
        folders = (args.folder_a, args.folder_b)
        for folder in folders:
            if not exists(spark, folder):
                parser.error(f"no such folder: {folder}")
        result = run(spark, *folders, args.score_tolerance, args.by_line).first()
    if result.identical:
        print("The two results are identical.")
        return 0
    print(
        f"The results differ: {result.only_in_a} rows only in A, {result.only_in_b} only in B."
    )
    return 1


if __name__ == "__main__":
    raise SystemExit(main())
