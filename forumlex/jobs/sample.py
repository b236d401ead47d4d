"""Write a small, reproducible sample of the raw comments as CSV, for developing the ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forumlex.jobs.launch import JobParser, job_session
from forumlex.operators.sampling import sample_comments
from forumlex.schema import INPUT_COLUMNS
from forumlex.sources.csv_files import MULTILINE_OPTIONS, csv_writer
from forumlex.sources.paths import validate_output_path
from forumlex.sources.settings import record_or_validate_settings

DEFAULT_FRACTION = 0.05
DEFAULT_SEED = 1


def run(
    raw_comments: DataFrame,
    output_path: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write and return the sample, including any invalid rows.

    Line breaks inside values are preserved. The multiline CSV options are saved with the output
    so that downstream jobs parse it correctly.
    """
    sample = sample_comments(raw_comments, fraction, seed).select(
        "comment_id", *INPUT_COLUMNS
    )
    csv_writer(sample).csv(output_path)
    record_or_validate_settings(
        raw_comments.sparkSession, output_path, **MULTILINE_OPTIONS
    )
    return sample


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from the command line."""
    parser = JobParser("sample", __doc__)
    parser.add_path("input", "Parquet table of raw comments")
    parser.add_path(
        "output", "folder for the sample; its content is replaced", "output/sample"
    )
    parser.add_argument("--fraction", type=float, default=DEFAULT_FRACTION)
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    args = parser.parse_args(argv)
    with job_session(parser.prog) as spark:
        validate_output_path(spark, args.input, args.output)
        run(spark.read.parquet(args.input), args.output, args.fraction, args.seed)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
