"""Rank words directly from a folder of raw CSV dumps, parsing each file with its own header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forumlex.dumps.records import (
    parse_lenient_records,
    parse_line_records,
    find_malformed_lines,
)
from forumlex.jobs.launch import JobParser, job_session
from forumlex.operators.cleaning import kept_comments
from forumlex.operators.ranking import top_words
from forumlex.schema import DEFAULT_TOP_N
from forumlex.sources.csv_files import write_ranking
from forumlex.sources.lines import read_lines
from forumlex.sources.paths import validate_output_path


def run(
    lines: DataFrame,
    output_path: str,
    quarantine_path: str,
    top_n: int = DEFAULT_TOP_N,
    single_file: bool = True,
) -> None:
    """Rank words in well-formed lines; quarantine the rest with their file name and line number."""
    find_malformed_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    write_ranking(
        top_words(kept_comments(parse_line_records(lines)), top_n),
        output_path,
        single_file,
    )


def run_lenient(
    lines: DataFrame,
    output_path: str,
    top_n: int = DEFAULT_TOP_N,
    single_file: bool = True,
) -> None:
    """Rank words in all lines, parsing malformed ones permissively as the main job does."""
    write_ranking(
        top_words(kept_comments(parse_lenient_records(lines)), top_n),
        output_path,
        single_file,
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from the command line."""
    parser = JobParser("dump-top-words", __doc__)
    parser.add_path("input", "folder of headered CSV files")
    parser.add_path("output", "folder for the ranking", "output/dump-top-words")
    parser.add_top_n()
    parser.add_path(
        "--quarantine", "folder for malformed lines (default: OUTPUT-quarantine)"
    )
    parser.add_argument(
        "--lenient", action="store_true", help="salvage malformed lines instead"
    )
    parser.add_many_files()
    args = parser.parse_args(argv)
    quarantine_path = args.quarantine or f"{args.output.rstrip('/')}-quarantine"
    with job_session(parser.prog) as spark:
        for target_path in (args.output, quarantine_path):
            validate_output_path(spark, args.input, target_path)
        lines = read_lines(spark, args.input)
        if args.lenient:
            run_lenient(lines, args.output, args.top_n, args.single_file)
        else:
            run(lines, args.output, quarantine_path, args.top_n, args.single_file)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
