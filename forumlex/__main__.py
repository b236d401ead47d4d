"""CLI entry point: run ``python -m forumlex JOB [ARGUMENTS]`` or submit with ``spark-submit``."""

import argparse
from collections.abc import Sequence

from forumlex.jobs import (
    backfill,
    baseline,
    compare,
    concordance,
    cross_check,
    dump_top_words,
    report,
    sample,
    store,
    stream,
    top_words,
    update,
)
from forumlex.jobs.launch import format_overview

JOBS = {
    "top-words": top_words,
    "baseline": baseline,
    "compare": compare,
    "cross-check": cross_check,
    "dump-top-words": dump_top_words,
    "store": store,
    "backfill": backfill,
    "sample": sample,
    "concordance": concordance,
    "update": update,
    "stream": stream,
    "report": report,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the named job with the remaining arguments and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="forumlex",
        description="Word-frequency analytics for forum comments.",
        epilog=format_overview(JOBS),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "arguments", nargs=argparse.REMAINDER, help="see forumlex JOB --help"
    )
    args = parser.parse_args(argv)
    return JOBS[args.job].main(args.arguments)


if __name__ == "__main__":
    raise SystemExit(main())
