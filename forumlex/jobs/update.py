"""Incrementally update a stored table with the deliveries that have not been applied yet."""

from collections.abc import Sequence

from forumlex.incremental.deliveries import catch_up
from forumlex.incremental.revisions import RevisedActivity, RevisedRanking
from forumlex.incremental.versions import CommentVersions
from forumlex.incremental.word_counts import StoredWordCounts
from forumlex.jobs.launch import JobParser, job_session

TABLES = {
    "versions": CommentVersions,
    "word-counts": StoredWordCounts,
    "ranking": RevisedRanking,
    "activity": RevisedActivity,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from the command line. Rerun the same command to resume after an interruption."""
    parser = JobParser("update", __doc__)
    parser.add_choice("table", TABLES)
    parser.add_path("history", "Parquet table of the raw comments to start from")
    parser.add_path(
        "updates", "Parquet table of later rows, each with its delivered_on"
    )
    parser.add_path("state", "folder that holds the table from run to run")
    parser.add_export()
    args = parser.parse_args(argv)
    with job_session(f"{parser.prog} {args.table}") as spark:
        parser.require_new(spark, args.export)
        history = spark.read.parquet(args.history)
        updates = spark.read.parquet(args.updates)
        snapshot = catch_up(TABLES[args.table](spark, args.state), history, updates)
        if args.export:
            snapshot.write.parquet(args.export)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
