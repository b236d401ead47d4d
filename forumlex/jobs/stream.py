"""Run a streaming job that updates a stored result as Parquet comment files arrive in a folder."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from forumlex.jobs.launch import JobParser, job_session
from forumlex.sources.tables import read_word_file
from forumlex.streaming.activity import CurrentActivity, WeeklyActivity
from forumlex.streaming.base import StreamJob
from forumlex.streaming.bursts import WordBursts
from forumlex.streaming.intake import CleanComments, WatchAlerts
from forumlex.streaming.rankings import HeavyHitters, SlidingTopWords, TopWords

STREAMS = {
    "clean-comments": CleanComments,
    "top-words": TopWords,
    "sliding-top-words": SlidingTopWords,
    "heavy-words": HeavyHitters,
    "word-bursts": WordBursts,
    "watch-alerts": WatchAlerts,
    "weekly-activity": WeeklyActivity,
    "current-activity": CurrentActivity,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from the command line. Rerun the same command to resume after an interruption."""
    parser = JobParser("stream", __doc__)
    parser.add_choice("stream", STREAMS)
    parser.add_path("input", "folder in which the files arrive")
    parser.add_path("state", "folder for the result and the saved progress")
    parser.add_argument(
        "--every", help='keep running and look for files every e.g. "5 minutes"'
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="take a backlog in smaller steps"
    )
    parser.add_path(
        "--watch-words", "for watch-alerts: text file with one word per line"
    )
    parser.add_path(
        "--history", "for current-activity: Parquet table of comments to start from"
    )
    parser.add_export()
    args = parser.parse_args(argv)
    if args.stream == "watch-alerts" and not args.watch_words:
        parser.error("watch-alerts needs --watch-words")
    if args.stream == "current-activity" and not args.history:
        parser.error("current-activity needs --history")
    with job_session(f"{parser.prog} {args.stream}") as spark:
        parser.require_new(spark, args.export)
        job = _create_stream_job(spark, args)
        job.start(
            job.arrivals(args.input, args.files_per_batch), args.every
        ).awaitTermination()
        if args.export:
            job.read().write.parquet(args.export)
    return 0


def _create_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    if args.stream == "watch-alerts":
        return WatchAlerts(spark, args.state, read_word_file(spark, args.watch_words))
    if args.stream == "current-activity":
        return CurrentActivity(spark, args.state, spark.read.parquet(args.history))
    return STREAMS[args.stream](spark, args.state)


if __name__ == "__main__":
    raise SystemExit(main())
