"""Compute a report from the tables of a data folder and write it as Parquet."""

import inspect
from collections.abc import Sequence

from forumlex.analytics import queries as analytics
from forumlex.dumps import queries as dumps
from forumlex.jobs.launch import JobParser, job_session
from forumlex.models import queries as models
from forumlex.operators import queries as operators
from forumlex.similarity import queries as similarity
from forumlex.sketches import queries as sketches

# Every public function in these modules takes a session and a data folder and returns a report.
REPORTS = {
    name: function
    for module in (operators, dumps, analytics, sketches, similarity, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from the command line."""
    parser = JobParser("report", __doc__)
    parser.add_choice("report", REPORTS)
    parser.add_path("data", "folder with forum_comments.parquet and the other tables")
    parser.add_path("output", "folder for the report; it must not exist yet")
    args = parser.parse_args(argv)
    with job_session(f"{parser.prog} {args.report}") as spark:
        parser.require_new(spark, args.output)
        REPORTS[args.report](spark, args.data).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
