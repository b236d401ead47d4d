"""The baseline job: an alternative ranking implementation used to validate the main job.

It computes word counts, token totals and comment statistics in three passes and joins them.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from forumlex.jobs import top_words
from forumlex.jobs.top_words import Settings

DEFAULT_OUTPUT = "output/top-words-baseline"
STRATEGY = "three_scan"


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: Settings = Settings(),
    comments: DataFrame | None = None,
) -> None:
    """Rank the words in the comments at ``input_path`` and overwrite ``output_path``.

    Runs on the same input can reuse ``comments`` from :func:`top_words.cleaned_once`.
    """
    top_words.run(
        spark, input_path, output_path, replace(settings, strategy=STRATEGY), comments
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from the command line, with the main job's arguments."""
    return top_words.main(argv, "baseline", DEFAULT_OUTPUT, STRATEGY)


if __name__ == "__main__":
    raise SystemExit(main())
