"""Argument parsing and Spark session setup shared by all job entry points."""

import argparse
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from forumlex.schema import DEFAULT_TOP_N
from forumlex.sources.csv_files import MULTILINE_OPTIONS
from forumlex.sources.paths import exists, resolve

DEFAULT_INPUT = "datasets/sample.csv"


class JobParser(argparse.ArgumentParser):
    """An argument parser that resolves path arguments against ``--base``."""

    def __init__(self, job: str, description: str):
        super().__init__(prog=f"forumlex {job}", description=description)
        self._paths: list[str] = []
        self.add_argument(
            "--base", default=".", help="folder or URI for paths that are not URIs"
        )

    def add_path(self, name: str, help: str, default: str | None = None) -> None:
        """Add a path argument. A positional one is required unless it has a default."""
        extra_kwargs = {"nargs": "?"} if default and not name.startswith("-") else {}
        help_text = f"{help} (default: {default})" if default else help
        self._paths.append(
            self.add_argument(
                name, default=default, help=help_text, **extra_kwargs
            ).dest
        )

    def add_choice(self, name: str, choices: Mapping[str, object]) -> None:
        """Add a positional argument that selects one of ``choices``, and list them in the help."""
        self.add_argument(
            name, choices=choices, metavar=name, help="one of those listed below"
        )
        self.epilog = format_overview(choices)
        self.formatter_class = argparse.RawDescriptionHelpFormatter

    def add_export(self) -> None:
        """Add ``--export``, which writes a snapshot of a maintained table as plain Parquet."""
        self.add_path(
            "--export", "new folder for the current content as a plain Parquet table"
        )

    def add_many_files(self) -> None:
        """Add ``--many-files``, which disables ``single_file`` to avoid a single-task write."""
        self.add_argument(
            "--many-files",
            dest="single_file",
            action="store_false",
            help="let all tasks write the result",
        )

    def add_top_n(self) -> None:
        """Add the number of top words per group as an optional positional argument."""
        self.add_argument(
            "top_n", nargs="?", type=int, default=DEFAULT_TOP_N, help="words per group"
        )

    def add_csv_options(self) -> None:
        """Add options for the input's CSV dialect, collected in ``csv_options``."""
        self.add_argument(
            "--csv-option",
            dest="csv_options",
            action="append",
            nargs=2,
            default=[],
            metavar=("NAME", "VALUE"),
            help="an option for Spark's CSV reader; may be repeated",
        )
        self.add_argument(
            "--multiline",
            dest="csv_options",
            action="append_const",
            const=next(iter(MULTILINE_OPTIONS.items())),
            help="quoted values may hold line breaks",
        )

    def parse_args(self, args=None, namespace=None) -> argparse.Namespace:
        parsed = super().parse_args(args, namespace)
        for name in self._paths:
            if (path := getattr(parsed, name)) is not None:
                setattr(parsed, name, resolve(parsed.base, path))
        return parsed

    def require_new(self, spark: SparkSession, path: str | None) -> None:
        """Fail fast with a usage error if the output folder already exists."""
        if path and exists(spark, path):
            self.error(f"{path} exists already")


def format_overview(choices: Mapping[str, object]) -> str:
    """Format help text listing each choice with the first line of its docstring."""
    width = max(map(len, choices))
    summaries = {
        name: (item.__doc__ or "").partition("\n")[0] for name, item in choices.items()
    }
    return "\n".join(
        f"  {name:{width}}  {summary}" for name, summary in summaries.items()
    )


@contextmanager
def job_session(name: str) -> Iterator[SparkSession]:
    """Yield the active Spark session, or create one and stop it on exit.

    Configure the master, memory, credentials and event log through ``spark-submit``.
    """
    if (active_session := SparkSession.getActiveSession()) is not None:
        yield active_session
        return
    builder = SparkSession.builder.appName(name).config("spark.ui.enabled", False)
    with builder.getOrCreate() as spark:
        yield spark
