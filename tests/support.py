"""Shared test helpers: SparkSession setup, DataFrame builders, DuckDB queries and assertions."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from forumlex.statements import load_statement

RAW_SCHEMA = "subreddit string, body string, score string, year string"


def local_session(base_dir: Path) -> SparkSession:
    """Create a local SparkSession in a time zone far from UTC, which must not affect results."""
    repo_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def raw_frame(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of raw comments from (subreddit, body, score, year) tuples."""
    return spark.createDataFrame(list(rows), RAW_SCHEMA)


def clean_frame(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Kept comments from year, subreddit, score and tokens."""
    schema = "year int, subreddit string, score double, tokens array<string>"
    return spark.createDataFrame(list(rows), schema)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return (column names, rows)."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_statement(df: DataFrame, statement_name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of the library's named SQL statement."""
    columns, rows = run_sql(load_statement(statement_name), data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df, rows)


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert rows match in any order, including duplicates, with float tolerance and NaN == NaN."""
    actual, expected = (
        sorted(rows, key=_sort_key) for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _same_value(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
