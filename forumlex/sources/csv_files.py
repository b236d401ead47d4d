"""Read and write CSV files with headers in Spark's default dialect (backslash-escaped quotes)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from forumlex.plans.partitioning import spread
from forumlex.schema import INPUT_COLUMNS, RANKING_COLUMNS, RANKING_ORDER, RANKING_TYPES
from forumlex.sources.settings import read_settings

# Reader options for files with line breaks in quoted values. Spark cannot split these files
# across tasks, so input is read as one record per line unless the caller opts in.
MULTILINE_OPTIONS = {"multiLine": "true"}

# Spark fails the entire job if a line has more fields than this limit (default: 20,480).
WIDE_LINE_OPTIONS = {"maxColumns": str(2**20)}


def read_csv(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files with headers, returning all columns as strings.

    Mismatched headers raise an error; by default, Spark would silently apply the first file's
    column order to every file. Options saved in the folder apply unless overridden.
    """
    overrides = [*read_settings(spark, path).items(), *(options or {}).items()]
    options = {
        name.lower(): value for name, value in [*WIDE_LINE_OPTIONS.items(), *overrides]
    }
    reader = spark.read.options(header=True, enforceSchema=False).options(**options)
    df = reader.csv(path)
    if str(options.get("multiline")).lower() != "true":
        return df
    # Spark renames empty and duplicate column names, then reports the generated names as a header
    # mismatch in multiline mode. Validate the headers of these files here instead.
    raw_df = spark.read.options(**options).csv(path, header=False)
    if list(raw_df.first() or []) == df.columns:
        return df
    if _distinct_headers(raw_df).limit(2).count() > 1:
        raise ValueError(f"the files in {path} do not all have the same header")
    return reader.csv(path, schema=df.schema, enforceSchema=True)


def _distinct_headers(raw_df: DataFrame) -> DataFrame:
    """Return the distinct header rows. Each file must be read by a single task."""
    row_id = F.monotonically_increasing_id().alias("place")
    fields = F.array(*raw_df.columns).alias("fields")
    by_file = raw_df.select("_metadata.file_path", row_id, fields).groupBy("file_path")
    return by_file.agg(F.min_by("fields", "place")).drop("file_path").distinct()


def read_comments_csv(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the four ranking input columns by name, raising an error if any is missing."""
    return spread(read_csv(spark, path, options).select(*INPUT_COLUMNS))


def read_ranking_text(
    spark: SparkSession, path: str, by_line: bool = False
) -> DataFrame:
    """Read a saved ranking as strings, exactly as written.

    ``by_line`` makes files splittable across tasks, but is only safe if no value has a line break.
    """
    return read_csv(spark, path, {} if by_line else MULTILINE_OPTIONS).select(
        *RANKING_COLUMNS
    )


def read_ranking(spark: SparkSession, path: str, by_line: bool = False) -> DataFrame:
    """Read a saved ranking and cast its columns back to their original types."""
    typed_cols = [
        F.col(name).cast(data_type) for name, data_type in RANKING_TYPES.items()
    ]
    return read_ranking_text(spark, path, by_line).select(*typed_cols)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that disables Spark's default whitespace trimming."""
    return df.write.mode("overwrite").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def write_ranking(ranking_df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a ranking sorted by year, subreddit, rank and word, overwriting the output folder.

    By default, one task writes a single file, which suits reports with a few rows per group. With
    ``single_file=False``, tasks write in parallel and file names follow the sort order.
    """
    if single_file:
        sorted_df = ranking_df.repartition(1).sortWithinPartitions(*RANKING_ORDER)
    else:
        sorted_df = ranking_df.orderBy(*RANKING_ORDER)
    csv_writer(sorted_df).csv(path)
