"""Data quality report for each dump file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlex.dumps.records import parse_records
from forumlex.functions.csv_fields import BACKSLASH_QUOTES
from forumlex.operators.cleaning import parse_with_token_counts
from forumlex.schema import INPUT_COLUMNS


def audit_files(lines: DataFrame) -> DataFrame:
    """Report missing required columns and line counts by parse outcome for each file.

    Missing columns and malformed quoting raise no error and silently drop data from the ranking.
    This report identifies the affected files.
    """
    required = F.lit(list(INPUT_COLUMNS))
    missing = F.array_join(
        F.coalesce(F.array_except(required, "header"), required), ","
    )
    field_count_diff = F.array_size("fields") - F.array_size("header")
    conditions = {
        "data_lines": F.lit(True),
        "malformed_lines": ~F.col("well_formed"),
        "short_lines": field_count_diff < 0,
        "long_lines": field_count_diff > 0,
        "kept_comments": F.col("token_count") > 0,
    }
    counts = [
        F.count_if(F.col("is_data") & cond).alias(name)
        for name, cond in conditions.items()
    ]
    return (
        parse_with_token_counts(parse_records(lines, BACKSLASH_QUOTES))
        .groupBy("file_name", "header")
        .agg(*counts)
        .select("file_name", missing.alias("missing_columns"), *conditions)
    )
