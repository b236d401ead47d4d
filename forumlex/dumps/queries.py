"""Queries that parse and audit the dump lines table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forumlex.dumps import audit, records
from forumlex.sources.tables import read_dump_lines


def dump_line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dumps as one record per line, flagging malformed lines."""
    return records.parse_line_records(read_dump_lines(spark, data_dir))


def dump_multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dumps as multiline CSV, with quotes escaped by doubling."""
    return records.parse_multiline_records(read_dump_lines(spark, data_dir))


def dump_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, malformed lines and usable comments per dump file."""
    return audit.audit_files(read_dump_lines(spark, data_dir))
