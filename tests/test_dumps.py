"""Tests for strict, multiline and lenient dump parsing. All malformed lines are synthetic."""

import csv
import io
import random

import pytest

from forumlex.dumps.audit import audit_files
from forumlex.dumps.records import (
    parse_lenient_records,
    parse_line_records,
    parse_multiline_records,
)
from forumlex.schema import INPUT_COLUMNS
from forumlex.sources.tables import read_dump_lines
from tests.awkward_forum import MALFORMED_LINES
from tests.support import assert_matches_statement, assert_same_rows, collect_rows

HEADER = "subreddit,body,score,year"


def make_dump_frame(spark, *lines):
    rows = [("dump.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_parses_lines_using_header_and_flags_malformed_records(spark):
    lines_df = make_dump_frame(
        spark, " ", "body,year", r'"a \"b\", c\\ \n",2020,x', '"a ""b""",2020', '""'
    )
    records_df = parse_line_records(lines_df).select(
        "line_no", "well_formed", "body", "year", "score"
    )
    expected = [
        (3, True, r'a "b", c\ \n', "2020", None),
        (4, False, None, None, None),
        (5, True, None, None, None),
    ]
    assert_same_rows(records_df, expected)
    assert collect_rows(audit_files(lines_df)) == [
        ("dump.csv", "subreddit,score", 3, 1, 1, 1, 0)
    ]


def test_long_field_is_not_truncated(spark):
    lines_df = make_dump_frame(
        spark, HEADER, 'garden,"' + 'a\\"' * 100_000 + '",1,2020'
    )
    assert parse_line_records(lines_df).first().body == 'a"' * 100_000


def test_multiline_records_round_trip(spark):
    rng = random.Random(5)
    bodies = [
        "".join(rng.choices('ab ,"\\\n', k=rng.randint(1, 20))) for _ in range(300)
    ]
    rows = [("garden", body, str(score), "2020") for score, body in enumerate(bodies)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([INPUT_COLUMNS, *rows])
    records_df = parse_multiline_records(
        make_dump_frame(spark, *buffer.getvalue().split("\n")), lines_per_slice=7
    )
    assert_same_rows(records_df.select(*INPUT_COLUMNS), rows)


def test_unclosed_quote_merges_remaining_lines_into_one_malformed_record(spark):
    lines_df = make_dump_frame(
        spark, HEADER, "garden,roses,1,2020", 'garden,"breaks off', *["a,b,1,2020"] * 50
    )
    records_df = parse_multiline_records(lines_df, lines_per_slice=8)
    result_df = records_df.select("line_no", "line_count", "well_formed", "body")
    assert_same_rows(result_df, [(2, 1, True, "roses"), (3, 51, False, None)])


@pytest.mark.parametrize("lines_per_slice", [1, 13])
def test_parsed_records_are_independent_of_slice_size(
    spark, awkward_tables, lines_per_slice
):
    records_df = parse_multiline_records(
        read_dump_lines(spark, awkward_tables), lines_per_slice
    )
    assert_matches_statement(records_df, "dump_multiline_records", awkward_tables)


@pytest.mark.parametrize("header", [HEADER, "year,body,extra,subreddit,score"])
def test_lenient_parser_matches_spark_csv_reader(spark, tmp_path, header):
    lines = [header, "garden,sound line,1,2020", *MALFORMED_LINES]
    (tmp_path / "dump.csv").write_text("\n".join(lines))
    expected_df = spark.read.csv(str(tmp_path), header=True).select(*INPUT_COLUMNS)
    assert_same_rows(
        parse_lenient_records(make_dump_frame(spark, *lines)).select(*INPUT_COLUMNS),
        collect_rows(expected_df),
    )
