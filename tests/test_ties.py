"""Tests on low-cardinality synthetic data with frequent ties, near-duplicates and malformed quoting."""

import random

import pytest

from forumlex.jobs.report import REPORTS
from tests import awkward_forum
from tests.support import assert_matches_statement, configured

SAVED_VALUES = {
    "year": ["1", "1", "1", "", None],
    "subreddit": awkward_forum.WORDS[:200],
    "comments": "1111112",
    "avg_score": ["1", "1", "1", "1.0", "NaN"],
    "word": "abc",
    "occurrences": "112",
    "total_tokens": "2",
    "relative_frequency": ["0.5", ".5", "1"],
    "rank": "11223",
}
LINE_PARTS = ['"', '""', ",", ',"', '",', "\\", " ", "words", "1", "\r"]


@pytest.fixture(scope="module")
def tied_tables(tmp_path_factory) -> str:
    rng = random.Random(1)

    def make_body() -> str:
        return " ".join(rng.choices(awkward_forum.WORDS[:16], k=rng.randint(1, 6)))

    def make_line(is_header: bool) -> str:
        fragments = rng.choices(LINE_PARTS, k=rng.randrange(6))
        return 'body,year,"score",subreddit' if is_header else "".join(fragments)

    def make_saved_row() -> dict:
        return {column: rng.choice(values) for column, values in SAVED_VALUES.items()}

    tables = {
        "forum_comments": [
            {**row, "subreddit": f"club{rng.randrange(150)}", "body": make_body()}
            for row in awkward_forum.generate_tables()["forum_comments"][:260]
        ],
        "dump_lines": [
            {
                "file_name": f"{file_no}.csv",
                "line_no": line_no,
                "line": make_line(line_no == 1 and file_no > 9),
            }
            for file_no in range(60)
            for line_no in range(1, 26)
        ],
        "saved_run_a": [make_saved_row() for _ in range(600)],
        "saved_run_b": [make_saved_row() for _ in range(600)],
    }
    return awkward_forum.write_tables(tmp_path_factory.mktemp("ties"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "top_word_turnover",
        "distinctive_words",
        "dump_multiline_records",
        "dump_file_audit",
        "saved_run_audit",
        "compare_with_tolerance",
    ],
)
def test_report_matches_sql_with_auto_broadcast_disabled(spark, tied_tables, name):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_statement(REPORTS[name](spark, tied_tables), name, tied_tables)
