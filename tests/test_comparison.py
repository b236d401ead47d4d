"""Tests for comparing and auditing saved rankings. All invalid rows are synthetic."""

import pytest

from forumlex import compare_rankings
from forumlex.operators.audit import audit_ranking
from forumlex.operators.comparison import diff_words
from forumlex.schema import RANKING_COLUMNS
from forumlex.sources.tables import read_table
from tests.support import assert_matches_statement, assert_same_rows, collect_rows

FIRST_ROW = dict(
    zip(RANKING_COLUMNS, ["2020", "garden", "2", "2.5", "roses", "4", "10", "0.4", "1"])
)
SECOND_ROW = {
    **FIRST_ROW,
    "word": "tulip",
    "occurrences": "3",
    "relative_frequency": "0.3",
    "rank": "2",
}


def make_string_ranking(spark, rows):
    return spark.createDataFrame(
        rows, ", ".join(f"{name} string" for name in RANKING_COLUMNS)
    )


@pytest.mark.parametrize(
    ("a", "b", "verdict"),
    [
        ([], [], (0, 0, True)),
        ([FIRST_ROW, SECOND_ROW], [SECOND_ROW, FIRST_ROW], (0, 0, True)),
        ([{**FIRST_ROW, "word": ""}], [{**FIRST_ROW, "word": None}], (0, 0, True)),
        ([FIRST_ROW] * 3, [FIRST_ROW], (2, 0, False)),
        ([FIRST_ROW], [FIRST_ROW, SECOND_ROW], (0, 1, False)),
        ([FIRST_ROW], [{**FIRST_ROW, "avg_score": "2.50"}], (1, 1, False)),
    ],
)
def test_compares_rows_as_strings_and_counts_duplicates(spark, a, b, verdict):
    assert collect_rows(
        compare_rankings(make_string_ranking(spark, a), make_string_ranking(spark, b))
    ) == [verdict]


@pytest.mark.parametrize(
    ("score", "identical"),
    [("2.5000000000001", True), ("2.5001", False), ("NaN", False)],
)
def test_score_tolerance_allows_only_rounding_error(spark, score, identical):
    df_a = make_string_ranking(spark, [FIRST_ROW])
    df_b = make_string_ranking(spark, [{**FIRST_ROW, "avg_score": score}])
    assert (
        compare_rankings(df_a, df_b, score_tolerance=1e-9).first().identical
        == identical
    )


def test_comparison_matches_sql(spark, awkward_tables):
    df_a, df_b = (
        read_table(spark, awkward_tables, f"saved_run_{side}") for side in "ab"
    )
    assert_matches_statement(
        compare_rankings(df_a, df_b), "saved_run_verdict", awkward_tables
    )


def test_diff_reports_changed_columns(spark):
    changed_row = {
        **FIRST_ROW,
        "rank": "2",
        "comments": None,
        "relative_frequency": "4e-1",
    }
    diff_df = diff_words(
        make_string_ranking(spark, [FIRST_ROW, SECOND_ROW]),
        make_string_ranking(spark, [changed_row]),
    )
    expected = [("roses", "changed", "comments,rank"), ("tulip", "only_a", None)]
    assert_same_rows(diff_df.select("word", "status", "changed_columns"), expected)


def test_audit_detects_each_violation_type(spark):
    overrides = {
        "sound": {},
        "unreadable_row": {"comments": "0"},
        "repeated_word": {"word": "roses"},
        "bad_ranks": {"rank": "3"},
        "bad_order": {"occurrences": "5", "relative_frequency": "0.5"},
        "mixed_totals": {"avg_score": "2.50"},
        "bad_frequency": {"relative_frequency": "0.31"},
    }
    rows = [
        {**row, "subreddit": name}
        for name in overrides
        for row in (FIRST_ROW, SECOND_ROW | overrides[name])
    ]
    expected = [("2020", name, name, 2) for name in overrides if name != "sound"]
    assert_same_rows(audit_ranking(make_string_ranking(spark, rows)), expected)


def test_audit_detects_violations_across_rank_blocks(spark, awkward_tables):
    findings_df = audit_ranking(
        read_table(spark, awkward_tables, "saved_run_b"), rank_block=2
    )
    assert_matches_statement(findings_df, "saved_run_audit", awkward_tables)
