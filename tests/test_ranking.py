"""Test word ranking results, edge cases and the physical plan."""

import math

import pytest

from forumlex import kept_comments, top_words, word_frequencies
from forumlex.operators.ranking import STRATEGIES, top_words_rollup
from forumlex.schema import RANKING_TYPES
from forumlex.sources.tables import read_table
from tests.support import assert_same_rows, clean_frame, raw_frame

COMMENTS = [
    ("garden", "Tulip roses tulip", "4", "2020"),
    (" garden ", "roses and aster", "1", "2020"),
    ("garden", "so it is", "1000", "2020"),
    ("Garden", "weeds", "-2", "2020"),
    ("garden", "tulip", "oops", "2020"),
]
RANKING = [
    (2020, "garden", 2, 2.5, "roses", 2, 5, 0.4, 1),
    (2020, "garden", 2, 2.5, "tulip", 2, 5, 0.4, 2),
    (2020, "garden", 2, 2.5, "aster", 1, 5, 0.2, 3),
    (2020, "Garden", 1, -2.0, "weeds", 1, 1, 1.0, 1),
]


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_strategy_returns_expected_ranking(spark, strategy):
    ranking_df = STRATEGIES[strategy](kept_comments(raw_frame(spark, COMMENTS)))
    assert ranking_df.dtypes == list(RANKING_TYPES.items())
    assert_same_rows(ranking_df, RANKING)


@pytest.mark.parametrize("top_n", [-3, 0, 1, 2, 5000, 2**31])
def test_top_n_limit_does_not_affect_totals(spark, top_n):
    ranking_df = top_words(kept_comments(raw_frame(spark, COMMENTS)), top_n)
    assert_same_rows(ranking_df, [row for row in RANKING if row[-1] <= top_n])


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_nan_and_infinite_scores_propagate_to_mean(spark, strategy):
    scores = {
        "nan": [1.0, math.nan],
        "up": [1.0, math.inf],
        "both": [math.inf, -math.inf],
    }
    rows = [(2020, name, score, ["roses"]) for name in scores for score in scores[name]]
    means_df = STRATEGIES[strategy](clean_frame(spark, rows)).select(
        "subreddit", "avg_score"
    )
    assert_same_rows(
        means_df, [("nan", math.nan), ("up", math.inf), ("both", math.nan)]
    )


def test_overall_top_word_need_not_rank_first_in_any_group(spark):
    rows = [
        (2020, name, 1.0, [name] * 3 + ["common"] * 2) for name in ("first", "second")
    ]
    overall_df = top_words_rollup(clean_frame(spark, rows), 1).where("level = 'all'")
    assert_same_rows(overall_df, [("all", None, None, 2, 1.0, "common", 4, 10, 0.4, 1)])


def test_word_frequencies_satisfy_ranking_invariants(spark, awkward_tables):
    comments_df = kept_comments(read_table(spark, awkward_tables, "forum_comments"))
    vocabulary = word_frequencies(comments_df).toPandas().sort_values("rank")
    for _, words in vocabulary.groupby(["year", "subreddit"]):
        assert list(words["rank"]) == list(range(1, len(words) + 1))
        assert words["occurrences"].is_monotonic_decreasing
        assert set(words["total_tokens"]) == {words["occurrences"].sum()}
        assert words["relative_frequency"].sum() == pytest.approx(1)


def test_plan_scans_and_tokenizes_once_and_limits_before_shuffle(
    spark, small_tables, capsys
):
    top_words(
        kept_comments(read_table(spark, small_tables, "forum_comments"))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert "struct<subreddit:string,body:string,score:string,year:string>" in plan
    assert "PushedFilters: [IsNotNull(" in plan
    assert plan.count("regexp_extract_all") == 1
    assert plan.count("Exchange") == 2
    assert "row_number(), 11, Partial" in plan
    assert not any(node in plan for node in ("Join", "Python", "ExistingRDD"))
