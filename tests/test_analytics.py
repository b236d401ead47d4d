"""Analytics tests: hand-computed cases and code paths that only large inputs reach by default."""

import math

import pytest

from forumlex.analytics import (
    activity,
    centrality,
    keywords,
    phrases,
    scores,
    trends,
    vocabulary,
)
from forumlex.corpus import read_kept
from tests.awkward_forum import WORDS
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    configured,
    clean_frame,
)


def test_centrality_matches_sql_when_hub_words_are_partitioned(spark, awkward_tables):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 16,
    }
    with configured(spark, settings):
        result_df = centrality.rank_keywords_by_centrality(
            read_kept(spark, awkward_tables)
        )
        assert_matches_statement(result_df, "keyword_centrality", awkward_tables)


def test_reach_counts_distinct_authors(spark):
    rows = [("bot", ["spammy"] * 50)] * 3 + [
        ("ann", ["roses"]),
        (" bob", ["roses", "roses"]),
    ]
    comments_df = spark.createDataFrame(rows, "author string, tokens array<string>")
    reach_df = keywords.top_words_by_reach(
        comments_df.selectExpr("2020 year", "'garden' subreddit", "*")
    )
    expected = [("roses", 2, 2, 3, 1), ("spammy", 1, 3, 150, 2)]
    assert_same_rows(reach_df.drop("year", "subreddit"), expected)


def test_phrases_overlap_but_do_not_span_comments(spark):
    rows = [(2020, "garden", 1.0, tokens) for tokens in (["roses"] * 3, ["tulip"])]
    expected = [(2, "roses roses", 2, 2, 1), (3, "roses roses roses", 1, 1, 1)]
    result_df = phrases.top_phrases(clean_frame(spark, rows))
    assert_same_rows(result_df.drop("year", "subreddit"), expected)


def test_cooccurrence_ignores_word_distance_within_comment(spark):
    rows = [
        (2020, "garden", 1.0, ["tulip", *WORDS[n::3], "roses", "roses"])
        for n in range(3)
    ]
    comments_df = clean_frame(spark, [*rows, (2020, "garden", 1.0, ["weeds"])])
    assert_same_rows(
        phrases.word_cooccurrence(comments_df), [("roses", "tulip", 3, 3, 3, 4 / 3)]
    )


def test_score_percentiles_are_not_interpolated(spark):
    values = [*map(float, range(-49, 51)), math.nan, math.inf]
    comments_df = clean_frame(
        spark, [(2020, "garden", value, ["roses"]) for value in values]
    )
    expected = [(2020, "garden", 100, -49.0, 0.0, 40.0, 49.0, 50.0)]
    assert_same_rows(scores.score_quantiles(comments_df), expected)


def test_yearly_change_classifies_subreddit_activity(spark):
    years_by_subreddit = {
        "garden": [2019, 2021, 2021],
        "yard": [2020, 2021, 2021, 2021, 2**31 - 1],
    }
    rows = [
        (year, name, 1.0, ["roses"])
        for name in years_by_subreddit
        for year in years_by_subreddit[name]
    ]
    expected = [
        (2019, "garden", 1, 0, None, "new"),
        (2020, "garden", 0, 1, -1.0, "silent"),
        (2021, "garden", 2, 0, None, "returned"),
        (2020, "yard", 1, 0, None, "new"),
        (2021, "yard", 3, 1, 2.0, "continued"),
        (2**31 - 1, "yard", 1, 0, None, "returned"),
    ]
    assert_same_rows(activity.yearly_change(clean_frame(spark, rows)), expected)


@pytest.fixture
def changing_garden(spark):
    tokens_by_year = {
        2016: ["aster"],
        2018: ["roses", "roses", "tulip"],
        2019: ["roses"] * 4 + ["tulip"] * 2,
        2020: ["weeds"],
    }
    return clean_frame(
        spark,
        [(year, "garden", 1.0, tokens) for year, tokens in tokens_by_year.items()],
    )


def test_drift_ranges_from_zero_to_one_and_requires_consecutive_years(changing_garden):
    expected = [(2019, "garden", 0.0, 2, 0, 0), (2020, "garden", 1.0, 0, 1, 2)]
    assert_same_rows(vocabulary.vocabulary_drift(changing_garden), expected)


def test_trends_exclude_words_with_unchanged_relative_frequency(changing_garden):
    expected = [
        (2020, "weeds", "rising", 1, 0, 1.0, 1),
        (2020, "roses", "falling", 0, 4, -2 / 3, 1),
        (2020, "tulip", "falling", 0, 2, -1 / 3, 2),
    ]
    assert_same_rows(trends.rising_and_falling_words(changing_garden), expected)
