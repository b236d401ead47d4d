"""Tests of query thresholds and tie-breaking against hand-computed results. All comments are synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests import awkward_forum
from tests.support import assert_same_rows
from tests.test_queries import QUERIES

ELEVEN_WORDS = [f"word{letter}" for letter in "abcdefghijk"]
MONDAY = datetime(2020, 1, 6)


def make_comment(body, subreddit="garden", year=2020, score=1, **extra_fields):
    base_fields = {
        "body": body,
        "subreddit": subreddit,
        "year": str(year),
        "score": str(score),
    }
    return {"fetched_at": MONDAY} | base_fields | extra_fields


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, comments, expected, **tables):
        comment_rows = [
            {"comment_id": comment_id} | row for comment_id, row in enumerate(comments)
        ]
        input_tables = (
            dict.fromkeys(awkward_forum.SCHEMAS, [])
            | {"forum_comments": comment_rows}
            | tables
        )
        actual_df = QUERIES[query_name](
            spark, awkward_forum.write_tables(tmp_path, input_tables)
        )
        assert_same_rows(actual_df, expected)

    return assert_query_result


def make_watch_list(*words):
    return [{"list_name": "watch", "word": word} for word in words]


def test_tokenizer_loss_report(check):
    comments = [
        make_comment("Roses, not their rose http://x.y/tulip"),
        make_comment("http a b"),
        make_comment("[deleted]"),
    ]
    check("tokenizer_loss_report", comments, [(2020, "garden", 2, 1, 1, 5, 1, 1)])


def test_subreddit_spelling_variants(check):
    names = ["yard", "Yard", "yard\xa0", "Été", "été"]
    expected = [(name, "yard", 1, 3, "Yard") for name in names[:3]]
    check(
        "subreddit_spelling_variants",
        [make_comment("roses", name) for name in names],
        expected,
    )


def test_stop_word_candidates(check):
    bodies = ["roses"] * 97 + ["tulip", "tulip tulip", "aster"]
    comments = [make_comment(body, year=year) for year, body in enumerate(bodies)]
    check(
        "stop_word_candidates",
        comments,
        [("roses", 97, 97, 0.97, 97), ("tulip", 2, 2, 0.02, 3)],
    )


def test_year_mismatches(check):
    timestamps = [datetime(2019, 12, 31, 23, 59, 59), datetime(2020, 1, 1), None]
    comments = [make_comment("roses", created_at=timestamp) for timestamp in timestamps]
    check("year_mismatches", comments, [(2020, 2019, 1, 1, 0.5)])


def test_top_word_concentration(check):
    comments = [
        make_comment("roses", author="bob"),
        make_comment("roses", author=" ann"),
    ]
    comments.append(make_comment("roses roses tulip"))
    expected = [("roses", 4, 1, "ann", 0.25), ("tulip", 1, 2, None, None)]
    check(
        "top_word_concentration", comments, [(2020, "garden", *row) for row in expected]
    )


def test_distinctive_words(check):
    comments = [
        make_comment("roses roses tulip aster"),
        make_comment("roses", "yard"),
        make_comment("alone", year=2021),
    ]
    expected = [
        ("aster", 1, 1, math.log(2) / 4, 1),
        ("tulip", 1, 1, math.log(2) / 4, 2),
    ]
    check("distinctive_words", comments, [(2020, "garden", *row) for row in expected])


def test_overused_words(check):
    # Five occurrences in 23 tokens give a log-likelihood of 10 ln 4.6 = 15.26; in 22, only 14.82.
    cases = [(2020, 5, 18), (2021, 5, 17), (2022, 4, 40)]
    comments = [
        make_comment("roses " * target_count, year=year)
        for year, target_count, _ in cases
    ]
    comments += [
        make_comment("weeds " * other_count, "yard", year)
        for year, _, other_count in cases
    ]
    check(
        "overused_words",
        comments,
        [(2020, "garden", "roses", 5, 0, 10 * math.log(4.6))],
    )


def test_word_home_subreddits(check):
    comments = [
        make_comment("roses roses tulip", "d"),
        *(make_comment("roses", name) for name in "cbA"),
    ]
    roses_rows = [("d", 2, 0.4, 2 / 3, 1), ("A", 1, 0.2, 1.0, 2), ("b", 1, 0.2, 1.0, 3)]
    expected = [
        ("tulip", "d", 1, 1.0, 1 / 3, 1),
        *(("roses", *row) for row in roses_rows),
    ]
    check("word_home_subreddits", comments, expected)


def test_top_word_examples(check):
    scores_by_body = {"roses tulip": "Infinity", " Roses! ": 5, "roses?": 5, "roses": 4}
    comments = [
        make_comment(body, score=score) for body, score in scores_by_body.items()
    ]
    expected = [("roses", 1, 1, 5.0, "Roses!"), ("tulip", 2, None, None, None)]
    check("top_word_examples", comments, [(2020, "garden", *row) for row in expected])


def test_keyword_centrality(check):
    # In a three-node path, the middle score converges to 2.7 / 1.85; each iteration scales the error by 0.85.
    middle_score = 2.7 / 1.85 + (1 - 2.7 / 1.85) * 0.85**20
    endpoint_score = (3 - middle_score) / 2
    expected = [
        ("roses", middle_score, 1),
        ("aster", endpoint_score, 2),
        ("tulip", endpoint_score, 3),
    ]
    comments = [make_comment("tulip and roses roses aster"), make_comment("alone")]
    check("keyword_centrality", comments, [("garden", *row) for row in expected])


def test_collocations(check):
    comments = (
        [make_comment("green and grass")] * 5
        + [make_comment("black night")] * 4
        + [make_comment("green night")]
    )
    check(
        "collocations", comments, [("green", "grass", 5, math.log2(5 * 10 / (6 * 5)))]
    )


def test_vocabulary_richness(check):
    comments = [
        make_comment("roses " * 11 + " ".join(ELEVEN_WORDS)),
        make_comment("weeds weeds", "yard"),
    ]
    garden_row = (2020, "garden", 22, 12, 11, 0.5 + math.log2(22) / 2, 20 / 22, 1)
    check(
        "vocabulary_richness",
        comments,
        [garden_row, (2020, "yard", 2, 1, 0, 0.0, 1.0, 1)],
    )


def test_vocabulary_growth(check):
    bodies = {2018: "roses tulip", 2019: "roses", 2021: "tulip aster"}
    expected = [
        (2018, "garden", 2, 2, 2),
        (2019, "garden", 1, 0, 2),
        (2021, "garden", 2, 1, 3),
    ]
    check(
        "vocabulary_growth",
        [make_comment(body, year=year) for year, body in bodies.items()],
        expected,
    )


def test_most_active_subreddits(check):
    comments = [make_comment("tulip roses", name) for name in ELEVEN_WORDS] + [
        make_comment("tulip", "wordk")
    ]
    expected = [
        (2020, name, 1, 1 / 12, "roses", rank)
        for rank, name in enumerate(ELEVEN_WORDS[:9], 2)
    ]
    check(
        "most_active_subreddits",
        comments,
        [(2020, "wordk", 2, 2 / 12, "tulip", 1), *expected],
    )


def test_top_word_turnover(check):
    previous_body = " ".join(ELEVEN_WORDS)
    current_body = f"{previous_body} wordb wordb wordk"
    comments = [
        make_comment(previous_body, year=2019),
        make_comment(current_body),
        make_comment("after gaps", year=2022),
    ]
    expected = [
        ("wordb", 1, 2, "up"),
        ("wordk", 2, 11, "entered"),
        ("worda", 3, 1, "down"),
    ]
    expected += [
        (word, rank + 1, rank, "down") for rank, word in enumerate(ELEVEN_WORDS[2:9], 3)
    ]
    expected += [("wordj", 11, 10, "left")]
    check("top_word_turnover", comments, [(2020, "garden", *row) for row in expected])


def test_word_origin_and_spread(check):
    hour_offsets = [("b", 23), ("a", 23), ("c", 30), ("d", 40), ("e", 48), ("a", 240)]
    events = [(name, MONDAY + timedelta(hours=offset)) for name, offset in hour_offsets]
    comments = [
        make_comment("roses" + " tulip" * (name != "e"), name, created_at=t)
        for name, t in events
    ]
    origin_and_dates = ("a", date(2020, 1, 6), date(2020, 1, 16))
    expected = [
        ("roses", *origin_and_dates, 5, 2),
        ("tulip", *origin_and_dates, 4, None),
    ]
    check(
        "word_origin_and_spread", [*comments, make_comment("undated tulip")], expected
    )


def test_watch_word_trends(check):
    comments = [
        make_comment("roses aster"),
        make_comment("roses aster", "yard"),
        make_comment("primroses", year=2021),
    ]
    expected = [("roses", 2020, 2, 2, 500_000.0, 2), ("roses", 2021, 0, 0, 0.0, None)]
    check(
        "watch_word_trends",
        comments,
        expected,
        word_lists=make_watch_list(" Roses", "roses", None),
    )


def test_word_scores(check):
    comments = [
        make_comment("roses roses tulip", score=score) for score in (-1, 0, 1, 4)
    ]
    comments += [
        make_comment("roses", "yard", score=6),
        make_comment("weeds", "yard", score=16),
    ]
    check(
        "word_scores",
        [*comments, make_comment("tulip", score="NaN")],
        [("roses", 5, 2.0, 3.0, 0.2)],
    )


def test_top_words_by_author(check):
    comments = [
        make_comment("tulip", author="ann"),
        make_comment("roses", "yard", 2021, 4, author=" ann\t"),
    ]
    expected = [
        ("ann", 2, 2.5, "roses", 1, 2, 0.5, 1),
        ("ann", 2, 2.5, "tulip", 1, 2, 0.5, 2),
    ]
    check(
        "top_words_by_author",
        [*comments, make_comment("weeds", author=" "), make_comment("weeds")],
        expected,
    )


def test_top_words_documents(check):
    rows = [
        ("fr", "Jardinière roses"),
        (" fr", "Jardinière roses"),
        ("fr", "été"),
        ("", "roses"),
    ]
    documents = [{"lang": lang, "source": "web", "text": text} for lang, text in rows]
    expected = [
        ("fr", "web", 2, "jardini", 2, 4, 0.5, 1),
        ("fr", "web", 2, "roses", 2, 4, 0.5, 2),
    ]
    check("top_words_documents", [], expected, documents=documents)


def test_compare_list_overlap(check):
    def make_saved_run(**ranks):
        group_key = {"year": "2020", "subreddit": "garden"}
        return [
            group_key | {"word": word, "rank": rank} for word, rank in ranks.items()
        ]

    run_a = make_saved_run(roses="1", tulip="2", aster="3")
    run_b = make_saved_run(roses="01", weeds="2", tulip="3")
    expected = [("2020", "garden", 3, 3, 2, 1, 0.5)]
    check("compare_list_overlap", [], expected, saved_run_a=run_a, saved_run_b=run_b)


def test_word_count_merge(check):
    deliveries = [(0, "skipped"), (7, "roses tulip"), (7, "roses tulip")]
    updates = [
        make_comment(body, comment_id=n, delivered_on=date(2024, 1, 1))
        for n, body in deliveries
    ]
    expected = [(2020, "garden", "roses", 3, 2), (2020, "garden", "tulip", 2, 2)]
    check(
        "word_count_merge", [make_comment("roses")], expected, comment_updates=updates
    )


def test_stream_sliding_top_words(check):
    sunday = MONDAY - timedelta(microseconds=1)
    comments = [
        make_comment("tulip", created_at=sunday),
        make_comment("roses", created_at=MONDAY),
        make_comment("never"),
    ]
    expected = [
        (date(2019, 12, 9), "tulip", 1, 1, 1),
        (date(2020, 1, 6), "roses", 1, 1, 1),
    ]
    for window_start in (date(2019, 12, day) for day in (16, 23, 30)):
        expected += [(window_start, "roses", 1, 2, 1), (window_start, "tulip", 1, 2, 2)]
    check("stream_sliding_top_words", comments, expected)


def test_stream_word_bursts(check):
    bodies_by_month = {
        1: ["weeds", "weeds", "tulip"],
        2: ["roses tulip aster"] * 2 + ["roses tulip"],
    }
    bodies_by_month[4] = ["after gaps"] * 3
    comments = [
        make_comment(body, created_at=datetime(2020, m, 1))
        for m in bodies_by_month
        for body in bodies_by_month[m]
    ]
    check("stream_word_bursts", comments, [(date(2020, 2, 1), "roses", 3, 0, 3.0)])


def test_stream_watch_alerts(check):
    edits = ["roses roses", "roses tulip", "[deleted]"]
    comments = [
        make_comment("primroses http://tulip"),
        *(make_comment(body, comment_id=9) for body in edits),
    ]
    expected = [(9, "garden", "roses"), (9, "garden", "tulip")]
    check(
        "stream_watch_alerts",
        comments,
        expected,
        word_lists=make_watch_list("ROSES", "roses", "tulip"),
    )


def test_stream_weekly_activity(check):
    next_monday = MONDAY + timedelta(days=7)
    fetch_times = [next_monday, next_monday, next_monday + timedelta(microseconds=1)]
    comments = [
        make_comment("roses tulip", comment_id=1, created_at=MONDAY, fetched_at=t)
        for t in fetch_times
    ]
    check(
        "stream_weekly_activity", comments, [(date(2020, 1, 6), "garden", 1, 2, 1.0, 1)]
    )
