"""Tests for incremental tables with replayed and interrupted batches. All comments are synthetic."""

import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forumlex.incremental import queries, shortlists
from forumlex.incremental.deliveries import catch_up
from forumlex.incremental.revisions import RevisedActivity, RevisedRanking
from forumlex.incremental.versions import CommentVersions
from forumlex.schema import UPDATE_SCHEMA
from forumlex.sources.tables import read_table
from tests.awkward_forum import WORDS
from tests.costs import measured
from tests.interruptions import stop_before_commit
from tests.support import assert_matches_statement, assert_same_rows

HISTORY_AND_UPDATES = ("forum_comments", "comment_updates")


def make_comment_version(
    comment_id, body, fetched=1, delivered=1, score="1", subreddit="garden"
):
    timestamps = datetime(2024, 1, fetched), date(2024, 2, delivered)
    return comment_id, subreddit, body, score, "2020", None, None, *timestamps


def apply_batches(spark, table, *batches):
    for batch_id, rows in enumerate(batches):
        table.apply(batch_id, spark.createDataFrame(rows, UPDATE_SCHEMA))
    return table.read()


@pytest.mark.parametrize(
    ("query", "stops"),
    [
        (queries.comment_upsert, [1, 3]),
        (queries.word_count_merge, [2, 3]),
        (queries.top_words_after_revisions, [3, 2, 2, 2]),
    ],
)
def test_interrupted_runs_resume_and_replay_is_idempotent(
    spark, tmp_path, awkward_tables, query, stops
):
    for commit_number in stops:
        with stop_before_commit(commit_number), pytest.raises(InterruptedError):
            query(spark, awkward_tables, str(tmp_path))
    query(spark, awkward_tables, str(tmp_path))
    files_before_replay = set(tmp_path.rglob("*"))
    replayed_df = query(spark, awkward_tables, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before_replay
    assert_matches_statement(replayed_df, query.__name__, awkward_tables)


def test_upsert_keeps_latest_version_by_fetch_time_then_delivery_date(spark, tmp_path):
    latest_df = apply_batches(
        spark,
        CommentVersions(spark, str(tmp_path)),
        [
            make_comment_version(comment_id, "first", fetched=5)
            for comment_id in (1, 2, 3)
        ],
        [
            make_comment_version(1, "stale", 4, 2),
            make_comment_version(2, "redelivered", 5, 2),
            make_comment_version(3, None, 6, 2),
        ],
    )
    expected = [(1, "first"), (2, "redelivered"), (3, None)]
    assert_same_rows(latest_df.select("comment_id", "body"), expected)


def test_activity_retracts_replaced_scores_and_drops_empty_groups(spark, tmp_path):
    scores = ["0.5", "NaN", "1e300"]
    activity_df = apply_batches(
        spark,
        RevisedActivity(spark, str(tmp_path)),
        [
            make_comment_version(n, "roses", score=score)
            for n, score in enumerate(scores)
        ],
        [make_comment_version(9, "weeds", subreddit="yard")],
        [
            make_comment_version(1, "roses", 2, score="1.5"),
            make_comment_version(2, "[deleted]", 2),
            make_comment_version(9, "weeds", 2),
        ],
    )
    assert_same_rows(activity_df, [(2020, "garden", 3, 1.0, 3)])


@pytest.mark.parametrize("runners_up", [0, 2])
def test_promotes_lower_ranked_words_into_top_n(spark, tmp_path, runners_up):
    ranking_df = apply_batches(
        spark,
        RevisedRanking(spark, str(tmp_path), top_n=1, runners_up=runners_up),
        [
            make_comment_version(1, "roses " * 5),
            make_comment_version(2, "tulip " * 4 + "aster aster weeds"),
        ],
        [make_comment_version(1, "[removed]", fetched=2)],
        [make_comment_version(3, "weeds " * 4)],
    )
    assert_same_rows(ranking_df, [(2020, "garden", 2, 1.0, "weeds", 5, 11, 5 / 11, 1)])


def test_reopening_ranking_requires_same_top_n(spark, tmp_path):
    batches = [
        [
            make_comment_version(1, "roses roses tulip tulip aster"),
            make_comment_version(2, "weeds " * 3, subreddit="yard"),
        ],
        [
            make_comment_version(3, "roses tulip tulip"),
            make_comment_version(4, "weeds weeds aster", subreddit="yard"),
        ],
    ]
    apply_batches(spark, RevisedRanking(spark, str(tmp_path), top_n=1), batches[0])
    with pytest.raises(ValueError, match="top_n = 1"):
        RevisedRanking(spark, str(tmp_path), top_n=2)
    reopened = RevisedRanking(spark, str(tmp_path), top_n=1)
    top_words_df = apply_batches(spark, reopened, *batches).select(
        "subreddit", "word", "occurrences"
    )
    assert_same_rows(top_words_df, [("garden", "tulip", 4), ("yard", "weeds", 5)])


def test_single_group_update_reads_small_fraction_of_state(spark, tmp_path):
    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    overrides = {
        "comment_id": F.col("id"),
        "subreddit": F.expr("string(id % 500)"),
        "body": F.expr("translate(sha2(string(id), 512), '0123456789', ' ghijklmno')"),
    }
    template_df = spark.createDataFrame([make_comment_version(0, "")], UPDATE_SCHEMA)
    history_df = template_df.withColumn(
        "id", F.expr("explode(sequence(0L, 149999L))")
    ).withColumns(overrides)
    ranking = RevisedRanking(spark, str(tmp_path))
    ranking.apply(0, history_df.drop("id"))
    state_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    bytes_read_before = get_bytes_read()
    update = make_comment_version(70_007, "roses " * 9, fetched=2, subreddit="7")
    ranking.apply(1, spark.createDataFrame([update], UPDATE_SCHEMA))
    assert get_bytes_read() - bytes_read_before < 0.1 * state_bytes
    assert ranking.read().filter("subreddit = '7' AND rank = 1").first().word == "roses"


def test_updates_across_full_history_scan_state_once(spark, tmp_path):
    overrides = {
        "comment_id": F.col("id"),
        "subreddit": F.expr("string(id % 200)"),
        "body": F.expr("translate(sha2(string(id), 256), '0123456789', ' ghijklmno')"),
        "score": F.expr("if(id % 7 = 0, 'NaN', '1')"),
    }
    template_df = spark.createDataFrame([make_comment_version(0, "")], UPDATE_SCHEMA)
    history_df = template_df.withColumn(
        "id", F.expr("explode(sequence(0L, 59999L))")
    ).withColumns(overrides)
    ranking = RevisedRanking(spark, str(tmp_path))
    ranking.apply(0, history_df.drop("id"))
    state_row_counts = [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("versions", "ledger")
    ]
    updates = [
        make_comment_version(n, "roses roses", fetched=2) for n in range(0, 60_000, 299)
    ]
    with measured(spark, tmp_path) as metrics:
        ranking.apply(1, spark.createDataFrame(updates, UPDATE_SCHEMA))
    assert sum(metrics.read) < sum(state_row_counts) + min(state_row_counts) / 2


def test_handles_null_keys_duplicate_ids_and_noop_batches(spark, tmp_path):
    ranking_df = apply_batches(
        spark,
        RevisedRanking(spark, str(tmp_path)),
        [],
        [
            *[make_comment_version(n, "roses", 5) for n in (1, 1, 2, 3, 4)],
            make_comment_version(None, "aster"),
        ],
        [make_comment_version(1, "stale", 4, 2), make_comment_version(2, "roses", 5)],
        [
            *[
                make_comment_version(1, "tulip", 7, 3),
                make_comment_version(1, "tulip", 7, 3),
                make_comment_version(1, "weeds", 6, 3),
            ],
            *[
                make_comment_version(2, None, 6, 3),
                make_comment_version(3, "roses", 6, 3, subreddit=None),
            ],
            *[
                make_comment_version(4, "stale", 4, 3),
                make_comment_version(None, "aster", 2, 3),
            ],
        ],
    )
    expected = [(4, "aster", 2, 1), (4, "roses", 1, 2), (4, "tulip", 1, 3)]
    assert_same_rows(
        ranking_df.select("comments", "word", "occurrences", "rank"), expected
    )


def test_incremental_ranking_matches_full_recompute(spark, tmp_path, awkward_tables):
    tables = [read_table(spark, awkward_tables, name) for name in HISTORY_AND_UPDATES]
    ranking_df = catch_up(RevisedRanking(spark, str(tmp_path)), *tables)
    assert_matches_statement(ranking_df, "top_words_after_revisions", awkward_tables)


def test_settled_shortlist_contains_exact_top_words(spark):
    def make_counts_df(counts_by_subreddit):
        rows = [
            (2020, subreddit, *entry)
            for subreddit, word_counts in counts_by_subreddit.items()
            for entry in word_counts.items()
        ]
        schema = "year int, subreddit string, word string, occurrences bigint"
        return spark.createDataFrame(rows, schema)

    rng = random.Random(2)
    initial_counts, deltas = {}, {}
    for subreddit in WORDS[:300]:
        counts = Counter(rng.choices(WORDS[:12], range(12, 0, -1), k=rng.randrange(60)))
        initial_counts[subreddit] = counts
        deltas[subreddit] = {
            word: rng.randint(-counts[word], 3) for word in rng.sample(WORDS[:15], 3)
        }

    updated_df = shortlists.update_shortlists(
        shortlists.build_shortlists(make_counts_df(initial_counts), 2, 5),
        make_counts_df(deltas),
        2,
    )
    settled_df = updated_df.filter("settled")
    expected = []
    for (subreddit,) in settled_df.select("subreddit").collect():
        updated_counts = initial_counts[subreddit] + Counter(deltas[subreddit])
        top_words = sorted(
            updated_counts, key=lambda word: (-updated_counts[word], word)
        )[:2]
        expected += [
            (subreddit, word, updated_counts[word], rank)
            for rank, word in enumerate(top_words, 1)
        ]
    result_df = shortlists.explode_top_words(settled_df, 2).select(
        "subreddit", "word", "occurrences", "rank"
    )
    assert_same_rows(result_df, expected)
    assert 100 < len(expected) / 2 < 300
