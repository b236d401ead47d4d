"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from forumlex.sources.tables import read_comments, read_word_list
from forumlex.statements import load_statement
from forumlex.streaming.activity import CurrentActivity, WeeklyActivity
from forumlex.streaming.bursts import WordBursts
from forumlex.streaming.intake import CleanComments, WatchAlerts
from forumlex.streaming.rankings import HeavyHitters, SlidingTopWords, TopWords
from tests import awkward_forum
from tests.interruptions import stop_before_commit
from tests.support import assert_matches_statement, configured, run_sql


@pytest.fixture
def feed(spark, tmp_path):
    """Return a runner that streams a table as three files and restarts the job twice, once mid-batch."""

    def run_with_restarts(job_class, *job_args, table="forum_comments", stop_at=1):
        def create_job():
            return job_class(spark, str(tmp_path / "state"), *job_args)

        rows = awkward_forum.generate_tables()[table]
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        awkward_forum.write_table(input_dir / "first.parquet", table, rows[0::3])
        create_job().catch_up(str(input_dir))
        awkward_forum.write_table(input_dir / "second.parquet", table, rows[1::3])
        awkward_forum.write_table(
            input_dir / "from-an-archive.parquet", table, rows[2::3]
        )
        os.utime(input_dir / "from-an-archive.parquet", (1e9, 1e9))
        with stop_before_commit(stop_at), pytest.raises(
            StreamingQueryException, match="Interrupt"
        ):
            create_job().catch_up(str(input_dir), files_per_batch=1)
        job = create_job()
        job.catch_up(str(input_dir), files_per_batch=1)
        return job

    return run_with_restarts


@pytest.mark.parametrize(
    ("kind", "name", "stop_at"),
    [
        (TopWords, "top_words", 1),
        (SlidingTopWords, "stream_sliding_top_words", 1),
        (WeeklyActivity, "stream_weekly_activity", 1),
        (WordBursts, "stream_word_bursts", 2),
    ],
)
def test_restarted_stream_matches_batch_result(
    feed, awkward_tables, kind, name, stop_at
):
    assert_matches_statement(feed(kind, stop_at=stop_at).read(), name, awkward_tables)


def test_failure_between_clean_and_quarantine_writes_creates_no_duplicates(
    feed, awkward_tables
):
    job = feed(CleanComments, stop_at=2)
    assert_matches_statement(job.read(), "tokenized_comments", awkward_tables)
    assert_matches_statement(job.read_quarantine(), "rejected_comments", awkward_tables)


def test_deduplicates_alerts_for_redelivered_comments(spark, feed, awkward_tables):
    job = feed(WatchAlerts, read_word_list(spark, awkward_tables, "watch"))
    assert_matches_statement(job.read(), "stream_watch_alerts", awkward_tables)


def test_watch_alerts_match_sql_with_auto_broadcast_disabled(
    spark, tmp_path, small_tables
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        job = WatchAlerts(
            spark, str(tmp_path), read_word_list(spark, small_tables, "watch")
        )
        alerts_df = job.catch_up(f"{small_tables}/forum_comments.parquet")
    assert not alerts_df.isEmpty()
    assert_matches_statement(alerts_df, "stream_watch_alerts", small_tables)


def test_current_activity_handles_out_of_order_updates(spark, feed, awkward_tables):
    history_df = read_comments(spark, awkward_tables)
    job = feed(CurrentActivity, history_df, table="comment_updates", stop_at=3)
    assert_matches_statement(job.read(), "stream_current_activity", awkward_tables)


def test_heavy_hitters_stay_within_error_bounds_across_restarts(feed, awkward_tables):
    counts, totals = Counter(), Counter()
    for year, _, word, occurrences, *_ in run_sql(
        load_statement("word_frequencies"), awkward_tables
    )[1]:
        counts[year, word] += occurrences
        totals[year] += occurrences
    actual_rows = feed(HeavyHitters).read().collect()
    for year, word, estimate, total in actual_rows:
        assert total == totals[year]
        assert abs(estimate - counts[year, word]) <= 0.001 * total <= counts[year, word]
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.002 * totals[key[0]]
    }
    assert heavy_hitters <= {(row.year, row.word) for row in actual_rows}


def test_replaying_stored_but_unacknowledged_batch_is_idempotent(
    spark, tmp_path, awkward_tables
):
    class FailAfterStore(TopWords):
        def store(self, df, batch_id):
            super().store(df, batch_id)
            raise InterruptedError

    input_dir = str(tmp_path / "inbox")
    state_dir = str(tmp_path / "state")
    read_comments(spark, awkward_tables).repartition(2).write.parquet(input_dir)
    with pytest.raises(StreamingQueryException, match="Interrupt"):
        FailAfterStore(spark, state_dir).catch_up(input_dir, files_per_batch=1)
    assert_matches_statement(
        TopWords(spark, state_dir).catch_up(input_dir), "top_words", awkward_tables
    )


def test_running_stream_ingests_new_files(spark, tmp_path, awkward_tables):
    rows = awkward_forum.generate_tables()["forum_comments"]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    original_conf = spark.conf.getAll
    job = CleanComments(spark, str(tmp_path / "state"))
    query = job.start(job.arrivals(str(input_dir)), interval="100 milliseconds")
    try:
        for file_index in range(2):
            awkward_forum.write_table(
                tmp_path / "upload", "forum_comments", rows[file_index::2]
            )
            (tmp_path / "upload").rename(input_dir / f"{file_index}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_statement(job.read(), "tokenized_comments", awkward_tables)
    assert spark.conf.getAll == original_conf
