"""Test queries against their reference SQL and schemas on sample, edge-case and empty tables."""

from pathlib import Path

import pytest

from forumlex.incremental import queries as incremental
from forumlex.jobs import queries as jobs
from forumlex.jobs.report import REPORTS
from forumlex.streaming import queries as streaming
from tests.support import assert_matches_statement

STORED_RESULTS = [
    jobs.dump_top_words_job,
    jobs.dump_lenient_top_words_job,
    jobs.clean_comment_store,
    jobs.top_words_yearly_backfill,
    jobs.development_sample,
    jobs.word_concordance_job,
    incremental.comment_upsert,
    incremental.word_count_merge,
    incremental.top_words_after_revisions,
    streaming.stream_clean_comments,
    streaming.stream_top_words,
    streaming.stream_sliding_top_words,
    streaming.stream_heavy_words,
    streaming.stream_word_bursts,
    streaming.stream_watch_alerts,
    streaming.stream_weekly_activity,
    streaming.stream_current_activity,
]
QUERIES = {**REPORTS, **{query.__name__: query for query in STORED_RESULTS}}
_LISTED_COLUMNS = (
    Path(__file__).with_name("result_columns.txt").read_text(encoding="utf-8")
)
COLUMNS = dict(line.split(": ") for line in _LISTED_COLUMNS.splitlines())

# These queries have no SQL equivalent. Their own tests use brute force, error bounds or accuracy.
WITHOUT_STATEMENT = {
    "approx_score_quantiles",
    "approx_top_words",
    "approx_vocabulary_size",
    "approx_word_lookup",
    "comment_topics",
    "development_sample",
    "dump_lenient_top_words_job",
    "score_model",
    "stream_heavy_words",
    "subreddit_classifier",
}
STATEMENTS = {name: name for name in QUERIES if name not in WITHOUT_STATEMENT} | {
    "top_words_rank_first": "top_words",
    "stream_top_words": "top_words",
    "stream_clean_comments": "tokenized_comments",
}


@pytest.mark.parametrize("tables", ["awkward_tables", "small_tables"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_statement(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_tables, name):
    result_df = QUERIES[name](spark, empty_tables)
    assert result_df.collect() == []
    assert ", ".join(map(" ".join, result_df.dtypes)) == COLUMNS[name]


@pytest.mark.parametrize("document", ["README.md", "docs/results.md"])
def test_every_report_is_documented(document):
    text = (Path(__file__).parents[1] / document).read_text(encoding="utf-8")
    assert [name for name in REPORTS if f"`{name}`" not in text] == []
