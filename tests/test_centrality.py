"""Test that centrality shuffles values only between graph partitions (stripes)."""

from forumlex.analytics import centrality
from tests.costs import NUM_TOKENS, measured, make_synthetic_comments
from tests.support import assert_same_rows, collect_rows


def test_partitioning_preserves_results_without_shuffling_every_word_per_iteration(
    spark, tmp_path, monkeypatch
):
    comments_df = make_synthetic_comments(spark, subreddits=2)
    unpartitioned_rows = collect_rows(
        centrality.rank_keywords_by_centrality(comments_df, top_n=300)
    )
    assert len(unpartitioned_rows) == 600
    monkeypatch.setattr(centrality, "LINKS_PER_STRIPE", 8000)
    with measured(spark, tmp_path) as metrics:
        assert_same_rows(
            centrality.rank_keywords_by_centrality(comments_df, top_n=300),
            unpartitioned_rows,
        )
    assert sum(metrics.written) < NUM_TOKENS
