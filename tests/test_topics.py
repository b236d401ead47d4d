"""Tests that topic weights are shuffled once per word and block rather than once per token."""

import pytest

from forumlex.models.topics import TopicModel
from tests.costs import NUM_TOKENS, measured, make_synthetic_comments
from tests.support import clean_frame


def test_topic_model_counts_in_vocabulary_tokens_without_per_token_shuffle(
    spark, tmp_path
):
    comments_df = make_synthetic_comments(spark)
    with measured(spark, tmp_path) as metrics:
        model = TopicModel.fit(comments_df, topics=2, iterations=2)
    assert sum(model.sizes) == pytest.approx(NUM_TOKENS)
    assert sum(metrics.shuffled) < NUM_TOKENS

    texts = {"plain": ["word1"], "mixed": ["unseen", "word1"], "foreign": ["unseen"]}
    shares_df = model.shares(
        clean_frame(spark, [(0, name, 0.0, texts[name]) for name in texts])
    )
    first_topic_shares = {
        row.subreddit: row.share for row in shares_df.filter("topic = 1").collect()
    }
    assert first_topic_shares == dict.fromkeys(
        ["plain", "mixed"], first_topic_shares["plain"]
    )
