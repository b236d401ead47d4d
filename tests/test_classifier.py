"""Test that the number of rows the classifier writes does not scale as comments * subreddits."""

from forumlex.models import classifier
from tests.costs import NUM_COMMENTS, measured, make_synthetic_comments


def test_predict_writes_bounded_rows_per_comment_with_many_subreddits(spark, tmp_path):
    comments_df = make_synthetic_comments(spark, subreddits=400)
    model = classifier.SubredditClassifier.fit(comments_df)
    with measured(spark, tmp_path) as metrics:
        assert model.predict(comments_df).count() == NUM_COMMENTS
    assert sum(metrics.written) < 6 * NUM_COMMENTS
