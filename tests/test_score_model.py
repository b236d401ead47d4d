"""Test that score weights are shuffled once per feature and block, not once per occurrence."""

from forumlex.models.scores import ScoreModel, with_log_score
from tests.costs import NUM_TOKENS, measured, make_synthetic_comments


def test_fits_all_feature_weights_without_shuffling_each_occurrence(spark, tmp_path):
    comments_df = with_log_score(make_synthetic_comments(spark))
    with measured(spark, tmp_path) as metrics:
        model = ScoreModel.fit(comments_df, iterations=2)
    assert model.weights.filter("feature LIKE 'word%' AND weight != 0").count() == 300
    assert sum(metrics.shuffled) < NUM_TOKENS
