"""Queries that train and apply models on the comments in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forumlex.corpus import read_kept
from forumlex.models.classifier import SubredditClassifier
from forumlex.models.held_out import split_held_out
from forumlex.models.scores import ScoreModel, with_log_score
from forumlex.models.topics import TopicModel
from forumlex.schema import GROUP_KEYS
from forumlex.sources.scratch import materialize


def subreddit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted subreddit for each held-out comment."""
    training, held_out = split_held_out(read_kept(spark, data_dir))
    eval_comments = held_out.select("comment_id", "subreddit", "tokens")
    return SubredditClassifier.fit(training).predict(eval_comments).drop("tokens")


def score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted log-scaled score for each held-out comment."""
    training, held_out = split_held_out(with_log_score(read_kept(spark, data_dir)))
    predictions = ScoreModel.fit(training).predict(held_out)
    return predictions.select("comment_id", "log_score", "predicted_log_score")


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and return each topic's top words and its share of each group."""
    corpus = materialize(
        read_kept(spark, data_dir).select(*GROUP_KEYS, "tokens"), "corpus"
    )
    return TopicModel.fit(corpus).shares(corpus)
