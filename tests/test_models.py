"""Evaluate models on held-out comments and on synthetic data with a known structure."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from forumlex.models import queries
from forumlex.models.classifier import SUBREDDIT_WEIGHT, SubredditClassifier
from forumlex.models.held_out import split_held_out
from forumlex.models.scores import ScoreModel, with_log_score
from forumlex.models.topics import TopicModel
from forumlex.sources.scratch import materialize
from tests.awkward_forum import WORDS
from tests.support import assert_same_rows, clean_frame

THEMES = {f"theme{number}": WORDS[number * 12 :][:12] for number in range(8)}
THEME_OF = {word: theme for theme, words in THEMES.items() for word in words}


@pytest.fixture(scope="module")
def themed(spark):
    """Comments with a distinct vocabulary per subreddit; those with ``WORDS[0]`` score high."""
    rng = random.Random(9)
    themes = [*THEMES] * 150 + ["theme3"] * 10
    docs = [(theme, rng.sample(THEMES[theme], 5)) for theme in themes]
    rows = [
        (2020, theme, 100.0 * (WORDS[0] in tokens), tokens) for theme, tokens in docs
    ]
    return materialize(
        clean_frame(spark, [*rows, (0, "spam", math.nan, ["again"] * 99)]), "themed"
    )


def test_train_and_test_ids_are_disjoint(spark):
    train_df, test_df = split_held_out(spark.range(-5, 6).toDF("comment_id"))
    assert_same_rows(test_df, [(-5,), (0,), (5,)])
    assert train_df.count() == 8


def test_classifier_outperforms_majority_class_baseline(spark, medium_tables):
    predictions = queries.subreddit_classifier(spark, medium_tables).toPandas()
    baseline = predictions["subreddit"].value_counts(normalize=True).max()
    assert (
        predictions["subreddit"] == predictions["predicted_subreddit"]
    ).mean() > 4 * baseline


def test_classifier_predicts_every_row_from_tokens_only(spark, themed):
    docs = [THEMES["theme1"][:2]] * 2 + [[THEMES["theme5"][0], "unseen"], ["unseen"]]
    test_df = clean_frame(spark, [(1999, "theme0", 1.0, tokens) for tokens in docs])
    predictions_df = SubredditClassifier.fit(themed).predict(test_df)
    expected = zip(docs, ["theme1", "theme1", "theme5", "theme3"])
    assert_same_rows(predictions_df.select("tokens", "predicted_subreddit"), expected)


def test_score_model_outperforms_mean_baseline(spark, medium_tables):
    predictions = queries.score_model(spark, medium_tables).toPandas()
    mse = ((predictions["log_score"] - predictions["predicted_log_score"]) ** 2).mean()
    assert mse < 0.6 * predictions["log_score"].var()


def test_score_model_learns_high_scoring_word(spark, themed):
    rows = [(2020, "theme0", 0.0, WORDS[start:][:5]) for start in (0, 1)]
    test_df = clean_frame(spark, [*rows, (-1, "unseen", 0.0, ["unseen"])])
    predictions = ScoreModel.fit(with_log_score(themed)).predict(test_df).collect()
    score_by_first_word = {
        row.tokens[0]: row.predicted_log_score for row in predictions
    }
    with_word, without_word, unseen_score = map(
        score_by_first_word.get, [*WORDS[:2], "unseen"]
    )
    assert with_word > without_word + 1
    assert math.isfinite(unseen_score)


@pytest.mark.parametrize(
    ("training_rows", "subreddit", "score"), [(0, None, 0), (1, "garden", 1)]
)
def test_models_handle_empty_or_single_row_training_set(
    spark, training_rows, subreddit, score
):
    comments_df = with_log_score(
        clean_frame(spark, [(2020, "garden", math.e - 1, ["roses"])])
    )
    train_df = comments_df.limit(training_rows)
    scored_df = ScoreModel.fit(train_df).predict(comments_df)
    (row,) = SubredditClassifier.fit(train_df).predict(scored_df).collect()
    assert (row.predicted_subreddit, row.predicted_log_score) == (
        subreddit,
        pytest.approx(score),
    )


def test_topic_model_recovers_known_themes(themed):
    model = TopicModel.fit(themed, topics=16)
    shares = model.shares(themed).toPandas()
    assert list(shares.groupby("subreddit")["share"].sum()) == pytest.approx([1] * 9)
    topic_theme = shares["leading_words"].str.split().str[0].map(THEME_OF)
    matched_share = (
        shares[topic_theme == shares["subreddit"]].groupby("subreddit")["share"].sum()
    )
    assert set(matched_share[matched_share > 0.5].index) == set(THEMES)


def test_pruning_subreddit_blocks_preserves_best_prediction(spark):
    rng = random.Random(10)
    rows = [
        (f"forum{n}", ["shared", *rng.sample(WORDS[:80], n % 9)])
        for n in [*range(150)] * 3
    ]
    rows += [("largest", rng.sample(WORDS[:80], 4)) for _ in range(300)]
    counts = Counter((name, word) for name, words in rows for word in words)
    class_totals, word_totals = (
        Counter(key[i] for key in counts.elements()) for i in (0, 1)
    )

    def log_odds(name, words):
        prior = class_totals[name] / class_totals.total()
        odds = SUBREDDIT_WEIGHT / (1 - SUBREDDIT_WEIGHT)
        evidence = sum(
            math.log1p(odds * counts[name, w] / word_totals[w] / prior) for w in words
        )
        return math.log(prior) + evidence if evidence else -math.inf

    docs = [
        ["shared"],
        *(rng.sample(WORDS[:80], rng.randint(1, 7)) for _ in range(200)),
    ]
    model = SubredditClassifier.fit(
        clean_frame(spark, [(0, name, 0.0, doc) for name, doc in rows])
    )
    predictions = model.predict(
        clean_frame(spark, [(0, "", 0.0, doc) for doc in docs])
    ).collect()
    assert len(predictions) == len(docs)
    for row in predictions:
        best_score = max(log_odds(name, row.tokens) for name in class_totals)
        assert log_odds(row.predicted_subreddit, row.tokens) == pytest.approx(
            best_score, abs=1e-4
        )


@pytest.fixture(scope="module")
def long_tailed(spark):
    """Comments with 12,000 words that occur eight times each, plus a theme of ten rarer words."""
    rng, rows = random.Random(11), []
    for _ in range(8):
        words = [f"word{n}" for n in rng.sample(range(12_000), 12_000)]
        rows += [
            (0, "general", 0.0, ["everywhere", *words[n::1000]]) for n in range(1000)
        ]
    rare_words = [f"rare{n}" for n in range(10)]
    rows += [(0, "niche", 0.0, rng.sample(rare_words, 10)) for _ in range(6)]
    return materialize(clean_frame(spark, rows), "long-tailed")


def test_topic_model_uses_full_vocabulary_and_finds_rare_theme(long_tailed):
    model = TopicModel.fit(long_tailed, topics=4, iterations=8)
    assert model.uses.count() == 12_011
    assert sum(model.sizes) == pytest.approx(8 * 13_000 + 60)
    niche_shares_df = model.shares(long_tailed).where("subreddit = 'niche'")
    assert max(row.share for row in niche_shares_df.collect()) > 0.9
