"""Test estimates against exact counts on a synthetic vocabulary that saturates every sketch."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from forumlex.sketches import count_min, frequent, quantiles, vocabulary
from forumlex.sources.scratch import materialize
from tests.support import clean_frame


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)

    def make_comment(year, subreddit):
        tokens = [f"word{int(200_000 ** rng.random())}" for _ in range(8)]
        return year, subreddit, round(rng.lognormvariate(0, 3) - 5, 2), tokens

    skewed = [make_comment(2020, "hot") for _ in range(30_000)]
    small_groups = [make_comment(2019 + n % 3, f"club{n % 7}") for n in range(2000)]
    uniform = [
        (2021, "flat", math.nan, [f"once{n}-{k}" for k in range(100)])
        for n in range(200)
    ]
    return [
        *skewed,
        *small_groups,
        *uniform,
        (1970, "tiny", 1.0, ["word1", "word1", "word2"]),
    ]


@pytest.fixture(scope="module")
def comments(spark, rows):
    return materialize(clean_frame(spark, rows), "comments")


@pytest.fixture(scope="module")
def exact(rows):
    """Exact word counts keyed by (year, subreddit); None aggregates over that dimension."""
    counts = defaultdict(Counter)
    for year, subreddit, _, tokens in rows:
        for group_key in (
            (year, subreddit),
            (year, None),
            (None, subreddit),
            (None, None),
        ):
            counts[group_key].update(tokens)
    return dict(counts)


def test_approx_top_words_are_within_error_bound(comments, exact):
    rankings = defaultdict(list)
    for row in frequent.approx_top_words(comments).orderBy("rank").collect():
        rankings[row.year, row.subreddit].append(row)
    assert set(rankings) == {group_key for group_key in exact if None not in group_key}
    for group_key, ranked in rankings.items():
        counts, top_words = exact[group_key], {row.word for row in ranked}
        tolerance = 0.001 * counts.total()
        assert [row.rank for row in ranked] == list(range(1, min(10, len(counts)) + 1))
        assert ranked == sorted(
            ranked, key=lambda row: (-row.estimated_occurrences, row.word)
        )
        assert {row.total_tokens for row in ranked} == {counts.total()}
        assert all(
            abs(row.estimated_occurrences - counts[row.word]) <= tolerance
            for row in ranked
        )
        max_unranked_count = max(
            (counts[word] for word in counts.keys() - top_words), default=0
        )
        assert (
            max_unranked_count
            <= min(counts[word] for word in top_words) + 2 * tolerance
        )


def test_saturated_sketch_retains_all_heavy_hitters(comments, exact):
    for year, total, entries in frequent.frequent_words(comments, ["year"]).collect():
        counts, estimates = exact[year, None], dict(entries)
        assert len(estimates) <= frequent.COUNTERS
        assert all(
            0 <= estimates[word] - counts[word] <= 0.001 * total for word in estimates
        )
        assert all(
            word in estimates for word in counts if counts[word] >= 0.002 * total
        )


def test_small_sketches_estimate_vocabulary_size_at_every_level(comments, exact):
    sketches_df = materialize(vocabulary.vocabulary_sketches(comments), "sketches")
    assert max(len(row.sketch) for row in sketches_df.collect()) < 9000
    sizes = vocabulary.vocabulary_sizes(sketches_df).collect()
    level_counts = Counter(row.level for row in sizes)
    assert level_counts == {"group": 24, "year": 4, "subreddit": 10, "all": 1}
    for row in sizes:
        counts = exact[row.year, row.subreddit]
        assert row.total_tokens == counts.total()
        assert row.estimated_words == pytest.approx(len(counts), rel=0.05, abs=2)


def test_count_min_never_underestimates_and_has_bounded_error(spark, comments, exact):
    words = [(f"word{n}",) for n in range(1, 6000, 20)] + [("never used",)]
    counters_df = materialize(count_min.build_yearly_counters(comments), "counters")
    result_df = count_min.estimate_occurrences(
        counters_df, spark.createDataFrame(words, "word string")
    )
    totals = {year: exact[year, None].total() for year in (1970, 2019, 2020, 2021)}
    estimates = result_df.collect()
    assert len(estimates) == len(words) * len(totals)
    for word, year, estimate, total in estimates:
        assert total == totals[year]
        assert 0 <= estimate - exact[year, None][word] <= 0.0002 * total


def test_approx_percentiles_have_bounded_rank_error(comments, rows):
    scores = defaultdict(list)
    for score, year in sorted(
        (row[2], row[0]) for row in rows if math.isfinite(row[2])
    ):
        scores[year].append(score)
    estimates = quantiles.approx_score_quantiles(comments).collect()
    assert len(estimates) == len(scores) * len(quantiles.PERCENTILES)
    for year, percentile, count, score in estimates:
        lower_rank = bisect_left(scores[year], score)
        upper_rank = bisect_right(scores[year], score)
        assert count == len(scores[year]) and lower_rank < upper_rank
        assert (
            lower_rank / count - 0.002 <= percentile / 100 <= upper_rank / count + 0.002
        )
