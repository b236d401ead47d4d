"""Predict a comment's subreddit from its words using naive Bayes.

With one class per subreddit and one feature per word, a dense model is too large for one process.
The model is stored as a sparse table instead: training is an aggregation and prediction is a join.

Common words occur in nearly every subreddit. To avoid scoring each comment against all of them,
similarly sized subreddits are grouped into tiers, and a tier is skipped if its upper bound is below
the best score so far (based on Ding and Suel's block-max indexes, 2011). This pruning is exact.
Weights are joined to blocks of comments in multiple passes, largest subreddits first, and only each
comment's best prediction is retained between passes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.models.blocks import CommentBlocks, flattened
from forumlex.plans.joins import lookup_join, lookup_join_materialized
from forumlex.plans.partitioning import in_portions
from forumlex.plans.windows import with_rank
from forumlex.sources.scratch import materialize, materialize_step, with_row_ids

# Jelinek-Mercer smoothing: weight of a subreddit's word distribution versus the forum-wide one.
SUBREDDIT_WEIGHT = 0.2

_SUBREDDITS_PER_TIER = 128
_VOTES_PER_PASS = 6_000_000
_TOKENS_PER_BATCH = 16_384
_MIN_SCORE = -(2**62)


@dataclass(frozen=True)
class SubredditClassifier:
    """Weights (``votes``) per word and tier, ``classes``, and a fallback if no word is known."""

    votes: DataFrame
    classes: DataFrame
    fallback: str | None

    @classmethod
    def fit(cls, comments: DataFrame) -> "SubredditClassifier":
        """Train on filtered comments. Words count once per comment to limit the effect of spam."""
        with in_portions(comments) as partitioned:
            words = partitioned.select(
                "subreddit", F.explode(F.array_distinct("tokens")).alias("word")
            )
            counts = materialize(words.groupBy("subreddit", "word").count(), "counts")
            classes = _build_class_table(counts)
            votes = materialize(_build_vote_table(counts, classes), "votes")
        largest_class = classes.orderBy(F.desc("size"), "subreddit").first()
        return cls(votes, classes, largest_class and largest_class.subreddit)

    def predict(self, comments: DataFrame) -> DataFrame:
        """Add ``predicted_subreddit``, the most likely class containing any of the ``tokens``."""
        indexed_comments = with_row_ids(comments, "_row")
        predictions = materialize_step(
            comments.sparkSession, "winners", lambda: self._vote(indexed_comments)
        )
        label = F.coalesce("_winner", F.lit(self.fallback))
        joined = indexed_comments.join(predictions, "_row", "left").withColumn(
            "predicted_subreddit", label
        )
        return joined.drop("_row", "_winner")

    def _vote(self, indexed_comments: DataFrame) -> DataFrame:
        """Return the top-scoring subreddit as ``_winner`` for each comment with a known word."""
        blocks = CommentBlocks.of(indexed_comments, F.array_distinct("tokens"), "_row")
        predictions = blocks.comments.withColumns(
            {"choice": F.lit(0), "points": F.lit(_MIN_SCORE)}
        )
        for first_tier, last_tier in self._waves():
            votes = blocks.words.join(
                self.votes.filter(F.col("tier").between(first_tier, last_tier)), "word"
            )
            updated = blocks.with_comments(predictions).meet(
                votes.drop("word"), _update_best_predictions, predictions.schema
            )
            predictions = materialize(updated, "leaders")
        class_names = self.classes.select("choice", F.col("subreddit").alias("_winner"))
        return lookup_join(
            predictions.select("_row", "choice"), class_names, ["choice"]
        ).drop("choice")

    def _waves(self) -> list[tuple[int, int]]:
        """Return the inclusive tier range for each scoring pass."""
        tier_ranges, capacity = [], 0
        for tier, num_votes in sorted(
            self.classes.groupBy("tier").sum("words").collect()
        ):
            if num_votes > capacity:
                tier_ranges.append((tier, tier))
                capacity = _VOTES_PER_PASS
            tier_ranges[-1], capacity = (tier_ranges[-1][0], tier), capacity - num_votes
        return tier_ranges


def _build_class_table(counts: DataFrame) -> DataFrame:
    """Compute each subreddit's ``tier``, ``prior`` and class id (``choice``, its rank by name)."""
    sizes = counts.groupBy("subreddit").agg(F.sum("count"), F.count("*"))
    sizes = materialize(sizes.toDF("subreddit", "size", "words"), "sizes")
    tier_size = min(math.isqrt(sizes.count()) + 1, _SUBREDDITS_PER_TIER)
    indexed = with_rank(sizes, [], ["subreddit"]).withColumnRenamed("rank", "choice")
    ranked = with_rank(indexed, [], [F.desc("size"), "subreddit"], total="size")
    tier = F.floor((F.col("rank") - 1) / tier_size)
    prior = F.col("size") / F.col("total")
    return materialize(ranked.withColumns({"tier": tier, "prior": prior}), "classes")


def _build_vote_table(counts: DataFrame, classes: DataFrame) -> DataFrame:
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("uses"))
    lift = F.col("count") / F.col("uses") / F.col("prior")
    weight = _to_fixed_point(F.log1p(SUBREDDIT_WEIGHT / (1 - SUBREDDIT_WEIGHT) * lift))
    vote = F.struct(
        "choice",
        F.greatest(weight, F.lit(1)).alias("points"),
        _to_fixed_point(F.log("prior")).alias("prior_points"),
    )
    joined = lookup_join_materialized(
        lookup_join(counts, word_totals, ["word"]), classes, ["subreddit"]
    )
    votes = joined.groupBy("word", "tier").agg(F.collect_list(vote).alias("votes"))
    return votes.select(
        "word", "tier", "votes.choice", "votes.points", "votes.prior_points"
    )


def _update_best_predictions(comments: pa.Table, votes: pa.Table) -> pa.Table:
    """Update the best class (``choice``) and score (``points``) of each comment in a block."""
    best_class, best_score = (
        comments[name].to_numpy().copy() for name in ("choice", "points")
    )
    word_ids = flattened(comments["places"])
    batches = list(
        _batch_by_length(word_ids, pc.list_value_length(comments["places"]).to_numpy())
    )
    votes = votes.sort_by("tier")
    _, tier_starts, tier_sizes = np.unique(
        votes["tier"].to_numpy(), return_index=True, return_counts=True
    )
    vocab_size = word_ids.max() + 1
    for tier in map(votes.slice, tier_starts, tier_sizes):
        class_ids, priors, weights = _to_dense_arrays(tier)
        word_to_row = np.full(vocab_size, len(tier))
        word_to_row[tier["place"].to_numpy()] = np.arange(len(tier))
        max_weights = weights.max(axis=1)[word_to_row]
        max_prior = priors.max()
        for rows, words in batches:
            upper_bounds = max_weights.take(words).sum(axis=0)
            candidates = np.flatnonzero(
                (upper_bounds > 0) & (upper_bounds + max_prior >= best_score[rows])
            )
            if not len(candidates):
                continue
            dtype = np.int32 if upper_bounds.max() < 2**31 else np.int64
            sums = weights.take(word_to_row[words[:, candidates]], axis=0).sum(
                axis=0, dtype=dtype
            )
            scores = np.where(sums > 0, sums + priors, np.iinfo(dtype).min)
            row_idx = rows[candidates]
            tier_score = scores.max(axis=1)
            tier_class = class_ids[scores.argmax(axis=1)]
            is_better = (tier_score > best_score[row_idx]) | (
                (tier_score == best_score[row_idx]) & (tier_class < best_class[row_idx])
            )
            best_score[row_idx[is_better]], best_class[row_idx[is_better]] = (
                tier_score[is_better],
                tier_class[is_better],
            )
    passthrough = comments.drop_columns(["choice", "points"])
    return passthrough.append_column("choice", [best_class]).append_column(
        "points", [best_score]
    )


def _batch_by_length(
    word_ids: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of equal-length comments as row indices and one word id column per comment."""
    starts = lengths.cumsum() - lengths
    order = lengths.argsort(kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = lengths[group[0]]
        batch_size = math.ceil(_TOKENS_PER_BATCH / length)
        for rows in np.split(group, range(batch_size, len(group), batch_size)):
            yield rows, word_ids[starts[rows] + np.arange(length)[:, None]]


def _to_dense_arrays(tier: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tier's class ids, priors and weights, with a final zero row for missing words."""
    flat_class_ids = flattened(tier["choice"])
    class_ids = np.unique(flat_class_ids)
    columns = class_ids.searchsorted(flat_class_ids)
    priors = np.zeros(len(class_ids), np.int32)
    priors[columns] = flattened(tier["prior_points"])
    rows = np.arange(len(tier)).repeat(pc.list_value_length(tier["choice"]).to_numpy())
    weights = np.zeros((len(tier) + 1, len(class_ids)), np.int32)
    weights[rows, columns] = flattened(tier["points"])
    return class_ids, priors, weights


def _to_fixed_point(log_probability: Column) -> Column:
    """Convert to integer millionths so that sums do not depend on summation order."""
    return (log_probability * 1e6).cast("int")
