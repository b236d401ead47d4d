"""Mixture-of-unigrams topic model (Nigam et al., 2000), fitted by tempered EM.

The model suits short texts such as comments. Weights are stored in a DataFrame with one row per
word and updated from blocks of comments, so training uses every word and comment without loading
the vocabulary into a single process.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.models.blocks import CommentBlocks
from forumlex.plans.barrier import with_columns_once
from forumlex.plans.top_k import top_per_group
from forumlex.schema import GROUP_KEYS
from forumlex.sources.scratch import materialize

# Tempering: cap a comment's effective length at this many words so assignments converge gradually.
EVIDENCE_WORDS = 8
# Smoothing pseudocount per word and topic, which keeps rare words from dominating assignments.
PRIOR_OCCURRENCES = 0.5


@dataclass(frozen=True)
class TopicModel:
    """``uses`` holds each ``word``'s expected count per topic in columns ``t0``, ``t1``, etc."""

    uses: DataFrame
    sizes: list[float]

    @classmethod
    def fit(
        cls,
        comments: DataFrame,
        topics: int = 12,
        iterations: int = 12,
        seed: int = 1,
    ) -> "TopicModel":
        """Fit on kept comments, deduplicating words per comment to limit the effect of spam."""
        blocks = CommentBlocks.of(comments, F.array_distinct("tokens"))
        names = [f"t{topic}" for topic in range(topics)]
        initial = [
            f"count * (1 + hash(word, '{name}', {seed}) / 1e10) AS {name}"
            for name in names
        ]
        with blocks.held() as cached_blocks:
            model = cls._of(
                cached_blocks.totals(count=F.lit(1)).selectExpr("word", *initial)
            )
            for _ in range(iterations if all(model.sizes) else 0):
                model = cls._of(
                    cached_blocks.echoes(model._evidence(), _infer_topic_mixtures)
                )
        return model

    def leading_words(self, count: int = 10) -> list[list[str]]:
        """Return each topic's most distinctive words relative to the whole corpus."""
        gains = F.array(
            *(F.col(name) * lift for name, lift in self._log_lifts().items())
        )
        scored = self.uses.select("word", F.posexplode(gains).alias("topic", "gain"))
        top_words = top_per_group(
            scored, ["topic"], [F.round("gain", 6).desc(), "word"], count
        )
        rows = sorted(top_words.collect(), key=lambda row: row.rank)
        return [
            [row.word for row in rows if row.topic == n] for n in range(len(self.sizes))
        ]

    def shares(self, comments: DataFrame) -> DataFrame:
        """Return the ``leading_words`` and mean per-comment ``share`` by group and ``topic``.

        Shares sum to 1 within each group. Comments with only out-of-vocabulary words are ignored.
        """
        labels = F.lit([" ".join(words) for words in self.leading_words()])
        blocks = CommentBlocks.of(comments, F.array_distinct("tokens"), *GROUP_KEYS)
        scored = blocks.sums(self._evidence()).filter("known > 0")
        effective_length = f"least(known, {EVIDENCE_WORDS})"
        odds = {
            name: F.expr(f"exp({name} / known * {effective_length})")
            for name in self._names
        }
        totals = with_columns_once(
            scored.withColumns(odds), {"total": F.expr(" + ".join(odds))}
        )
        shares = F.array(*(F.avg(F.col(name) / F.col("total")) for name in odds))
        means = totals.groupBy(*GROUP_KEYS).agg(shares.alias("shares"))
        return means.select(
            *GROUP_KEYS, F.posexplode("shares").alias("index", "share")
        ).select(
            *GROUP_KEYS,
            (F.col("index") + 1).alias("topic"),
            F.get(labels, "index").alias("leading_words"),
            "share",
        )

    @classmethod
    def _of(cls, word_counts: DataFrame) -> "TopicModel":
        materialized = materialize(word_counts, "topics")
        return cls(
            materialized, [size or 0.0 for size in materialized.groupBy().sum().first()]
        )

    @property
    def _names(self) -> list[str]:
        return self.uses.columns[1:]

    def _log_lifts(self) -> dict[str, Column]:
        """Return the smoothed log ratio of a word's probability in each topic vs. the corpus."""
        prior = PRIOR_OCCURRENCES * len(self.sizes)
        word_total = " + ".join(self._names)
        scales = (sum(self.sizes) / (size or 1) for size in self.sizes)
        return {
            name: F.expr(
                f"ln(({name} * {scale}D + {prior}D) / ({word_total} + {prior}D))"
            )
            for name, scale in zip(self._names, scales)
        }

    def _evidence(self) -> DataFrame:
        return self.uses.withColumns(self._log_lifts())


def _infer_topic_mixtures(evidence: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return topic probabilities as an array of shape (topics, comments)."""
    odds = np.exp(evidence / words * np.minimum(words, EVIDENCE_WORDS))
    return odds / odds.sum(axis=0)
