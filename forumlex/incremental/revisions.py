"""Group aggregates updated incrementally as comments are added, rescored, edited, moved or deleted.

Each batch updates three tables: the latest comment versions, a ledger of counts, and the published
result. Each step is persisted before the next begins, so an interrupted run resumes mid-batch.

The ledger counts comments per distinct score instead of summing scores. Retractions therefore use
exact integer arithmetic, so a retracted NaN or very large score cannot corrupt the aggregate.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.incremental import shortlists
from forumlex.incremental.versions import CommentVersions
from forumlex.operators.cleaning import kept_comments, parse_with_token_counts
from forumlex.operators.counting import explode_words_with_total
from forumlex.operators.ranking import relative_frequency
from forumlex.plans.pruning import build_key_predicate
from forumlex.schema import DEFAULT_TOP_N, GROUP_KEYS, RANKING_COLUMNS
from forumlex.sources.batch_tables import CountTable, KeyedTable
from forumlex.sources.scratch import materialize
from forumlex.sources.settings import record_or_validate_settings

_ACTIVITY_SCHEMA = (
    "year int, subreddit string, comments bigint, avg_score double, total_tokens bigint"
)


class IncrementalResult(ABC):
    """Base class for aggregates per year and subreddit over the latest comment versions."""

    version_schema: str
    ledger_schema: str
    ledger_keys: Sequence[str]
    result_schema: str

    def __init__(self, spark: SparkSession, path: str):
        self._versions = CommentVersions(spark, f"{path}/versions", self.version_schema)
        self._ledger = CountTable(
            spark,
            f"{path}/ledger",
            self.ledger_schema,
            self.ledger_keys,
            apart=F.isnull("score"),
        )
        self._result = KeyedTable(
            spark, f"{path}/result", self.result_schema, GROUP_KEYS
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply a batch of raw rows and overwrite the results for the affected groups."""
        if self._result.holds(batch_id):
            return
        versions = self._as_versions(batch_df)
        existing = self._versions.look_up(batch_id, versions)
        self._versions.apply(batch_id, versions, existing)
        self._ledger.write(
            batch_id, self._entries(self._versions.changes(batch_id, existing))
        )
        entries = self._ledger.read_batch(batch_id)
        is_scored = self._is_scored()
        # The first batch affects all groups.
        affected = key_predicate = None
        if not self._result.is_new():
            affected = materialize(
                entries.filter(is_scored).select(*GROUP_KEYS).distinct(), "groups"
            )
            key_predicate = build_key_predicate(affected)
        activity = _activity(
            self._ledger.read(only=affected, bounds=key_predicate).filter(is_scored)
        )
        refreshed = self._refreshed(activity, entries, affected, key_predicate)
        self._result.write(batch_id, refreshed, clear=affected)

    def read(self) -> DataFrame:
        """Return the published result, omitting groups in which no comment passes cleaning."""
        return self._result.read()

    def _as_versions(self, batch_df: DataFrame) -> DataFrame:
        """Convert raw rows to version records with the data needed to retract them later."""
        return batch_df

    @abstractmethod
    def _entries(self, changes: DataFrame) -> DataFrame:
        """Build the ledger entries for added and replaced versions."""

    def _is_scored(self) -> Column:
        """Return a predicate matching ledger entries that hold per-score comment counts."""
        return F.isnotnull("score")

    def _refreshed(
        self,
        activity: DataFrame,
        entries: DataFrame,
        groups: DataFrame | None,
        key_predicate: Column | None,
    ) -> DataFrame:
        """Compute result rows for ``groups`` from their ``activity`` and the batch's ``entries``."""
        return activity


class RevisedRanking(IncrementalResult):
    """Incrementally maintained top-word ranking.

    Only the versions that a batch adds or replaces are tokenized. A group's full vocabulary is
    re-aggregated only if its shortlist can no longer determine the top words. Tables created with
    a different ``top_n`` are rejected.
    """

    version_schema = (
        "comment_id bigint, subreddit string, body string, score string, year string, "
        "fetched_at timestamp_ntz, delivered_on date"
    )
    ledger_schema = "year int, subreddit string, word string, score double, occurrences bigint, comments bigint"
    ledger_keys = (*GROUP_KEYS, "word", "score")
    result_schema = f"{_ACTIVITY_SCHEMA}, {shortlists.SCHEMA}"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        top_n: int = DEFAULT_TOP_N,
        runners_up: int = shortlists.EXTRA_CANDIDATES,
    ):
        record_or_validate_settings(spark, path, top_n=top_n)
        super().__init__(spark, path)
        self._top_n = top_n
        self._runners_up = runners_up

    def read(self) -> DataFrame:
        words = shortlists.explode_top_words(super().read(), self._top_n)
        return words.withColumn("relative_frequency", relative_frequency()).select(
            *RANKING_COLUMNS
        )

    def _entries(self, changes: DataFrame) -> DataFrame:
        is_total, sign = F.isnull("word"), F.col("sign")
        entries = kept_comments(changes).select(
            "*", explode_words_with_total(F.col("tokens"))
        )
        return entries.groupBy(
            *GROUP_KEYS, "word", F.when(is_total, F.col("score")).alias("score")
        ).agg(
            F.sum(sign * F.when(is_total, F.size("tokens")).otherwise(1)).alias(
                "occurrences"
            ),
            F.sum(F.when(is_total, sign).otherwise(0)).alias("comments"),
        )

    def _is_scored(self) -> Column:
        # Parquet omits the page index for columns with NaN, so filtering on score skips no pages.
        return F.isnull("word")

    def _refreshed(
        self,
        activity: DataFrame,
        entries: DataFrame,
        groups: DataFrame | None,
        key_predicate: Column | None,
    ) -> DataFrame:
        if self._result.is_new():
            candidates = shortlists.build_shortlists(
                self._word_counts(), self._top_n, self._runners_up
            )
        else:
            candidates = self._advanced(entries, groups, key_predicate)
        return activity.join(candidates, list(GROUP_KEYS))

    def _advanced(
        self, entries: DataFrame, groups: DataFrame, key_predicate: Column
    ) -> DataFrame:
        existing = self._result.read(only=groups, bounds=key_predicate)
        deltas = entries.filter(~self._is_scored())
        updated = materialize(
            shortlists.update_shortlists(existing, deltas, self._top_n), "shortlists"
        )
        stale = materialize(updated.filter("NOT settled").select(*GROUP_KEYS), "groups")
        rebuilt = shortlists.build_shortlists(
            self._word_counts(stale), self._top_n, self._runners_up
        )
        return updated.filter("settled").drop("settled").unionByName(rebuilt)

    def _word_counts(self, groups: DataFrame | None = None) -> DataFrame:
        return self._ledger.read(only=groups).filter(~self._is_scored())


class RevisedActivity(IncrementalResult):
    """Maintains comment count, mean score and token total without storing comment text."""

    version_schema = (
        "comment_id bigint, year int, subreddit string, score double, token_count int, "
        "fetched_at timestamp_ntz, delivered_on date"
    )
    ledger_schema = (
        "year int, subreddit string, score double, occurrences bigint, comments bigint"
    )
    ledger_keys = (*GROUP_KEYS, "score")
    result_schema = _ACTIVITY_SCHEMA

    def _as_versions(self, batch_df: DataFrame) -> DataFrame:
        return parse_with_token_counts(batch_df)

    def _entries(self, changes: DataFrame) -> DataFrame:
        valid_changes = changes.filter(F.col("token_count") > 0)
        return valid_changes.groupBy(*self.ledger_keys).agg(
            F.sum(F.col("sign") * F.col("token_count")).alias("occurrences"),
            F.sum("sign").alias("comments"),
        )


def _activity(counts_by_score: DataFrame) -> DataFrame:
    return counts_by_score.groupBy(*GROUP_KEYS).agg(
        F.sum("comments").alias("comments"),
        (F.sum(F.col("score") * F.col("comments")) / F.sum("comments")).alias(
            "avg_score"
        ),
        F.sum("occurrences").alias("total_tokens"),
    )
