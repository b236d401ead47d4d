"""Track the latest version of each comment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlex.plans.top_k import first_per_group
from forumlex.schema import UPDATE_SCHEMA
from forumlex.sources.batch_tables import KeyedTable
from forumlex.sources.scratch import materialize, materialize_step

_VERSION_COLUMNS = ("fetched_at", "delivered_on")


class CommentVersions:
    """Stores the latest row per ``comment_id``, ordered by ``fetched_at`` then ``delivered_on``.

    Versions may arrive out of order. ``schema`` may include any columns in addition to
    ``comment_id``, ``fetched_at`` and ``delivered_on``; an upsert replaces the entire row.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str = UPDATE_SCHEMA):
        self._table = KeyedTable(spark, path, schema, ["comment_id"])

    def look_up(self, batch_id: int, batch_df: DataFrame) -> DataFrame | None:
        """Return the stored versions of the comments in ``batch_df`` as a scratch table.

        Returns ``None`` if the table is new or the batch has already been applied.
        """
        if self._table.is_new() or self._table.holds(batch_id):
            return None

        def read_existing() -> DataFrame:
            # Materialized IDs have a known size, so a small set can be broadcast to avoid a shuffle.
            return self._table.read(
                only=materialize(batch_df.select("comment_id").distinct(), "ids")
            )

        return materialize_step(self._table.spark, "versions", read_existing)

    def apply(
        self, batch_id: int, batch_df: DataFrame, existing: DataFrame | None = None
    ) -> None:
        """Upsert rows that are newer than their stored versions, without reading stored text.

        Passing the ``existing`` versions from :meth:`look_up` skips the table read entirely.
        """
        if self._table.holds(batch_id):
            return
        candidates = batch_df.withColumn("stored", F.lit(False))
        if not self._table.is_new():
            if existing is None:
                existing = self._table.read_unfolded(
                    only=batch_df.select("comment_id").distinct()
                )
            stored = existing.select(
                "comment_id", *_VERSION_COLUMNS, F.lit(True).alias("stored")
            )
            candidates = candidates.unionByName(stored, allowMissingColumns=True)
        newest_first = [F.desc(name) for name in (*_VERSION_COLUMNS, "stored")]
        latest = first_per_group(candidates, ["comment_id"], newest_first)
        self._table.write(batch_id, latest.filter("NOT stored"))

    def read(self) -> DataFrame:
        """Return the latest version of each comment."""
        return self._table.read().drop("delivered_on")

    def changes(self, batch_id: int, existing: DataFrame | None = None) -> DataFrame:
        """Return a batch's changelog: added versions with ``sign`` 1 and replaced ones with -1.

        Passing the ``existing`` versions from :meth:`look_up` avoids reading earlier batches.
        """
        added = self._table.read_batch(batch_id).withColumn("sign", F.lit(1))
        if existing is None:
            replaced = self._table.read(
                only=added.select("comment_id"), before=batch_id
            )
        else:
            replaced = existing.join(
                added.select("comment_id"), "comment_id", "left_semi"
            )
        return added.unionByName(replaced.withColumn("sign", F.lit(-1)))
