"""Exact Jaccard similarity self-join of a corpus on word shingles.

Candidate blocks are split into tiles of bounded size, and each task uses signature trees to join
a tile with itself or with another tile. Shingles are compared by their 64-bit hashes.

Null, empty and blank texts have no shingles and never match; neither do rows with a null id.
Rows that share a ``doc_id`` are treated as a single graph node.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlex.llm.batches import iter_groups, flatten_lists
from forumlex.llm.documents import BROADCAST_BYTES, ROW_KEY, row_key, select_texts
from forumlex.llm.jaccard_blocks import (
    assign_blocks,
    find_candidate_sets,
    compute_set_sizes,
)
from forumlex.llm.signature_tree import SignatureJoin
from forumlex.plans.joins import lookup_join, lookup_join_materialized
from forumlex.plans.top_k import first_per_group
from forumlex.similarity.components import connected_components
from forumlex.sources.scratch import materialize, materialize_step, with_row_ids

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
TOKENS_PER_TILE = 1_500_000
# Each set counts as at least this many tokens, which also bounds the number of sets per tile.
_MIN_WEIGHT = 500
_CELL_KEYS = ["block", "low_tile", "high_tile"]
_MATCH_SCHEMA = "high long, low long, block long, set_id long, settled boolean"


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    tokens_per_tile: int = TOKENS_PER_TILE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's lowest id).

    Sets already known to be connected are not compared, so the cost of a large cluster of near
    duplicates is roughly linear in its size.
    """
    texts = select_texts(docs)
    sizes = compute_set_sizes(texts, width)

    def compute_roots() -> DataFrame:
        join = _SimilarityJoin(texts, sizes, width, similarity, tokens_per_tile)
        return connected_components(join.copies.union(join.spanning_links())).toDF(
            "doc_id", "root"
        )

    roots = materialize_step(docs.sparkSession, "roots", compute_roots)
    joined = lookup_join_materialized(sizes, roots, ["doc_id"], "left", BROADCAST_BYTES)
    return joined.select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    tokens_per_tile: int = TOKENS_PER_TILE,
) -> DataFrame:
    """Return all similar (``high``, ``low``) id pairs, using one representative per distinct set.

    If ``is_copy`` is true, ``low`` is the representative: the first document with the same set as
    ``high``. All other pairs are between representatives, and their number can grow quadratically
    with the size of a near-duplicate cluster.
    """
    texts = select_texts(docs)
    join = _SimilarityJoin(
        texts, compute_set_sizes(texts, width), width, similarity, tokens_per_tile
    )
    edges = join.all_links().withColumn("is_copy", F.lit(False))
    return edges.union(join.copies.withColumn("is_copy", F.lit(True))).distinct()


def remove_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows of ``docs`` with the lowest id in each cluster, dropping duplicate rows."""
    clusters = cluster_near_duplicates(docs, width, similarity)
    duplicate_ids = clusters.filter("doc_id > component_id").select("doc_id")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", *row_key())
    representatives = lookup_join(
        rows, duplicate_ids, ["doc_id"], "left_anti", BROADCAST_BYTES
    )
    return first_per_group(representatives, ROW_KEY, ["doc_id"]).select("row.*")


class _SimilarityJoin:
    """Blocked join of distinct candidate sets; ``copies`` maps duplicates to representatives."""

    def __init__(
        self,
        texts: DataFrame,
        sizes: DataFrame,
        width: int,
        similarity: float,
        tokens_per_tile: int,
    ):
        if width < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "width must be positive, and similarity above 0 and at most 1"
            )
        self._threshold = Fraction(similarity).limit_denominator(10**6)
        self._tile = tokens_per_tile
        # Shingles are merged per batch, so a retried task must see the same batches.
        sorted_texts = texts.sortWithinPartitions("doc_id", "text")
        candidates = materialize(
            find_candidate_sets(sorted_texts, sizes, width, self._threshold),
            "candidates",
        )
        distinct_sets = first_per_group(candidates, ["digest"], ["doc_id"])
        self._sets = with_row_ids(distinct_sets, "set_id")
        low_ids = self._sets.select("digest", F.col("doc_id").alias("low"))
        high_ids = candidates.select("digest", F.col("doc_id").alias("high"))
        self.copies = _select_edges(
            lookup_join(high_ids, low_ids, ["digest"], "inner", BROADCAST_BYTES)
        )
        self._members = assign_blocks(self._sets, self._threshold)

    def all_links(self) -> DataFrame:
        """Return all edges by comparing every pair of tiles within each block."""
        members = self._in_tiles(self._members.withColumn("settled", F.lit(False)))
        return _select_edges(
            self._compare(_explode_tile_pairs(members), _find_all_edges)
        )

    def spanning_links(self) -> DataFrame:
        """Return edges that form the same connected components as :meth:`all_links`.

        Each tile is first joined with itself and with the hub, its block's most typical set. Sets
        connected to the hub are marked ``settled``. The cross-tile pass then skips pairs in which
        both sets are settled.
        """
        members = self._in_tiles(self._members.withColumn("settled", F.lit(False)))
        is_hub = F.col("set_id") == F.col("hub")
        tiles = F.when(is_hub, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(
            F.array("tile")
        )
        intra_tile_pairs = members.withColumn("tile", F.explode(tiles)).withColumn(
            "other", F.col("tile")
        )
        intra_tile_matches = materialize(
            self._compare(intra_tile_pairs, _find_spanning_edges), "links"
        )
        multi_tile_members = members.filter("tiles > 1").select(*self._members.columns)
        if multi_tile_members.isEmpty():
            return _select_edges(intra_tile_matches)
        settled_sets = (
            intra_tile_matches.filter("settled")
            .select("block", "set_id", "settled")
            .distinct()
        )
        flagged_members = multi_tile_members.join(
            settled_sets, ["block", "set_id"], "left"
        ).na.fill({"settled": False})
        tile_pairs = _explode_tile_pairs(
            self._in_tiles(materialize(flagged_members, "members"))
        )
        return _select_edges(
            intra_tile_matches.union(self._compare(tile_pairs, _find_spanning_edges))
        )

    def _in_tiles(self, members: DataFrame) -> DataFrame:
        """Assign each member a ``tile``; unsettled sets go in a block's first ``open`` tiles."""
        weight = F.greatest("size", F.lit(_MIN_WEIGHT))
        is_settled = F.col("settled")

        def count_tiles(condition):
            return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / self._tile)

        block_stats = members.groupBy("block").agg(
            count_tiles(~is_settled).alias("open"),
            (count_tiles(~is_settled) + count_tiles(is_settled)).alias("tiles"),
            F.max_by("set_id", "typical").alias("hub"),
        )
        set_hash = F.xxhash64("set_id")
        num_open_tiles = F.col("open")
        settled_tile = num_open_tiles + F.pmod(
            set_hash, F.col("tiles") - num_open_tiles
        )
        tile = F.when(is_settled, settled_tile).otherwise(
            F.pmod(set_hash, num_open_tiles)
        )
        return lookup_join(
            members, block_stats, ["block"], "inner", BROADCAST_BYTES
        ).withColumn("tile", tile)

    def _compare(self, tile_pairs: DataFrame, find_edges: Callable) -> DataFrame:
        """Join the sets within each cell, that is, each (``tile``, ``other``) pair of a block."""
        assignment = F.struct(
            "block",
            F.least("tile", "other").alias("low_tile"),
            F.greatest("tile", "other").alias("high_tile"),
            (F.col("tile") > F.col("other")).alias("right"),
            (F.col("set_id") == F.col("hub")).alias("is_hub"),
        )
        assignments = tile_pairs.groupBy("set_id").agg(
            F.collect_list(assignment).alias("visits")
        )
        assigned_sets = self._sets.join(assignments.hint("shuffle_hash"), "set_id")
        cells = assigned_sets.select("set_id", "doc_id", "tokens", F.inline("visits"))
        threshold = self._threshold

        def join_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for cell in iter_groups(batches, _CELL_KEYS):
                is_right = cell["right"].to_numpy(zero_copy_only=False)
                is_cross_tile = cell["low_tile"][0] != cell["high_tile"][0]
                if (
                    len(is_right) > 1
                    and is_right.any() == is_cross_tile
                    and not is_right.all()
                ):
                    tokens, offsets = flatten_lists(cell["tokens"])
                    yield from find_edges(
                        cell, SignatureJoin(tokens, offsets, is_right, threshold)
                    )

        sorted_cells = cells.repartition(*_CELL_KEYS).sortWithinPartitions(*_CELL_KEYS)
        return sorted_cells.mapInArrow(join_cells, _MATCH_SCHEMA)


def _explode_tile_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member per ``other`` tile to compare with, skipping pairs of settled tiles."""
    num_tiles = F.when(F.col("settled"), F.col("open")).otherwise(F.col("tiles"))
    return members.filter("open > 0").withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )


def _select_edges(matches: DataFrame) -> DataFrame:
    return matches.filter("high > low").select("high", "low")


def _find_all_edges(
    cell: pa.RecordBatch, join: SignatureJoin
) -> Iterator[pa.RecordBatch]:
    for left, right in join.links():
        yield _build_match_batch(cell, left, right, np.zeros(len(left), bool))


def _find_spanning_edges(
    cell: pa.RecordBatch, join: SignatureJoin
) -> Iterator[pa.RecordBatch]:
    roots = join.components()
    is_settled = np.isin(roots, roots[cell["is_hub"].to_numpy(zero_copy_only=False)])
    yield _build_match_batch(cell, np.arange(len(roots)), roots, is_settled)


def _build_match_batch(
    cell: pa.RecordBatch,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    is_settled: np.ndarray,
) -> pa.RecordBatch:
    doc_ids = cell["doc_id"].to_numpy()
    low, high = np.sort([doc_ids[left_rows], doc_ids[right_rows]], axis=0)
    left_cols = {name: cell[name].to_numpy()[left_rows] for name in ("block", "set_id")}
    return pa.record_batch(
        {"high": high, "low": low, **left_cols, "settled": is_settled}
    )
