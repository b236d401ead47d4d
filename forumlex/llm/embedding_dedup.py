"""Finds near-duplicate embeddings using an inverted index with product quantization (IVF-PQ).

Each vector is assigned to its nearest list and probes several lists. Distance table lookups prune
most members of a probed list, using each member's quantization error as a margin so quantization
itself causes no false negatives. The remaining candidates are compared exactly. Identical vectors
are indexed once, large lists are split into tiles, and each task emits counts and a spanning forest
instead of all pairs. Lists are searched in multiple passes to limit disk usage, since a single pass
would shuffle a copy of every vector for every probe at once.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    iter_groups,
    iter_chunks,
    flatten_lists,
)
from forumlex.llm.documents import BROADCAST_BYTES
from forumlex.llm.forest import union_components
from forumlex.llm.quantizer import SUBSPACE_WIDTH, ProductQuantizer
from forumlex.llm.sampling import sample_bottom_k
from forumlex.plans.joins import lookup_join
from forumlex.similarity.components import connected_components
from forumlex.sources.scratch import materialize

COSINE_THRESHOLD = 0.93
MIN_PROBES = 8
MAX_SAMPLE_VALUES = 2**23
ROWS_PER_TILE = 4096
_REPLICAS_PER_PASS = 2
_QUERIES_PER_CHUNK = 256
_CELL_KEYS = ["group", "list", "member_tile", "query_tile"]
_MATCH_SCHEMA = (
    "key struct<upper: long, lower: long>, first long, links long, root long"
)


def cluster_embeddings(
    vectors: DataFrame,
    cosine: float = COSINE_THRESHOLD,
    probes: int | None = None,
    lists: int | None = None,
    max_sample_values: int = MAX_SAMPLE_VALUES,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (lowest reachable id) and ``kept`` per row.

    Two rows are linked if they share a ``label`` and the double-precision cosine similarity of
    their ``embedding`` is at least ``cosine``. A row has no links if its id, label or vector is
    null, or if its vector is empty, all zeros or contains a null or non-finite value. Vectors of
    different dimensions are never linked. Duplicate rows are linked to each other, and rows with
    the same id belong to the same component.

    The index contains every vector but is trained on a sample of at most ``max_sample_values``
    scalar values. ``lists`` defaults to the square root of the largest label's vector count, and
    ``probes`` defaults to :func:`choose_probe_count` for that many lists.
    """
    keyed_vectors = _with_group_and_key(vectors)
    grouped = keyed_vectors.filter("key IS NOT NULL").groupBy("key")
    first_values = (F.first(name).alias(name) for name in ("group", "embedding"))
    distinct_vectors = grouped.agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), *first_values
    )
    distinct_vectors = materialize(distinct_vectors, "vectors")
    matches = _search_neighbors(
        distinct_vectors, cosine, probes, lists, max_sample_values, rows_per_tile
    )

    duplicate_links = distinct_vectors.select(
        "key", "first", (F.col("copies") - 1).alias("links")
    )
    link_counts = (
        duplicate_links.union(matches.select(duplicate_links.columns))
        .groupBy("key", "first")
        .sum("links")
    )
    with_counts = lookup_join(
        keyed_vectors.select("vec_id", "key"),
        link_counts.toDF(*duplicate_links.columns),
        ["key"],
        "left",
    )
    id_pairs = (
        matches.select("first", "root")
        .union(with_counts.select("vec_id", "first"))
        .toDF("a", "b")
    )
    edges = (
        id_pairs.filter("a != b")
        .select(F.greatest("a", "b"), F.least("a", "b"))
        .toDF("high", "low")
    )
    with_components = lookup_join(
        with_counts,
        connected_components(edges).toDF("vec_id", "root"),
        ["vec_id"],
        "left",
    )
    return with_components.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def choose_probe_count(lists: int) -> int:
    """Return how many lists to probe. More lists separate more close pairs and need more probes."""
    return max(MIN_PROBES, math.ceil(2 * lists ** (1 / 3)))


def _with_group_and_key(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``group`` and a deduplication ``key``, which is null for invalid rows."""
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(values, lambda value: value != 0)
    is_valid &= F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    hash_halves = (
        F.xxhash64(F.lit(half), "label", values).alias(half)
        for half in ("upper", "lower")
    )
    return vectors.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.struct(*hash_halves)).alias("key"),
        F.xxhash64("label", F.size("embedding")).alias("group"),
        "embedding",
    )


def _search_neighbors(
    distinct_vectors: DataFrame,
    cosine: float,
    probes: int | None,
    lists: int | None,
    max_sample_values: int,
    rows_per_tile: int,
) -> DataFrame:
    """Return the link count (``links``) and local component ``root`` per matched vector and cell."""
    spark = distinct_vectors.sparkSession
    group_sizes = distinct_vectors.groupBy(
        "group", F.size("embedding").alias("width")
    ).count()
    max_group_size, dim = group_sizes.agg(F.max("count"), F.max("width")).first()
    if not max_group_size:
        return spark.createDataFrame([], _MATCH_SCHEMA)
    dim += -dim % SUBSPACE_WIDTH
    sample = sample_bottom_k(
        distinct_vectors, F.col("key.upper"), max(max_sample_values // dim, 1)
    )
    training_vectors = _l2_normalize(
        _to_scaled_matrix(sample.toArrow()["embedding"].combine_chunks(), dim)
    )
    quantizer = ProductQuantizer(training_vectors, lists or math.isqrt(max_group_size))
    probes = probes or choose_probe_count(len(quantizer.centres))
    quantizer_bc = spark.sparkContext.broadcast(quantizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "embedding", 2**18):
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"], dim))
            row_offsets = np.arange(batch.num_rows + 1)
            nearest_lists = quantizer_bc.value.probes(unit_vectors, probes)
            codes, errors = quantizer_bc.value.encode(unit_vectors, nearest_lists[:, 0])
            batch = batch.append_column(
                "probes",
                to_list_array(
                    nearest_lists.ravel(), row_offsets * nearest_lists.shape[1]
                ),
            )
            batch = batch.append_column(
                "code", to_binary_array(codes.ravel(), row_offsets * codes.shape[1])
            )
            yield batch.append_column("error", pa.array(errors))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells_with_members = (
            cell
            for cell in iter_groups(batches, _CELL_KEYS)
            if cell["is_member"].true_count
        )
        return (
            _search_cell(cell, quantizer_bc.value, cosine)
            for cell in cells_with_members
        )

    index_schema = f"{distinct_vectors.schema.toDDL()}, probes array<int>, code binary, error float"
    cells = _assign_cells(
        materialize(distinct_vectors.mapInArrow(encode_batches, index_schema), "index"),
        rows_per_tile,
    )
    passes = _split_into_passes(cells, math.ceil(probes / _REPLICAS_PER_PASS))
    matches = (
        materialize(pass_cells.mapInArrow(search_batches, _MATCH_SCHEMA), "neighbours")
        for pass_cells in passes
    )
    return reduce(DataFrame.union, matches)


def _split_into_passes(cells: DataFrame, num_passes: int) -> Iterator[DataFrame]:
    """Split cells into ``num_passes`` subsets of whole lists, with each cell's rows contiguous."""
    for pass_idx in range(num_passes):
        pass_cells = cells.filter(
            F.pmod(F.xxhash64("group", "list"), F.lit(num_passes)) == pass_idx
        )
        yield pass_cells.repartition(*_CELL_KEYS).sortWithinPartitions(*_CELL_KEYS)


def _assign_cells(indexed: DataFrame, rows_per_tile: int) -> DataFrame:
    """Replicate each vector to every cell where it is a member, a query or (in its own cell) both."""
    probe_rows = indexed.select("*", F.posexplode("probes").alias("choice", "list"))
    tile_counts = probe_rows.groupBy("group", "list").agg(
        F.ceil(F.count_if(F.col("choice") == 0) / rows_per_tile).alias("member_tiles"),
        F.ceil(F.count("*") / rows_per_tile).alias("query_tiles"),
    )
    with_tile_counts = lookup_join(
        probe_rows,
        tile_counts.filter("member_tiles > 0"),
        _CELL_KEYS[:2],
        "inner",
        BROADCAST_BYTES,
    )
    member_tile_id = F.pmod("key.upper", "member_tiles")
    query_tile_id = F.pmod("key.lower", "query_tiles")

    def make_cell(member_tile: Column, query_tile: Column) -> Column:
        return F.struct(
            member_tile.alias("member_tile"), query_tile.alias("query_tile")
        )

    def list_tile_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    is_nearest_list = F.col("choice") == 0
    query_cells = F.transform(
        list_tile_ids("member_tiles"), lambda tile: make_cell(tile, query_tile_id)
    )
    member_cells = F.transform(
        list_tile_ids("query_tiles"), lambda tile: make_cell(member_tile_id, tile)
    )
    cells = F.when(is_nearest_list, F.array_union(query_cells, member_cells)).otherwise(
        query_cells
    )
    is_member = is_nearest_list & (F.col("member_tile") == member_tile_id)
    member_cols = ["probes", "code", "error"]
    return with_tile_counts.select("*", F.inline(cells)).select(
        *indexed.drop(*member_cols).columns,
        *(F.when(is_member, F.col(name)).alias(name) for name in member_cols),
        *_CELL_KEYS[1:],
        F.col("probes")[0].alias("home"),
        is_member.alias("is_member"),
        (F.col("query_tile") == query_tile_id).alias("is_query"),
    )


def _search_cell(
    cell: pa.RecordBatch, quantizer: ProductQuantizer, cosine: float
) -> pa.RecordBatch:
    num_rows = cell.num_rows
    list_id = cell["list"][0].as_py()
    vectors = _to_scaled_matrix(cell["embedding"], quantizer.centres.shape[1])
    norms = np.linalg.norm(vectors, axis=1)
    copies = cell["copies"].to_numpy()
    members = np.flatnonzero(cell["is_member"])
    queries = np.flatnonzero(cell["is_query"])
    probes = flatten_lists(cell["probes"])[0].reshape(len(members), -1)
    assigned_lists = cell["home"].to_numpy()
    codes = flatten_bytes(cell["code"])[0].reshape(len(members), -1)
    max_squared_dist = (
        np.square(math.sqrt(2 - 2 * cosine) + cell["error"].drop_null().to_numpy())
        + 1e-4
    )
    key_ranks = np.argsort(
        np.lexsort([half.to_numpy() for half in cell["key"].flatten()])
    )
    link_counts = np.zeros(num_rows, np.int64)
    roots = np.arange(num_rows)
    for start in range(0, len(queries), _QUERIES_PER_CHUNK):
        query_chunk = queries[start : start + _QUERIES_PER_CHUNK]
        is_match = (
            quantizer.squared_distances(
                codes, list_id, _l2_normalize(vectors[query_chunk])
            )
            <= max_squared_dist[:, None]
        )
        member_mask = is_match.any(axis=1)
        query_mask = is_match.any(axis=0)
        left = members[member_mask]
        right = query_chunk[query_mask]
        is_match = is_match[np.ix_(member_mask, query_mask)]
        is_match &= (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= cosine
        )
        # Vectors that probe each other's lists are compared twice, so count the pair only once.
        is_mutual = (probes[member_mask].T[:, :, None] == assigned_lists[right]).any(
            axis=0
        )
        is_match &= ~is_mutual | (key_ranks[left, None] < key_ranks[right])
        link_counts[left] += is_match @ copies[right]
        link_counts[right] += copies[left] @ is_match
        left_idx, right_idx = np.nonzero(is_match & (roots[left, None] != roots[right]))
        roots = union_components(roots, left[left_idx], right[right_idx])
    matches = cell.select(["key", "first"]).append_column(
        "links", pa.array(link_counts)
    )
    return matches.append_column("root", cell["first"].take(roots)).filter(
        link_counts > 0
    )


def _to_scaled_matrix(lists: pa.Array, dim: int) -> np.ndarray:
    """Build a zero-padded matrix, scaling rows by powers of two so that squaring cannot overflow."""
    values, offsets = flatten_lists(lists)
    matrix = np.zeros((len(lists), dim))
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
