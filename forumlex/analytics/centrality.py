"""TextRank keyword extraction (Mihalcea and Tarau, 2004): PageRank on a word adjacency graph."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlex.operators.counting import explode_bigrams
from forumlex.plans.joins import lookup_join_materialized
from forumlex.plans.partitioning import cached, in_portions
from forumlex.plans.top_k import top_per_group
from forumlex.schema import DEFAULT_TOP_N
from forumlex.sources.scratch import materialize, materialize_step

DAMPING = 0.85
ITERATIONS = 20
LINKS_PER_STRIPE = 1_000_000
_ITERATIONS_PER_CHECKPOINT = 7
_STRIPE_KEYS = ("subreddit", "stripe")
_CENTRALITY_SCHEMA = "subreddit string, word string, centrality double"
_CONTRIBUTIONS_SCHEMA = (
    "subreddit string, stripe int, partner int, offers array<double>"
)
_EDGE_BLOCKS_SCHEMA = (
    "subreddit string, stripe int, partner int, sources binary, targets binary, weights binary, "
    "words array<string>"
)


def rank_keywords_by_centrality(
    comments: DataFrame, top_n: int = DEFAULT_TOP_N, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each subreddit's most central words, with edges weighted by adjacency count.

    Each subreddit has its own graph, whose words are partitioned into stripes with a bounded number
    of edges. Edges stay in their stripe, and each iteration shuffles only the contributions that
    one stripe needs from another. A single-stripe graph therefore iterates without a shuffle.
    """
    with in_portions(comments) as partitioned:
        return materialize_step(
            comments.sparkSession,
            "centrality",
            lambda: _rank_by_centrality(_build_edges(partitioned), top_n, iterations),
        )


def _build_edges(comments: DataFrame) -> DataFrame:
    bigram_cols = ("first_word", "second_word")
    return materialize(
        explode_bigrams(comments, "subreddit")
        .filter(F.col("first_word") != F.col("second_word"))
        .groupBy(
            "subreddit",
            F.least(*bigram_cols).alias("one"),
            F.greatest(*bigram_cols).alias("other"),
        )
        .agg(F.count("*").alias("weight")),
        "links",
    )


def _rank_by_centrality(links: DataFrame, top_n: int, iterations: int) -> DataFrame:
    stripe_count = F.ceil(F.count("*") / LINKS_PER_STRIPE).cast("int").alias("stripes")
    large_graphs = materialize(
        links.groupBy("subreddit").agg(stripe_count).filter("stripes > 1"), "large"
    )
    small_graphs = lookup_join_materialized(
        links, large_graphs, ["subreddit"], "left_anti"
    ).groupBy("subreddit")
    scores = small_graphs.applyInArrow(
        lambda graph: _run_local_pagerank(graph, iterations), _CENTRALITY_SCHEMA
    )
    if num_stripes := large_graphs.agg(F.sum("stripes")).first()[0]:
        large_graph_edges = lookup_join_materialized(links, large_graphs, ["subreddit"])
        scores = scores.union(
            _run_striped_pagerank(large_graph_edges, num_stripes, iterations)
        )
    return top_per_group(
        scores, ["subreddit"], [F.round("centrality", 6).desc(), "word"], top_n
    )


def _run_local_pagerank(links: pa.Table, iterations: int) -> pa.Table:
    words, sources, targets, weights = _symmetrize_edges(links)
    transition_probs = weights / np.bincount(sources, weights)[sources]
    scores = np.ones(len(words))
    for _ in range(iterations):
        scores = (
            1
            - DAMPING
            + DAMPING * np.bincount(targets, scores[sources] * transition_probs)
        )
    return _build_subreddit_table(links, word=words, centrality=scores)


def _run_striped_pagerank(
    links: DataFrame, num_stripes: int, iterations: int
) -> DataFrame:
    endpoint_stripes = {
        f"{endpoint}_stripe": F.pmod(F.hash(endpoint), "stripes")
        for endpoint in ("one", "other")
    }
    stripe = F.explode(F.array_distinct(F.array(*endpoint_stripes)))
    striped_edges = (
        links.withColumns(endpoint_stripes).withColumn("stripe", stripe).drop("stripes")
    )
    bundles = striped_edges.groupBy(*_STRIPE_KEYS).applyInArrow(
        _build_edge_blocks, _EDGE_BLOCKS_SCHEMA
    )
    offers = links.sparkSession.createDataFrame([], _CONTRIBUTIONS_SCHEMA)
    with cached(
        bundles.repartition(num_stripes, *_STRIPE_KEYS).sortWithinPartitions(
            *_STRIPE_KEYS
        )
    ) as edge_blocks:

        def cogroup_by_stripe(blocks: DataFrame, contributions: DataFrame):
            grouped_contributions = contributions.repartition(
                num_stripes, *_STRIPE_KEYS
            ).groupBy(*_STRIPE_KEYS)
            return (
                blocks.toDF(*blocks.columns)
                .groupBy(*_STRIPE_KEYS)
                .cogroup(grouped_contributions)
            )

        for iteration in range(1, iterations + 1):
            offers = cogroup_by_stripe(edge_blocks.drop("words"), offers).applyInArrow(
                _compute_contributions, _CONTRIBUTIONS_SCHEMA
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                offers = materialize(offers, "offers")
        return materialize(
            cogroup_by_stripe(edge_blocks, offers).applyInArrow(
                _build_centrality_table, _CENTRALITY_SCHEMA
            ),
            "values",
        )


def _symmetrize_edges(
    links: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted words and the source, target and weight of each edge in both directions."""
    endpoints = pa.chunked_array([*links["one"].chunks, *links["other"].chunks])
    words = endpoints.unique().sort()
    sources = pc.index_in(endpoints, words).to_numpy().astype(np.intp)
    weights = np.tile(links["weight"].to_numpy().astype(float), 2)
    return words, sources, np.roll(sources, len(links)), weights


def _build_edge_blocks(links: pa.Table) -> pa.Table:
    """Group a stripe's incoming edges into one row per source stripe (``partner``).

    Only the first row holds the stripe's words. Edges are symmetric, so two stripes can each derive
    which words the other needs. Both sort them alphabetically, so contributions can be matched by
    position and shuffled without their words.
    """
    words, sources, targets, weights = _symmetrize_edges(links)
    stripe = links["stripe"][0]
    source_stripes = np.concatenate(
        [links[name].to_numpy() for name in ("one_stripe", "other_stripe")]
    )
    incoming = np.flatnonzero(np.roll(source_stripes, len(links)) == stripe.as_py())
    incoming = incoming[np.lexsort((targets[incoming], source_stripes[incoming]))]
    partner_ids, block_starts = np.unique(source_stripes[incoming], return_index=True)
    local_vertices = np.unique(targets[incoming])
    blocks = np.split(incoming, block_starts[1:])
    source_indices = (
        np.unique(sources[block], return_inverse=True)[1] for block in blocks
    )
    return _build_subreddit_table(
        links,
        stripe=pa.repeat(stripe, len(blocks)),
        partner=partner_ids,
        sources=[indices.astype(np.int32).tobytes() for indices in source_indices],
        targets=[
            local_vertices.searchsorted(targets[block]).astype(np.int32).tobytes()
            for block in blocks
        ],
        weights=[weights[block].tobytes() for block in blocks],
        words=pa.ListArray.from_arrays(
            [0, *[len(local_vertices)] * len(blocks)], words.take(local_vertices)
        ),
    )


def _compute_centrality(
    bundles: pa.Table, offers: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stripe's word scores and weighted degrees. Without contributions, scores are 1."""
    bundles = bundles.sort_by("partner")
    targets = np.concatenate(_decode_arrays(bundles["targets"], np.int32))
    weights = np.concatenate(_decode_arrays(bundles["weights"], float))
    weighted_degrees = np.bincount(targets, weights)
    if not len(offers):
        return np.ones(len(weighted_degrees)), weighted_degrees
    incoming = zip(
        offers.sort_by("partner")["offers"],
        _decode_arrays(bundles["sources"], np.int32),
    )
    contributions = np.concatenate(
        [message.values.to_numpy()[sources] for message, sources in incoming]
    )
    return (
        1 - DAMPING + DAMPING * np.bincount(targets, contributions * weights),
        weighted_degrees,
    )


def _compute_contributions(bundles: pa.Table, offers: pa.Table) -> pa.Table:
    """Emit to each partner stripe the score per unit of edge weight of the words adjacent to it."""
    score_per_weight = np.divide(*_compute_centrality(bundles, offers))
    adjacent_vertices = (
        np.flatnonzero(np.bincount(targets))
        for targets in _decode_arrays(bundles["targets"], np.int32)
    )
    contributions = [score_per_weight[vertices] for vertices in adjacent_vertices]
    sender = bundles["stripe"]
    receiver = bundles["partner"]
    return _build_subreddit_table(
        bundles, stripe=receiver, partner=sender, offers=contributions
    )


def _build_centrality_table(bundles: pa.Table, offers: pa.Table) -> pa.Table:
    scores, _ = _compute_centrality(bundles, offers)
    return _build_subreddit_table(
        bundles, word=pc.list_flatten(bundles["words"]), centrality=scores
    )


def _decode_arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(cell.as_buffer(), kind) for cell in column]


def _build_subreddit_table(source: pa.Table, **columns: object) -> pa.Table:
    table = pa.table(columns)
    return table.add_column(
        0, "subreddit", pa.repeat(source["subreddit"][0], len(table))
    )
