"""Exact cosine nearest neighbours for vectors with few words, without an all-pairs comparison.

A frequent word occurs in a large share of all vectors, so a self-join on words is quadratic.
Three pruning steps avoid that, and none of them can drop a true neighbour:

1. Among vectors that are identical on all shared words, only the first few by name can appear in
   a top-k result, because ties are broken by name. The rest are queried but not indexed.
2. The top-weighted postings for a vector's words guarantee a minimum similarity. This gives a
   lower bound that every neighbour must reach.
3. All postings are searched with an L2 norm bound (Anastasiu and Karypis, L2AP, 2014): if w is the
   rarest word that two vectors share, their cosine is at most the product of their weights for w
   plus the product of their norms over the more frequent words. For frequent words, this rarely
   reaches the lower bound.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlex.plans.joins import lookup_join, threshold_join
from forumlex.plans.top_k import top_per_group
from forumlex.similarity.vectors import DEFAULT_NEIGHBOURS, TIE_DECIMALS, with_holders
from forumlex.sources.scratch import materialize

_NEIGHBOUR_ALIASES = {
    "name": "neighbour",
    "weight": "their_weight",
    "rest": "their_rest",
}


def nearest_neighbours(
    signatures: DataFrame, limit: int = DEFAULT_NEIGHBOURS, min_similarity: float = 0.0
) -> DataFrame:
    """Return the top neighbours per ``name``, with ``similarity``, ``shared_words`` and ``rank``.

    ``signatures`` is a materialized table of vectors that each have a bounded number of words. A
    higher ``min_similarity`` leaves fewer pairs to score.
    """
    packed = materialize(_pack_vectors(signatures), "packed")
    representatives = top_per_group(packed, ["entries"], ["name"], limit + 1)
    query_postings = _unpack_vectors(packed)
    index_postings = materialize(
        _unpack_vectors(representatives).withColumnsRenamed(_NEIGHBOUR_ALIASES),
        "offered",
    )

    upper_bound = F.col("weight") * F.col("their_weight") + F.col("rest") * F.col(
        "their_rest"
    )
    candidates = threshold_join(
        _with_similarity_lower_bound(
            query_postings, index_postings, limit, min_similarity
        ),
        index_postings,
        key="word_id",
        key_rows="holders",
        measures=["their_weight", "their_rest"],
        condition=upper_bound >= F.col("bar") - 2 * 10.0**-TIE_DECIMALS,
    )
    order = [F.round("similarity", TIE_DECIMALS).desc(), "neighbour"]
    scored = _compute_exact_cosines(candidates, packed).filter(
        F.col("similarity") >= min_similarity
    )
    return top_per_group(scored, ["name"], order, limit)


def _pack_vectors(signatures: DataFrame) -> DataFrame:
    """L2-normalize each vector, then collect its shared words into one ``entries`` array.

    An entry's ``rest`` is the vector's norm over the more frequent words.
    """
    vector_window = Window.partitionBy("name").orderBy(F.desc("holders"), "word_id")
    full_window = vector_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_window = vector_window.rowsBetween(Window.unboundedPreceding, -1)
    sum_squares = F.sum(F.col("weight") ** 2)
    normalized = with_holders(signatures).withColumns(
        {
            "weight": F.col("weight") / F.sqrt(sum_squares.over(full_window)),
            "rest": F.coalesce(
                F.sqrt(sum_squares.over(prefix_window) / sum_squares.over(full_window)),
                F.lit(0.0),
            ),
        }
    )
    entries = F.sort_array(
        F.collect_list(F.struct("word_id", "holders", "weight", "rest"))
    )
    return (
        normalized.filter(F.col("holders") > 1)
        .groupBy("name")
        .agg(entries.alias("entries"))
    )


def _unpack_vectors(packed: DataFrame) -> DataFrame:
    return packed.select("name", F.inline("entries"))


def _with_similarity_lower_bound(
    query_postings: DataFrame,
    index_postings: DataFrame,
    limit: int,
    min_similarity: float,
) -> DataFrame:
    """Add ``bar``, a lower bound on each vector's top-k similarities, at least ``min_similarity``."""
    top_postings = top_per_group(
        index_postings, ["word_id"], [F.desc("their_weight"), "neighbour"], limit + 1
    )
    partial_scores = (
        lookup_join(
            query_postings,
            top_postings.select("word_id", "neighbour", "their_weight"),
            ["word_id"],
        )
        .filter("name != neighbour")
        .groupBy("name", "neighbour")
        .agg(F.sum(F.col("weight") * F.col("their_weight")).alias("bar"))
    )
    lower_bounds = top_per_group(
        partial_scores, ["name"], [F.desc("bar")], limit
    ).filter(F.col("rank") == limit)
    joined = lookup_join(
        query_postings, lower_bounds.select("name", "bar"), ["name"], "left"
    )
    return joined.withColumn("bar", F.greatest("bar", F.lit(min_similarity)))


def _compute_exact_cosines(candidates: DataFrame, packed: DataFrame) -> DataFrame:
    pairs = (
        candidates.select("name", "neighbour").filter("name != neighbour").distinct()
    )
    vector_arrays = packed.select("name", "entries.word_id", "entries.weight")
    for key, side in (("neighbour", "their"), ("name", "own")):
        pairs = pairs.join(
            vector_arrays.toDF(key, f"{side}_words", f"{side}_weights"), key
        )
    match_position = F.array_position("their_words", F.col("word_id")).cast("int")
    product = F.get("own_weights", "index") * F.element_at(
        "their_weights", match_position
    )
    return (
        pairs.select("*", F.posexplode("own_words").alias("index", "word_id"))
        .filter(match_position > 0)
        .groupBy("name", "neighbour")
        .agg(
            F.sum(product).alias("similarity"),
            F.count("*").cast("int").alias("shared_words"),
        )
    )
