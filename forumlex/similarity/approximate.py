"""Approximate nearest neighbours by cosine similarity, for vectors with any number of words.

Cosine similarity is a sum of weight products, one per shared word. Most are never computed:

* The most frequent words match almost every pair. They are pruned whenever the two vectors' norms
  over those words bound their contribution to a fraction of the similarity threshold.
* The remaining products are sampled with probability proportional to their magnitude, as in DIMSUM
  (Zadeh and Carlsson, 2013), which gives an unbiased estimate of their sum.

Candidate pairs are then rescored over all their words. A true neighbour can be missed, but every
reported similarity is exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlex.plans.joins import lookup_join, threshold_join
from forumlex.plans.top_k import top_per_group
from forumlex.similarity.vectors import DEFAULT_NEIGHBOURS, TIE_DECIMALS
from forumlex.sources.scratch import materialize

# Expected number of sampled products for a pair right at the similarity threshold.
SAMPLES_PER_NEIGHBOUR = 16

# Maximum fraction of the similarity threshold that the pruned words can contribute. They usually
# contribute far less, which offsets most of the sampling error.
COMMON_WORDS_FRACTION = 0.65

_HASH_BUCKETS = 2**24
_TIERS_PER_DOUBLING = 4
_NEIGHBOUR_ALIASES = {
    "name": "neighbour",
    "weight": "their_weight",
    "tail": "their_tail",
}


def approximate_neighbours(
    vectors: DataFrame, limit: int = DEFAULT_NEIGHBOURS, min_similarity: float = 0.2
) -> DataFrame:
    """Return up to ``limit`` ranked neighbours per ``name`` that reach ``min_similarity``.

    ``vectors`` must include ``word_id`` and ``holders`` (document frequency), as returned by
    ``tf_idf``.
    """
    postings = materialize(_build_postings(vectors), "postings")
    profiles = materialize(_build_profiles(postings, limit, min_similarity), "profiles")
    # Duplicate vectors always tie, so only the first few by name can appear in any top-k result.
    representatives = top_per_group(profiles, ["digest"], ["name"], limit + 1).select(
        "name"
    )
    index_postings = lookup_join(
        postings, representatives, ["name"]
    ).withColumnsRenamed(_NEIGHBOUR_ALIASES)
    query_postings = postings.join(profiles.select("name", "bar"), "name")

    candidates = _promising(
        materialize(
            _estimate_similarities(query_postings, index_postings), "estimates"
        ),
        limit,
    )
    scored = _compute_exact_cosines(candidates, postings, profiles).filter(
        F.col("similarity") >= min_similarity
    )
    return top_per_group(scored, ["name"], [F.desc("similarity"), "neighbour"], limit)


def _build_postings(vectors: DataFrame) -> DataFrame:
    """Build L2-normalized postings for the words that occur in more than one vector.

    ``tail`` is the vector's norm over the words in the same or a higher document frequency tier.
    """
    tiered = vectors.withColumn(
        "tier", F.floor(F.log2("holders") * _TIERS_PER_DOUBLING)
    )
    vector_window = Window.partitionBy("name")
    tier_sums = tiered.groupBy("name", "tier").agg(
        F.sum(F.col("weight") ** 2).alias("squares")
    )
    norms = tier_sums.select(
        "name",
        "tier",
        F.sqrt(F.sum("squares").over(vector_window)).alias("length"),
        F.sqrt(F.sum("squares").over(vector_window.orderBy(F.desc("tier")))).alias(
            "tail"
        ),
    )
    shared_words = lookup_join(
        tiered.filter(F.col("holders") > 1), norms, ["name", "tier"]
    )
    normalized_cols = [
        (F.col(name) / F.col("length")).alias(name) for name in ("weight", "tail")
    ]
    return shared_words.select(
        "name",
        "word_id",
        "holders",
        _uniform_word_hash().alias("lot"),
        *normalized_cols
    )


def _uniform_word_hash() -> Column:
    """Hash each word to a deterministic, uniformly distributed value in (0, 1]."""
    return (F.pmod(F.xxhash64("word"), F.lit(_HASH_BUCKETS)) + 1) / _HASH_BUCKETS


def _build_profiles(
    postings: DataFrame, limit: int, min_similarity: float
) -> DataFrame:
    """Compute each vector's word count (``words``), ``digest`` and similarity threshold (``bar``).

    A single word can raise the threshold: its top-weighted postings give a lower bound on the
    similarity of the top ``limit`` neighbours.
    """
    top_postings = top_per_group(postings, ["word_id"], [F.desc("weight")], limit + 1)
    weight_cutoffs = top_postings.filter(F.col("rank") == limit + 1).selectExpr(
        "word_id", "weight AS floor"
    )
    return (
        lookup_join(postings, weight_cutoffs, ["word_id"], "left")
        .groupBy("name")
        .agg(
            F.count("*").alias("words"),
            F.bit_xor(F.xxhash64("word_id", F.col("weight").cast("float"))).alias(
                "digest"
            ),
            F.greatest(
                F.max(F.col("weight") * F.col("floor")), F.lit(min_similarity)
            ).alias("bar"),
        )
    )


def _estimate_similarities(
    query_postings: DataFrame, index_postings: DataFrame
) -> DataFrame:
    """Return the pairs that could reach the threshold, with an ``estimate`` over unpruned words.

    A product is sampled if it is at least the sample weight times its word's hash (``lot``).
    """
    product = F.col("weight") * F.col("their_weight")
    sample_weight = F.col("bar") / SAMPLES_PER_NEIGHBOUR
    passes_norm_bound = F.col("tail") * F.col(
        "their_tail"
    ) >= COMMON_WORDS_FRACTION * F.col("bar")
    samples = threshold_join(
        query_postings,
        index_postings.drop("lot"),
        key="word_id",
        key_rows="holders",
        measures=["their_weight", "their_tail"],
        condition=passes_norm_bound & (product >= sample_weight * F.col("lot")),
    )
    return (
        samples.filter("name != neighbour")
        .groupBy("name", "neighbour", "bar")
        .agg(F.sum(F.greatest(product, sample_weight)).alias("estimate"))
        .filter(F.col("estimate") >= (1 - COMMON_WORDS_FRACTION) * F.col("bar"))
        .drop("bar")
    )


def _promising(estimates: DataFrame, limit: int) -> DataFrame:
    """Prune candidate pairs whose estimate is far below their vector's top ``limit`` estimates."""
    top_estimates = top_per_group(estimates, ["name"], [F.desc("estimate")], limit)
    thresholds = top_estimates.filter(F.col("rank") == limit).selectExpr(
        "name", "estimate AS bar"
    )
    within_margin = F.col("estimate") >= (1 - COMMON_WORDS_FRACTION) * F.col("bar")
    return estimates.join(thresholds, "name", "left").filter(
        F.isnull("bar") | within_margin
    )


def _compute_exact_cosines(
    pairs: DataFrame, postings: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute each pair's exact cosine similarity and return it in both directions.

    The words of the vector with fewer entries are looked up in the other vector.
    """
    for key, side in (("name", "own"), ("neighbour", "theirs")):
        vector_sizes = profiles.select(
            F.col("name").alias(key), F.struct("words", "name").alias(side)
        )
        pairs = pairs.join(vector_sizes, key)
    canonical_pairs = pairs.select(
        F.least("own", "theirs")["name"].alias("name"),
        F.greatest("own", "theirs")["name"].alias("neighbour"),
    )
    weights = postings.select("name", "word_id", "weight")
    cosine = F.round(F.sum(F.col("weight") * F.col("their_weight")), TIE_DECIMALS)
    similarities = (
        lookup_join(weights, canonical_pairs.distinct(), ["name"])
        .join(weights.withColumnsRenamed(_NEIGHBOUR_ALIASES), ["neighbour", "word_id"])
        .groupBy("name", "neighbour")
        .agg(cosine.alias("similarity"))
    )
    symmetric_pairs = F.stack(F.lit(2), "name", "neighbour", "neighbour", "name")
    return similarities.select(symmetric_pairs.alias("name", "neighbour"), "similarity")
