"""Cluster subreddits into families: connected components over shared signature words.

A single bot message can connect a third of all subreddits to each other, so edges are counted in
aggregate rather than enumerated. With its words sorted by descending document frequency, a
signature has several *prefixes*: its first five words, its first six, and so on. Two signatures
are adjacent if and only if one pair of their prefixes ends in their fifth shared word. This does
not depend on any later words, so each distinct prefix is compared once for all signatures that
share it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlex.plans.joins import tiled_join, lookup_join
from forumlex.similarity.components import connected_components
from forumlex.similarity.vectors import with_holders
from forumlex.sources.scratch import materialize, with_row_ids

MIN_SHARED_WORDS = 5


def find_families(
    names: DataFrame, signatures: DataFrame, min_shared: int = MIN_SHARED_WORDS
) -> DataFrame:
    """Return each ``name`` with its ``family``, ``family_size`` and degree (``links``).

    Two names are adjacent if their signatures share at least ``min_shared`` words. A family is a
    connected component, labelled with its minimum name.
    """
    if min_shared < 2:
        raise ValueError(f"min_shared must be at least 2, not {min_shared}")
    signature_prefixes = materialize(
        _build_prefixes(signatures, min_shared), "openings"
    )
    prefixes = with_row_ids(
        signature_prefixes.groupBy("words").agg(
            F.min("name").alias("first"), F.count("*").alias("owners")
        ),
        "id",
    )
    matches = materialize(_match_prefixes(prefixes, min_shared), "matches")
    connected = lookup_join(
        signature_prefixes,
        _with_partner_counts(prefixes, matches, min_shared),
        ["words"],
    )
    degrees = connected.groupBy("name").agg(F.sum("partners").alias("links"))

    # Names that share a prefix with any partners are all connected, so the first represents them.
    edges = connected.select("name", "first").union(
        matches.select("one.first", "other.first")
    )
    endpoints = F.greatest("name", "first").alias("high"), F.least(
        "name", "first"
    ).alias("low")
    components = connected_components(
        edges.filter("name != first").select(*endpoints)
    ).toDF("name", "family")
    family_sizes = components.groupBy("family").agg(
        (F.count("*") + 1).alias("family_size")
    )

    joined = names.join(degrees, "name", "left").join(components, "name", "left")
    labelled = joined.withColumn("family", F.coalesce("family", "name"))
    result = lookup_join(labelled, family_sizes, ["family"], "left").fillna(
        {"family_size": 1, "links": 0}
    )
    return result.select("name", "family", "family_size", "links")


def _build_prefixes(signatures: DataFrame, min_shared: int) -> DataFrame:
    """Return one row per ``name`` and prefix (``words``), excluding words unique to one signature."""
    entries = F.sort_array(F.collect_list(F.struct("holders", "word_id")), asc=False)
    prefix_lengths = F.sequence(F.lit(min_shared), F.size("words"))
    return (
        with_holders(signatures)
        .filter(F.col("holders") > 1)
        .groupBy("name")
        .agg(entries["word_id"].alias("words"))
        .filter(F.size("words") >= min_shared)
        .withColumn("length", F.explode(prefix_lengths))
        .select("name", F.slice("words", 1, F.col("length")).alias("words"))
    )


def _match_prefixes(prefixes: DataFrame, min_shared: int) -> DataFrame:
    """Pair distinct prefixes (``one``, ``other``) that end in their ``min_shared``-th shared word.

    The join key is that word plus the previous shared word, which is far more selective than either.
    """
    preceding_words = F.slice(
        "words", min_shared - 1, F.size("words") - (min_shared - 1)
    )
    keyed = prefixes.select(
        F.struct("id", "first", "owners", "words").alias("one"),
        F.element_at("words", -1).alias("last"),
        F.explode(preceding_words).alias("earlier"),
    )
    join_keys = ["last", "earlier"]
    candidates = lookup_join(
        keyed, keyed.groupBy(*join_keys).count().filter("count > 1"), join_keys
    )
    shared_words = F.array_intersect("one.words", "other.words")
    return (
        tiled_join(
            candidates, candidates.withColumnRenamed("one", "other"), join_keys, "count"
        )
        .filter("one.id < other.id")
        .filter(F.slice(shared_words, min_shared - 1, 2) == F.array("earlier", "last"))
        .select(
            *(F.col(side).dropFields("words").alias(side) for side in ("one", "other"))
        )
    )


def _with_partner_counts(
    prefixes: DataFrame, matches: DataFrame, min_shared: int
) -> DataFrame:
    """Return the prefixes that produce edges, with the edge count per signature as ``partners``."""
    self_matches = prefixes.filter(
        (F.size("words") == min_shared) & (F.col("owners") > 1)
    )
    partner_counts = (
        self_matches.selectExpr("id", "owners - 1 AS partners")
        .union(matches.select("one.id", "other.owners"))
        .union(matches.select("other.id", "one.owners"))
    )
    return prefixes.join(
        partner_counts.groupBy("id").agg(F.sum("partners").alias("partners")), "id"
    )
