"""I-Match fingerprints with lexicon randomisation (Chowdhury et al., 2002; Kołcz et al., 2004).

Very common and very rare terms do little to identify a document, so the lexicon is limited to a
band of inverse document frequency (IDF). A fingerprint is the hash of a text's sorted distinct
lexicon terms, followed by the same hash for random subsets of the lexicon. An edit changes only
the hashes of the subsets it affects. The subsets decrease in size, so that some hashes stay the
same after larger edits to longer texts. Everything here runs in the JVM.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.llm.documents import BROADCAST_BYTES, null_as_empty
from forumlex.plans.barrier import with_columns_once
from forumlex.plans.joins import lookup_join_materialized
from forumlex.sources.scratch import materialize

IDF_BAND = (0.2, 0.8)
SUBSETS_PER_SIZE = 8
# Inverse sampling rates: a subset with rarity N contains one in N lexicon terms.
SUBSET_RARITIES = (8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096)
# A text with fewer lexicon terms than this uses all of its terms for the primary hash.
MIN_TERMS = 5
_NO_TERMS = ""
_SEPARATOR = ":"


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Materialize the hashed ``term``s whose log(N / frequency) / log(N) is in ``idf_band``."""
    num_docs = docs.count()
    max_doc_freq, min_doc_freq = (math.pow(num_docs, 1 - idf) for idf in idf_band)
    terms = docs.select(
        F.explode_outer(_hash_terms(null_as_empty("text"))).alias("term")
    )
    lexicon = (
        terms.groupBy("term")
        .count()
        .filter(F.col("count").between(min_doc_freq, max_doc_freq))
    )
    return materialize(lexicon.select("term").dropna(), "lexicon")


def with_fingerprints(
    docs: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replace the ``text`` column of ``docs`` with a ``fingerprint`` column.

    Terms are lowercased runs of letters and digits, and null text is treated as empty. Identical
    texts have identical fingerprints. Null ids and duplicate rows are preserved, and an existing
    ``fingerprint`` column is overwritten. No shuffle is needed if ``docs`` is partitioned by
    ``keys`` and the lexicon is small enough to broadcast.
    """
    payload_names = docs.drop(*keys, "text", "fingerprint").columns
    row = F.struct(
        *keys, *(F.col(f"`{name.replace('`', '``')}`") for name in payload_names)
    )
    key_names = [f"key_{i}" for i in range(len(keys))]
    rows = docs.select(*keys, row, null_as_empty("text")).toDF(
        *key_names, "row", "text"
    )
    row_hash = F.xxhash64(F.to_json("row"), "text")
    tokenized = with_columns_once(
        rows, {"identity": row_hash, "terms": _hash_terms(F.col("text"))}
    )
    payload = F.struct("row", F.xxhash64(F.sort_array("terms")).alias("all_terms"))
    # Prepend a null sentinel term to carry the payload, so it is not repeated for every term.
    term_col = F.explode_outer(
        F.concat(F.array(F.lit(None).cast("long")), "terms")
    ).alias("term")
    exploded = tokenized.withColumn("whole", payload).select(
        *key_names, "identity", "whole", term_col
    )
    exploded = exploded.withColumn(
        "whole", F.when(F.col("term").isNull(), F.col("whole"))
    )
    flagged_lexicon = lexicon.withColumn("listed", F.lit(True))
    joined = lookup_join_materialized(
        exploded, flagged_lexicon, ["term"], "left", BROADCAST_BYTES
    )
    aggregated = (
        joined.filter("listed OR term IS NULL")
        .groupBy(*key_names, "identity")
        .agg(
            F.sort_array(F.array_distinct(F.collect_list("term"))).alias("terms"),
            F.first("whole", ignorenulls=True).alias("whole"),
            F.count("whole").cast("int").alias("copies"),
        )
    )
    fingerprint = _fingerprint(F.col("terms"), F.col("whole.all_terms"))
    fingerprint_per_row = F.explode_outer(
        F.array_repeat(fingerprint, F.col("copies"))
    ).alias("fingerprint")
    # Select the keys from the grouping columns so Spark knows the partitioning is preserved.
    payload_cols = [F.col("whole.row")[name].alias(name) for name in payload_names]
    key_cols = [F.col(name).alias(key) for name, key in zip(key_names, keys)]
    return aggregated.select(*key_cols, *payload_cols, fingerprint_per_row)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes, ignoring subsets empty in both fingerprints."""

    def compare_hashes(left_hash: Column, right_hash: Column) -> Column:
        return F.when(
            (left_hash != _NO_TERMS) | (right_hash != _NO_TERMS),
            left_hash == right_hash,
        )

    hashes = (F.split(fingerprint, _SEPARATOR) for fingerprint in (left, right))
    comparisons = F.array_compact(F.zip_with(*hashes, compare_hashes))
    return F.size(F.array_remove(comparisons, False)) / F.size(comparisons)


def _hash_terms(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _fingerprint(terms: Column, all_terms_hash: Column) -> Column:
    def hash_subsets(rarity: int) -> Column:
        def get_bucket(term: Column) -> Column:
            return F.pmod(F.xxhash64(term, F.lit(rarity)), F.lit(rarity))

        def hash_buckets(sampled_terms: Column) -> Column:
            bucket_ids = F.sequence(F.lit(0), F.lit(SUBSETS_PER_SIZE - 1))
            subsets = F.transform(
                bucket_ids,
                lambda n: F.filter(sampled_terms, lambda term: get_bucket(term) == n),
            )
            return F.transform(subsets, _short_hash)

        sampled_terms = F.filter(
            terms, lambda term: get_bucket(term) < SUBSETS_PER_SIZE
        )
        return F.flatten(F.transform(F.array(sampled_terms), hash_buckets))

    primary_hash = F.when(F.size(terms) >= MIN_TERMS, F.xxhash64(terms)).otherwise(
        all_terms_hash
    )
    return F.concat_ws(
        _SEPARATOR, F.hex(primary_hash), *map(hash_subsets, SUBSET_RARITIES)
    )


def _short_hash(terms: Column) -> Column:
    high_bits = F.shiftrightunsigned(F.xxhash64(terms), 32)
    return F.when(F.size(terms) > 0, F.hex(high_bits)).otherwise(_NO_TERMS)
