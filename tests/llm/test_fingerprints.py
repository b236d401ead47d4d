import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forumlex.llm.fingerprints import (
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.samples import (
    documents,
    apply_random_edits,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, configured, collect_rows

_rng = random.Random(12)
TEXTS = [f"everywhere {random_text(_rng, 400)}" for _ in range(200)]
VARIANTS = {
    1000: TEXTS[0],
    1001: ", ".join(reversed(TEXTS[0].upper().split() * 2)),
    1002: TEXTS[0].replace("everywhere", "nowhereelse"),
    1003: apply_random_edits(_rng, TEXTS[0], 8),
    1004: apply_random_edits(_rng, TEXTS[0], 100),
    1005: TEXTS[1],
}
ROWS = [*edge_case_documents(), *enumerate(TEXTS, 100), *VARIANTS.items()]


@pytest.fixture(scope="module")
def printed(spark):
    docs = documents(spark, ROWS)
    return with_fingerprints(docs, build_lexicon(docs))


def test_lexicon_contains_terms_within_document_frequency_bounds(spark):
    doc_freqs = Counter(word for text in TEXTS for word in set(text.split()))
    terms = [
        (word,) for word, count in doc_freqs.items() if 200**0.2 <= count <= 200**0.8
    ]
    expected = spark.createDataFrame(terms, "word string").select(F.xxhash64("word"))
    assert_same_rows(
        build_lexicon(documents(spark, enumerate(TEXTS))), collect_rows(expected)
    )


def test_preserves_rows_and_non_text_columns_without_python_udfs(
    spark, printed, capsys
):
    assert_same_rows(
        printed.drop("fingerprint"), collect_rows(documents(spark, ROWS).drop("text"))
    )
    printed.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_fingerprint_depends_only_on_lexicon_terms(printed):
    fingerprints = dict(printed.select("doc_id", "fingerprint").collect())
    assert (
        fingerprints[100]
        == fingerprints[1000]
        == fingerprints[1001]
        == fingerprints[1002]
    )
    assert fingerprints[0] == fingerprints[1] == fingerprints[2]
    assert len({fingerprints[n] for n in (0, 3, 4, 5, *range(100, 300))}) == 204


def test_similarity_decreases_with_more_edits(printed):
    original = printed.where("doc_id = 100").first().fingerprint
    similarity = dict(
        printed.select(
            "doc_id", fingerprint_similarity(F.col("fingerprint"), F.lit(original))
        ).collect()
    )
    assert (
        1 == similarity[1000] > similarity[1003] > similarity[1004] > similarity[1005]
    )
    assert max(similarity[n] for n in range(101, 300)) < similarity[1003]


def test_nearly_all_texts_match_original_when_last_quarter_is_replaced(spark):
    next_texts = [*TEXTS[1:], TEXTS[0]]
    spliced = [
        " ".join(a.split()[:300] + b.split()[:100]) for a, b in zip(TEXTS, next_texts)
    ]
    originals = documents(spark, enumerate(TEXTS))
    lexicon = build_lexicon(originals)

    def compute_fingerprints(alias, texts):
        df = with_fingerprints(documents(spark, enumerate(texts)), lexicon)
        return df.select("doc_id", F.col("fingerprint").alias(alias))

    candidates = compute_fingerprints("spliced", spliced).join(
        compute_fingerprints("other", next_texts), "doc_id"
    )
    original = F.col("own")
    is_match = fingerprint_similarity(
        original, F.col("spliced")
    ) > fingerprint_similarity(original, F.col("other"))
    assert (
        compute_fingerprints("own", TEXTS)
        .join(candidates, "doc_id")
        .where(is_match)
        .count()
        >= 196
    )


def test_fingerprints_are_unchanged_with_broadcast_join_disabled(spark, printed):
    expected = collect_rows(printed)
    docs = documents(spark, ROWS)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(with_fingerprints(docs, build_lexicon(docs)), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_single_null_document(spark, rows):
    docs = documents(spark, rows)
    fingerprint = F.col("fingerprint")
    actual = with_fingerprints(docs, build_lexicon(docs)).select(
        fingerprint_similarity(fingerprint, fingerprint)
    )
    assert_same_rows(actual, [(1.0,)] * len(rows))
