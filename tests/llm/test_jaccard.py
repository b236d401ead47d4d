import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from forumlex.llm.batches import flatten_lists
from forumlex.llm.jaccard import cluster_near_duplicates, find_similar_pairs
from forumlex.llm.signature_tree import SignatureJoin
from tests.llm.samples import (
    documents,
    apply_random_edits,
    reference_components,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows

THRESHOLD = Fraction(85, 100)


def shingles(text, width=4):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_links(sets):
    return {
        (min(left_id, right_id), max(left_id, right_id))
        for (left_id, left_set), (right_id, right_set) in combinations(sets, 2)
        if None not in (left_id, right_id)
        and left_set
        and not left_set.isdisjoint(right_set)
        if Fraction(len(left_set & right_set), len(left_set | right_set)) >= THRESHOLD
    }


def make_signature_join(sets, right_indices=()):
    tokens, offsets = flatten_lists(pa.array([sorted(tokens) for tokens in sets]))
    return SignatureJoin(
        tokens, offsets, np.isin(np.arange(len(sets)), right_indices), THRESHOLD
    )


def make_similar_sets(rng, size, num_sets, max_edits):
    base = rng.sample(range(10**6), size)
    extra = [10**6 + token for token in base]
    edit_counts = (rng.randint(0, max_edits) for _ in range(num_sets))
    return [
        {*rng.sample(base, size - n), *rng.sample(extra, n // 2)} for n in edit_counts
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    original = random_text(rng, 150)
    boilerplate = random_text(rng, 60)
    words = random_text(rng, 23).split()
    texts = [apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(150)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(0, 12))}" for _ in range(60)
    ]
    texts.append(random_text(rng, 200))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    texts += ["Two Words", "two\twords\n", "two\xa0words", "É", "é"]
    rng.shuffle(texts)
    return edge_case_documents() + list(enumerate(texts, 100))


@pytest.mark.parametrize("right", [(), range(0, 400, 3)])
def test_signature_join_matches_brute_force(right):
    rng = random.Random(10)
    sets = [
        tokens
        for _ in range(40)
        for tokens in make_similar_sets(rng, rng.randint(10, 200), 10, 9)
    ]
    expected = brute_force_links(list(enumerate(sets)))
    expected = [
        pair
        for pair in expected
        if not right or (pair[0] in right) != (pair[1] in right)
    ]
    actual = [
        tuple(sorted(pair))
        for pairs in make_signature_join(sets, right).links()
        for pair in zip(*pairs)
    ]
    assert sorted(actual) == sorted(expected)
    components = reference_components(expected)
    assert make_signature_join(sets, right).components().tolist() == [
        components.get(n, n) for n in range(400)
    ]


@pytest.mark.parametrize(("families", "members"), [(1_000, 2), (1, 2_000)])
def test_signature_join_prunes_most_pairs(families, members):
    rng = random.Random(11)
    sets = [
        tokens
        for _ in range(families)
        for tokens in make_similar_sets(rng, rng.randint(50, 900), members, 2)
    ]
    join = make_signature_join(sets)
    assert len(set(join.components())) == families
    assert join.node_pairs_tested < 0.1 * len(sets) ** 2 / 2


@pytest.mark.parametrize("options", [{}, {"tokens_per_tile": 8_000}])
def test_clusters_match_brute_force(spark, corpus, options):
    sets = [(doc_id, shingles(text)) for doc_id, text in corpus]
    components = reference_components(brute_force_links(sets))
    actual = cluster_near_duplicates(documents(spark, corpus), 4, 0.85, **options)
    assert_same_rows(
        actual, [(n, len(ngrams), components.get(n, n)) for n, ngrams in sets]
    )


def test_similar_pairs_include_all_edges_between_distinct_sets(spark, corpus):
    sets = [(doc_id, shingles(text)) for doc_id, text in corpus if doc_id is not None]
    min_ids = {
        ngrams: doc_id
        for doc_id, ngrams in sorted(sets, key=lambda entry: -entry[0])
        if ngrams
    }
    edges = brute_force_links([(doc_id, ngrams) for ngrams, doc_id in min_ids.items()])
    expected = [
        (n, min_ids[ngrams], True)
        for n, ngrams in sets
        if ngrams and n != min_ids[ngrams]
    ]
    expected += [(high_id, low_id, False) for low_id, high_id in edges]
    assert_same_rows(
        find_similar_pairs(documents(spark, corpus), 4, 0.85, 20_000), expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert_same_rows(cluster_near_duplicates(documents(spark, [])), [])
