import math

import numpy as np

from forumlex.llm.embedding_dedup import cluster_embeddings
from forumlex.llm.quantizer import ProductQuantizer
from tests.llm.samples import make_frame, reference_components
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosines):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_adjacency(vectors, labels):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    return adjacency & ~np.eye(len(vectors), dtype=bool)


def table(spark, vectors, labels):
    return make_frame(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )


def test_estimated_distances_are_within_quantization_error():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(2_000, 32)))
    quantizer = ProductQuantizer(vectors[:1_000], lists=8)
    members = vectors[quantizer.probes(vectors, 1)[:, 0] == 3]
    codes, errors = quantizer.encode(members, np.full(len(members), 3))
    estimates = np.sqrt(np.maximum(quantizer.squared_distances(codes, 3, vectors), 0))
    exact_distances = np.linalg.norm(members[:, None] - vectors, axis=2)
    assert (np.abs(estimates - exact_distances) <= errors[:, None] + 1e-3).all()
    assert errors.mean() < 0.4


def test_probing_all_lists_with_small_tiles_counts_each_edge_once(spark):
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(40, 18)))[[0] * 200 + [*range(40)] * 5]
    vectors = make_vectors_at_cosine(rng, centroids, rng.uniform(0.93, 0.99, 400))[
        [*range(400), *range(50)]
    ]
    labels = np.arange(450) % 2
    adjacency = brute_force_adjacency(vectors, labels)
    components = reference_components(np.argwhere(adjacency).tolist())
    roots = [components.get(n, n) for n in range(450)]
    actual = cluster_embeddings(
        table(spark, vectors, labels), lists=6, probes=6, rows_per_tile=30
    )
    expected = [
        (n, int(adjacency[n].sum()), root, n == root) for n, root in enumerate(roots)
    ]
    assert_same_rows(actual, expected)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(2_000, 64)))
    neighbors = make_vectors_at_cosine(rng, originals, np.tile([0.9301, 0.9299], 1_000))
    vectors = np.vstack([originals, 7 * neighbors])
    labels = np.zeros(4_000, int)
    expected_degrees = brute_force_adjacency(vectors, labels).sum(axis=1)
    clusters = cluster_embeddings(
        table(spark, vectors, labels), max_sample_values=64 * 500
    )
    actual_degrees = clusters.orderBy("vec_id").toPandas()["n_links"].to_numpy()
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.97 * expected_degrees.sum()


def test_high_recall_with_many_inverted_lists(spark):
    rng = np.random.default_rng(3)
    originals = l2_normalize(rng.normal(size=(5_000, 64)))
    vectors = np.vstack(
        [originals, make_vectors_at_cosine(rng, originals, np.full(5_000, 0.9301))]
    )
    df = table(spark, vectors, np.zeros(10_000, int))
    clusters = cluster_embeddings(df, lists=1_000, max_sample_values=64 * 1_000)
    assert clusters.where("n_links = 1").count() >= 0.99 * 10_000


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (32, [1.0, 2.0], 2)]
    rows += [(33, [1.0, 2.0, 0.0], 1), (None, [1.0, 2.0], 1)]
    duplicates = [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [1e300, 2e300], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    expected += [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert_same_rows(
        cluster_embeddings(make_frame(spark, rows + duplicates, SCHEMA)), expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert_same_rows(cluster_embeddings(make_frame(spark, [], SCHEMA)), [])
