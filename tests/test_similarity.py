"""Test neighbours, families and clusters against dense brute force on synthetic word counts."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from forumlex.similarity.components import connected_components
from forumlex.similarity.families import find_families
from forumlex.sources.scratch import materialize
from tests.awkward_forum import WORDS
from tests.support import assert_same_rows

COUNT_SCHEMA = "name string, word string, occurrences bigint"


@pytest.fixture(scope="module")
def copied_counts(spark):
    """Themed vocabularies: a third duplicate the largest, and one has only the shared word."""
    rng = random.Random(6)
    vocabularies = {"bland": Counter()}
    for number in range(100):
        theme = WORDS[number % 8 * 30 :][:45]
        words = rng.choices(theme, range(45, 0, -1), k=rng.randint(1, 80)) + rng.sample(
            WORDS, 2
        )
        vocabularies[f"club{number}"] = Counter(words)
    vocabularies |= {f"copy{number}": Counter(WORDS[:7] * 11) for number in range(50)}
    rows = [
        (name, word, count)
        for name, words in vocabularies.items()
        for word, count in {**words, "everywhere": 2}.items()
    ]
    return materialize(spark.createDataFrame(rows, COUNT_SCHEMA), "counts")


@pytest.fixture(params=["copied_counts", "sample_counts"])
def counts(request):
    return request.getfixturevalue(request.param)


def to_dense_matrix(df, value_col: str) -> pd.DataFrame:
    return (
        df.toPandas().pivot(index="name", columns="word", values=value_col).fillna(0.0)
    )


def normalize_rows(matrix: pd.DataFrame) -> pd.DataFrame:
    norms = np.linalg.norm(matrix, axis=1)
    return matrix[norms > 0].div(norms[norms > 0], axis=0)


def normalized_tf_idf(term_counts: pd.DataFrame) -> pd.DataFrame:
    return normalize_rows(
        term_counts * np.log(len(term_counts) / (term_counts > 0).sum())
    )


def reference_neighbours(
    similarities: pd.DataFrame, min_similarity: float
) -> list[tuple]:
    neighbours = []
    for name, row in similarities.iterrows():
        candidates = row[
            (row >= min_similarity) & (row > 0) & (row.index != name)
        ].items()
        nearest = sorted(candidates, key=lambda entry: (-round(entry[1], 9), entry[0]))[
            :5
        ]
        neighbours += [
            (name, *neighbour, rank) for rank, neighbour in enumerate(nearest, 1)
        ]
    return neighbours


def test_counts_shared_boilerplate_links_without_enumerating_pairs(spark):
    size = 20_000
    words_expr = "array('this', 'post', 'was', 'made', 'by', 'a', 'bot', concat('own', id div 3))"
    words_df = spark.range(size).selectExpr(
        "string(id) AS name", f"explode({words_expr}) AS word"
    )
    families_df = find_families(words_df.select("name").distinct(), words_df)
    summary_df = families_df.groupBy("family", "family_size", "links").count()
    assert_same_rows(summary_df, [("0", size, size - 1, size)])


@pytest.mark.parametrize("nodes_per_task", [1, 1000])
def test_path_and_star_graphs_each_form_one_component(spark, nodes_per_task):
    path_nodes = random.Random(8).sample(range(40), 40)
    edges = [(max(edge), min(edge)) for edge in pairwise(path_nodes)]
    edges += [(200, leaf) for leaf in range(100, 200)]
    roots = connected_components(
        spark.createDataFrame(edges, "high int, low int"), nodes_per_task
    )
    assert_same_rows(
        roots, [(n, 0) for n in range(1, 40)] + [(n, 100) for n in range(101, 201)]
    )


def reference_clusters(term_counts: pd.DataFrame) -> list[tuple]:
    vectors = normalized_tf_idf(term_counts)
    token_totals = term_counts.sum(axis=1)
    seeds = sorted(vectors.index, key=lambda name: (-token_totals[name], name))[:12]
    points = vectors.to_numpy()
    centroids = vectors.loc[seeds].to_numpy(copy=True)

    def compute_similarities():
        return points @ centroids.T / np.linalg.norm(centroids, axis=1)

    for _ in range(10):
        assignments = compute_similarities().round(9).argmax(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    cluster_sizes = Counter(assignments)
    return [
        (name, int(cluster) + 1, float(row[cluster]), cluster_sizes[cluster])
        for name, cluster, row in zip(
            vectors.index, assignments, compute_similarities()
        )
    ]
