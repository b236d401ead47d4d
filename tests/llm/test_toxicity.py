"""Tests for the toxicity classifier. All toxic examples are synthetic."""

import random

import pytest

from forumlex.llm.toxicity import (
    score_toxicity,
    train_toxicity_classifier,
    remove_toxic_documents,
)
from tests.llm.samples import documents, make_frame, edge_case_documents, random_text
from tests.support import assert_same_rows

INSULTS = ["blockhead", "nincompoop", "scoundrel"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_text_with_words(rng, words=INSULTS):
    return " ".join(f"{random_text(rng, 12)} {rng.choice(words)}" for _ in range(3))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(17)
    labels = [(n, int(n % 5 == 0)) for n in range(100, 900)]
    rows = [
        (n, make_text_with_words(rng) if is_toxic else random_text(rng, 39))
        for n, is_toxic in labels
    ]
    labels += [
        (None, 1),
        (101, None),
        (100, 0),
        (100, 1),
        (0, 0),
        (1, 0),
        (4, 0),
        (5_000, 1),
    ]
    docs_df = documents(spark, rows + edge_case_documents())
    return train_toxicity_classifier(
        docs_df,
        make_frame(spark, labels, LABEL_SCHEMA),
        max_rows=700,
        max_bytes=150_000,
    )


def test_filters_unseen_misspellings_and_keeps_clean_documents(spark, model):
    rng = random.Random(18)
    misspellings = ["BLOCKHEADS!", "nincompooop", "scoundrell"]
    clean_rows = [(n, random_text(rng, 39)) for n in range(100)]
    docs_df = documents(
        spark,
        clean_rows
        + [(-1, make_text_with_words(rng, misspellings)) for _ in range(100)],
    )
    filtered_df = remove_toxic_documents(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_score_depends_only_on_full_document_text(spark, model):
    rng = random.Random(19)
    prefix = random_text(rng, 20_000)
    rows = edge_case_documents()
    rows += [(100, prefix), (101, prefix), (102, prefix + " blockhead" * 2_000)]
    scored_rows = score_toxicity(documents(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[0] == scores[1] == scores[2] < 0.3
    assert scores[100] == pytest.approx(scores[101]) and scores[100] < 0.3 < scores[102]
    assert_same_rows(score_toxicity(documents(spark, []), model), [])


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(2, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_labels(spark, labels):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    assert (
        remove_toxic_documents(
            docs_df,
            train_toxicity_classifier(docs_df, make_frame(spark, labels, LABEL_SCHEMA)),
        ).count()
        == 2
    )
