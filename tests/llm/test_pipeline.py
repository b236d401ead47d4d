"""End-to-end pipeline tests on a synthetic corpus that exercises every filter stage."""

import random

import corpus_pipeline
from forumlex.llm.queries import BYTE_TOKENIZER
from forumlex.sources.scratch import materialize
from tests.llm.samples import (
    make_frame,
    reference_token_ids,
    edge_case_documents,
    random_text,
)
from tests.llm.test_toxicity import LABEL_SCHEMA, make_text_with_words
from tests.support import assert_same_rows


def write_data_folder(spark, data_dir, rows, labels):
    rows_with_length = [
        (doc_id, text, text and len(text) or 0) for doc_id, text in rows
    ]
    docs = make_frame(spark, rows_with_length, "doc_id long, text string, n_chars long")
    docs.write.parquet(str(data_dir / "documents.parquet"))
    make_frame(spark, labels, LABEL_SCHEMA).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(20)
    edge_cases = [row for row in dict.fromkeys(edge_case_documents()) if row[0] != 5]
    clean = edge_cases + [(n, random_text(rng, 150)) for n in range(100, 300)]
    toxic = [(n, make_text_with_words(rng)) for n in range(300, 360)]
    uppercased = clean[-2][1].encode().upper().decode()
    duplicates = [clean[-1], (400, clean[-1][1]), (401, f"{uppercased} and more")]
    passage = random_text(rng, 51)
    prefixes = [random_text(rng, 80), random_text(rng, 80)]
    repeats = [
        (500, f"{prefixes[0]}<{passage}>"),
        (501, f"{prefixes[1]}[{passage}]"),
        (502, "x" * 999),
    ]
    labels = [(n, int(n >= 300)) for n in range(100, 360)]
    docs = write_data_folder(
        spark, tmp_path, clean + toxic + duplicates + repeats, labels
    )

    remaining = clean + [(500, f"{prefixes[0]}<>"), (501, f"{prefixes[1]}[]")]
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filters, [clean + duplicates + repeats, clean + repeats, remaining]
    ):
        input_docs = docs
        docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.dtypes == input_docs.dtypes
        expected_with_length = [
            (doc_id, text, len(text or "")) for doc_id, text in expected
        ]
        assert_same_rows(docs.select("doc_id", "text", "n_chars"), expected_with_length)
    num_tokens = sum(
        len(ids) + 1
        for ids in reference_token_ids(BYTE_TOKENIZER, (text for _, text in remaining))
    )
    assert_same_rows(
        pack(spark, docs, str(tmp_path)).groupBy().sum("length"), [(num_tokens,)]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_data_folder(spark, tmp_path, [], [])
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
