import random
from collections import Counter
from itertools import groupby

import pyarrow as pa

from forumlex.llm.batches import flatten_bytes
from forumlex.llm.burrows_wheeler import find_repeat_starts
from forumlex.llm.repeats import find_repeated_spans, remove_repeated_spans
from tests.llm.samples import (
    documents,
    apply_random_edits,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows


def brute_force_starts(texts, length):
    windows = [
        [text[start : start + length] for start in range(len(text))] for text in texts
    ]
    counts = Counter(
        window
        for doc_windows in windows
        for window in doc_windows
        if len(window) == length
    )
    return [[counts[window] > 1 for window in doc_windows] for doc_windows in windows]


def brute_force_spans(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, starts in zip(
        rows, texts, brute_force_starts(texts, length)
    ):
        removal_mask, span_end = [], 0
        for offset, is_repeat_start in enumerate(starts):
            span_end = offset + length if is_repeat_start else span_end
            removal_mask.append(offset < span_end)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [run[0] for run in runs], [
            run[-1] + 1 for run in runs
        ], retained_bytes


def assert_spans_are_exact(spark, rows, length, **options):
    spans_df = find_repeated_spans(documents(spark, rows), length, **options)
    actual = spans_df.select("doc_id", "n_bytes", "spans.start", "spans.end", "kept")
    assert_same_rows(actual, brute_force_spans(rows, length))


def test_burrows_wheeler_repeat_starts_match_brute_force():
    rng = random.Random(6)
    for _ in range(400):
        alphabet, length = rng.choice([b"a", b"ab", b"\x00\x01\xff"]), rng.randint(1, 9)
        sizes = rng.choices(range(41), k=rng.randint(1, 5))
        texts = [bytes(rng.choices(alphabet, k=size)) for size in sizes]
        expected = [
            flag for flags in brute_force_starts(texts, length) for flag in flags
        ]
        assert (
            find_repeat_starts(*flatten_bytes(pa.array(texts)), length).tolist()
            == expected
        )


def test_handles_edge_case_documents_and_spans_at_length_threshold(spark):
    rng = random.Random(7)
    below_threshold, at_threshold = (
        "".join(rng.choices("abcdef", k=size)) for size in (399, 400)
    )
    passage = random_text(rng, 100)
    original = random_text(rng, 900)
    texts = [
        f"{delimiter}{part}{delimiter}"
        for part in (below_threshold, at_threshold)
        for delimiter in "<>"
    ]
    texts += [
        f"{passage}|{random_text(rng, 9)}|{passage}",
        "ab" * 201,
        "y" * 400,
        at_threshold[:200],
    ]
    texts += [
        at_threshold[200:],
        *(apply_random_edits(rng, original, edits) for edits in range(12)),
    ]
    assert_spans_are_exact(
        spark, edge_case_documents() + list(enumerate(texts, 100)), 400
    )


def test_spans_are_exact_when_skewed_shards_are_split(spark):
    rng = random.Random(8)
    short_passage = random_text(rng, 20)[:37]
    original = random_text(rng, 40)
    texts = [
        f"{random_text(rng, 9)}{short_passage}{random_text(rng, 9)}" for _ in range(300)
    ]
    texts += [apply_random_edits(rng, original, 2) for _ in range(200)] + texts[:20]
    assert_spans_are_exact(spark, list(enumerate(texts)), 48, shard_bytes=100)


def test_span_removal_preserves_schema_and_utf8_boundaries(spark):
    passage = "a passage that is told twice"
    texts = [f"oné{passage}ä end", f"tw©{passage}ö fin", passage, None, "", "short"]
    docs = documents(spark, enumerate(texts))
    deduplicated = remove_repeated_spans(docs, 20)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(0, "on end"), (1, "tw fin"), (3, None), (4, ""), (5, "short")]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_input_returns_no_spans(spark):
    assert_spans_are_exact(spark, [], 400)
