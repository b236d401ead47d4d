import json
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from forumlex.llm import encoding
from forumlex.llm.bpe import MAX_SCANNED_WORD_LENGTH, BytePairCodec, Vocabulary
from forumlex.llm.encoding import LibraryEncoder, resolve_tokenizer_path
from forumlex.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.samples import (
    EDGE_CASE_FRAGMENTS,
    documents,
    make_frame,
    reference_token_ids,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        (LibraryEncoder, WORD_TOKENIZER),
        (LibraryEncoder, BYTE_TOKENIZER),
        (Vocabulary, BYTE_TOKENIZER),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(kind, name, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 200)
    rng = random.Random(2)
    encoder = kind(resolve_tokenizer_path(name))
    short_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 9)))
        for _ in range(6_000)
    ]
    sizes = range(MAX_SCANNED_WORD_LENGTH - 2, MAX_SCANNED_WORD_LENGTH + 3)
    long_texts = [
        *("a" * size for size in sizes),
        random_text(rng, 5_000).replace(" ", ""),
        "." * 999,
    ]
    batches = [[""], short_texts[:3_000], long_texts, short_texts[3_000:], ["", ""]]
    actual = [ids for texts in batches for ids in encode_to_lists(encoder, texts)]
    assert actual == reference_token_ids(
        name, [text for texts in batches for text in texts]
    )


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    text = "one, two.\nthree"
    expected = Tokenizer.from_file(str(path)).encode(text).ids
    assert encode_to_lists(LibraryEncoder(str(path)), [text]) == [expected]
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary(str(path))


def test_edge_case_documents_match_reference_encoding_and_round_trip(spark, codec):
    rows = edge_case_documents()
    id_lists = reference_token_ids(BYTE_TOKENIZER, (text for _, text in rows))
    expected = [
        (doc_id, ids, text or "") for (doc_id, text), ids in zip(rows, id_lists)
    ]
    assert_same_rows(codec.decode(codec.encode(documents(spark, rows))), expected)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, codec):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    id_lists = [rng.choices([*range(90, 260), 50256, 60000], k=8) for _ in range(200)]
    expected = [
        (0, ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ]
    expected += [(1, None, ""), (2, [None, -1, 0], "!")]
    input_df = make_frame(
        spark, (row[:2] for row in expected), "doc_id long, numbers array<int>"
    )
    assert_same_rows(
        codec.decode(input_df.withColumn("ids", input_df["numbers"])), expected
    )


def test_empty_input_returns_no_rows(spark, codec):
    assert_same_rows(codec.decode(codec.encode(documents(spark, []))), [])
