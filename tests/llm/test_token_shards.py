import shutil
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from forumlex.llm.encoding import resolve_tokenizer_path
from forumlex.llm.queries import WORD_TOKENIZER
from forumlex.llm.token_shards import Shard, write_token_shards
from forumlex.llm.wavelet import WaveletMatrix
from tests.llm.samples import documents, reference_token_ids, edge_case_documents
from tests.support import assert_same_rows, configured

END_TOKEN_ID = 1


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("tokens") / "a corpus"


@pytest.fixture(scope="module")
def shards(spark, folder):
    docs_df = documents(spark, edge_case_documents())
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        return write_token_shards(
            docs_df, str(folder), tokenizer_path, END_TOKEN_ID, tokens_per_shard=100
        )


@pytest.fixture(scope="module")
def stored(shards):
    return shards.documents().orderBy("start").collect()


@pytest.mark.parametrize(
    ("size", "symbols"), [(1, 1), (512, 2), (700, 256), (5_000, 200_000)]
)
def test_wavelet_matrix_queries_match_numpy_reference(size, symbols):
    tokens = np.random.default_rng(size).integers(symbols, size=size).astype("<u4")
    shard = Shard(
        pa.array([None], pa.int64()), np.array([0, size]), WaveletMatrix.of(tokens)
    )
    matrix = Shard.from_bytes(shard.to_bytes()).matrix
    positions = np.arange(size + 1)
    assert (
        matrix.tokens().tolist()
        == matrix.access(positions[:-1]).tolist()
        == tokens.tolist()
    )
    assert not matrix.rank(symbols, positions).any()
    for token in tokens[:5]:
        token_positions = np.flatnonzero(tokens == token)
        assert matrix.rank(token, positions).tolist() == [
            0,
            *np.cumsum(tokens == token),
        ]
        assert (
            matrix.select(token, np.arange(len(token_positions))).tolist()
            == token_positions.tolist()
        )


def test_documents_round_trip_in_doc_id_order(shards, stored):
    doc_ids, texts = zip(*edge_case_documents())
    expected = zip(
        doc_ids,
        ([*ids, END_TOKEN_ID] for ids in reference_token_ids(WORD_TOKENIZER, texts)),
    )
    assert sorted(((row.doc_id, row.ids) for row in stored), key=str) == sorted(
        expected, key=str
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(n for n in doc_ids if n is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) for row in stored[:-1]),
    ]
    assert shards.manifest.count() > 5


def test_range_occurrence_and_count_queries_span_shards(shards, stored):
    doc_token_pairs = ((row.doc_id, token) for row in stored for token in row.ids)
    token_rows = [(position, *pair) for position, pair in enumerate(doc_token_pairs)]
    assert_same_rows(shards.tokens_between(50, 900), token_rows[50:900])
    assert_same_rows(
        shards.occurrences(END_TOKEN_ID),
        [row for row in token_rows if row[2] == END_TOKEN_ID],
    )
    assert_same_rows(
        shards.counts([END_TOKEN_ID, 99_999]),
        [(END_TOKEN_ID, len(stored)), (99_999, 0)],
    )


def test_ignores_orphan_file_from_failed_task_attempt(shards, stored, folder):
    shard_path = next(folder.rglob("*.wvm"))
    shutil.copy(shard_path, shard_path.with_name("00000-lost.wvm"))
    assert shards.documents().count() == len(stored)


def test_corrupt_shard_raises_error(shards, folder):
    content = bytearray(next(folder.rglob("*.wvm")).read_bytes())
    content[-1] ^= 1  # Flip a bit to simulate corruption.
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(content))


def test_empty_input_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "empty"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_TOKEN_ID,
    )
    assert_same_rows(write_token_shards(*args).documents(), [])
    with pytest.raises(FileExistsError):
        write_token_shards(*args)
