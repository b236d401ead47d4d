"""Compare query results on sample data with pure-Python reference implementations."""

import html
import re
from hashlib import sha256
from itertools import accumulate

import pandas as pd
import pytest

from forumlex.llm import queries
from tests.llm.samples import checksum, reference_token_ids, reference_components
from tests.llm.test_jaccard import brute_force_links, shingles
from tests.llm.test_repeats import brute_force_spans
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows(small_tables):
    docs = pd.read_parquet(f"{small_tables}/documents.parquet")
    return sorted(zip(docs["doc_id"].tolist(), docs["text"]))


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_token_shard_contents(spark, small_tables, rows):
    id_lists = [
        [*ids, 1]
        for ids in reference_token_ids(queries.WORD_TOKENIZER, dict(rows).values())
    ]
    offsets = accumulate(map(len, id_lists), initial=0)
    expected = zip(dict(rows), offsets, map(len, id_lists), map(checksum, id_lists))
    assert_same_rows(queries.token_shard_contents(spark, small_tables), expected)


def test_bpe_round_trip(spark, small_tables, rows):
    id_lists = reference_token_ids(queries.BYTE_TOKENIZER, dict(rows).values())
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for (doc_id, text), ids in zip(rows, id_lists)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_tables), expected)


def test_packed_pieces(spark, small_tables):
    lengths_df = (
        queries.packed_pieces(spark, small_tables).groupBy("sequence_id").sum("length")
    )
    lengths = [length for _, length in lengths_df.collect()]
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) / 2048 + 2


def test_jaccard_classes(spark, small_tables, rows):
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    components = reference_components(brute_force_links(sets))
    expected = [
        (doc_id, len(ngrams), components.get(doc_id, doc_id)) for doc_id, ngrams in sets
    ]
    assert_same_rows(queries.jaccard_classes(spark, small_tables), expected)


def test_repeated_passages(spark, small_tables, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(starts),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, starts, _, retained_bytes in brute_force_spans(rows, 400)
    ]
    assert_same_rows(queries.repeated_passages(spark, small_tables), expected)


def test_page_texts(spark, small_tables):
    expected = []
    for page in pd.read_parquet(f"{small_tables}/pages.parquet").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        paragraphs = (re.sub("<[^>]*>", "", part) for part in article.split("<p>"))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in paragraphs))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, small_tables), expected)


def test_toxicity_accuracy_and_recall_on_held_out_documents(spark, medium_tables):
    scores = (
        queries.document_toxicity(spark, medium_tables).where("held_out").toPandas()
    )
    labeled = scores.merge(pd.read_parquet(f"{medium_tables}/labels.parquet"))
    assert (labeled["predicted"] == labeled["toxic"]).mean() > 0.95
    assert labeled["predicted"][labeled["toxic"] == 1].mean() > 0.7
