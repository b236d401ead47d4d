import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest

from forumlex.llm.encoding import resolve_tokenizer_path
from forumlex.llm.linear_grouping import plan_bins
from forumlex.llm.packing import pack_documents, assemble_sequences
from forumlex.llm.queries import BYTE_TOKENIZER
from tests.llm.samples import (
    checksum,
    documents,
    reference_token_ids,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows


def count_bins(histogram, capacity, **options):
    plan = plan_bins(histogram, capacity, **options)
    packed_counts = Counter()
    for lengths, count in plan:
        assert 0 < sum(lengths) <= capacity and count > 0
        for length in lengths:
            packed_counts[length] += count
    assert packed_counts == histogram
    return sum(count for _, count in plan)


@pytest.mark.parametrize("seed", range(30))
def test_each_histogram_item_is_packed_exactly_once(seed):
    rng = random.Random(seed)
    lengths = rng.sample(range(1, 101), rng.randint(0, 40))
    histogram = {length: rng.choice([1, 2, 7, 1_000, 10**10]) for length in lengths}
    count_bins(
        histogram, 100, groups=rng.choice([1, 5, 50]), small_share=rng.choice([0, 0.25])
    )


def test_bin_configurations_are_optimal_where_best_fit_is_not():
    adversarial_histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert count_bins(adversarial_histogram, 100, small_share=1) == 11_000
    assert count_bins(adversarial_histogram, 100, groups=10, small_share=0.2) == 9_000


def test_bin_count_is_near_lower_bound_for_lognormal_lengths():
    rng = random.Random(4)
    lengths = [int(rng.lognormvariate(6.3, 1.1)) % 2048 + 1 for _ in range(100_000)]
    assert count_bins(Counter(lengths), 2048) < 1.003 * sum(lengths) / 2048


def test_edge_case_documents_are_split_only_if_oversized_and_packed_contiguously(spark):
    rng, capacity = random.Random(5), 128
    rows = edge_case_documents() + [
        (100 + n, random_text(rng, rng.randint(1, 60))) for n in range(300)
    ]
    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(BYTE_TOKENIZER, (text for _, text in rows))
    ):
        ids.append(0)
        boundaries = [0, *sorted(range(len(ids), 0, -capacity))]
        for chunk_index, (start, end) in enumerate(pairwise(boundaries)):
            tokens = ids[start:end]
            expected.append(
                (doc_id, chunk_index, start, len(tokens), checksum(tokens), tokens)
            )
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    packed = pack_documents(documents(spark, rows), path, 0, capacity, with_ids=True)
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)

    sorted_chunks = packed.orderBy("sequence_id", "offset").collect()
    sequences = []
    for sequence_id, group in groupby(sorted_chunks, lambda chunk: chunk.sequence_id):
        chunks = list(group)
        lengths = [chunk.length for chunk in chunks]
        assert [chunk.offset for chunk in chunks] == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= capacity
        sequences.append(
            (sequence_id, [token for chunk in chunks for token in chunk.ids], lengths)
        )
    assert_same_rows(assemble_sequences(packed), sequences)


def test_empty_input_returns_no_sequences(spark):
    assert_same_rows(
        pack_documents(documents(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER), 0),
        [],
    )
