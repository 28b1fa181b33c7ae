from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartera.llm.packing import optimal_bounds, pack_into_batches, word_count
from cartera.sources.literals import literal_rows
from tests.llm.corpus import create_corpus_df, edge_case_corpus, split_words
from tests.support import row_multiset, collect_rows

HISTOGRAMS = st.dictionaries(
    st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=9
)


@given(HISTOGRAMS, st.integers(1, 5))
def test_optimal_bounds_minimize_padding(histogram, num_buckets):
    def total_padded_length(bounds):
        return sum(
            min(b for b in bounds if b >= n) * count for n, count in histogram.items()
        )

    *shorter, longest = sorted(histogram)
    bounds = optimal_bounds(*np.array(sorted(histogram.items())).T, num_buckets)
    candidates = (
        (*subset, longest)
        for size in range(num_buckets)
        for subset in combinations(shorter, size)
    )
    assert len(bounds) <= num_buckets
    assert total_padded_length(bounds) == min(map(total_padded_length, candidates))


def test_uniform_long_context_lengths_yield_equal_width_buckets():
    lengths = np.arange(1, 2**17 + 1)
    bounds = optimal_bounds(lengths, np.full(len(lengths), 10**6), 16)
    assert bounds.tolist() == [2**13 * bucket for bucket in range(1, 17)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_packs_each_token_exactly_once_and_fills_batches(spark):
    docs = [*edge_case_corpus(), (None, "a b"), (7_000, "a b c"), (7_000, "a b c")]
    options = {"max_length": 100, "buckets": 4, "batch_tokens": 1_000}
    packed = pack_into_batches(create_corpus_df(spark, docs), word_count(), **options)

    expected = Counter()
    for doc_id, text in docs:
        length = len(split_words(text))
        expected.update(
            (doc_id, offset, min(100, length - offset))
            for offset in range(0, length or 1, 100)
        )
    assert row_multiset(packed, "doc_id", "first_token", "n_tokens") == expected

    batches = defaultdict(list)
    for *_, n_tokens, _, padded_length, batch_id, slot in collect_rows(packed):
        assert (batch_id is None) if n_tokens == 0 else n_tokens <= padded_length
        batches[batch_id, padded_length].append(slot)
    del batches[None, None]
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(
        len(slots) * padded_length <= 1_000
        for (_, padded_length), slots in batches.items()
    )
    partial_batch_buckets = [
        padded_length
        for (_, padded_length), slots in batches.items()
        if len(slots) < 1_000 // padded_length
    ]
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets)) <= 4

    reordered = create_corpus_df(spark, docs[::-1])
    assert row_multiset(
        pack_into_batches(reordered, word_count(), **options)
    ) == row_multiset(packed)


def test_accepts_custom_length_column(spark):
    docs = literal_rows(spark, [(1, 5), (2, None), (3, -1)], "doc_id BIGINT, size INT")
    packed = collect_rows(
        pack_into_batches(docs, "size"), "doc_id", "n_tokens", "batch_id"
    )
    assert sorted(packed) == [(1, 5, 0), (2, 0, None), (3, 0, None)]
    with pytest.raises(ValueError, match="longest sequence"):
        pack_into_batches(docs, "size", max_length=10, batch_tokens=9)


def test_empty_corpus_returns_no_batches(spark):
    assert (
        collect_rows(pack_into_batches(create_corpus_df(spark, []), word_count())) == []
    )
