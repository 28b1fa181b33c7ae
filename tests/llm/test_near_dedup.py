import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from cartera.llm import near_dedup
from cartera.llm.hamming import MultiIndex
from cartera.llm.near_dedup import drop_near_duplicates, near_copy_groups
from cartera.llm.shingles import similar_pairs
from cartera.llm.tiles import TILE_KEYS, gather_tiles
from tests.llm.corpus import (
    ascii_lower,
    create_corpus_df,
    apply_random_edits,
    edge_case_corpus,
    prose,
    split_words,
)
from tests.llm.graphs import reference_connected_components
from tests.support import row_multiset, collect_rows


def brute_force(docs, width):
    shingles = {}
    for doc_id, text in docs:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    components = reference_connected_components(shingles, edges)
    return sorted(
        (n, len(shingles[n]), components[n], components[n] == n) for n in shingles
    )


@pytest.mark.parametrize(
    "index", [MultiIndex(5, 4, 0), MultiIndex(32, 6, 1), MultiIndex(4, 7, 2)]
)
def test_pairs_at_hamming_radius_are_assigned_to_exactly_one_bucket(index):
    rng = np.random.default_rng(0)
    left = rng.integers(256, size=(200, index.symbols), dtype=np.uint8)
    # Worst case: every chunk but one exceeds the per-chunk error limit by one.
    errors = np.full((200, index.chunks, 1), index.errors + 1)
    errors[np.arange(200), rng.integers(index.chunks, size=200)] -= 1
    positions = rng.random((200, index.chunks, index.chunk_symbols)).argsort(axis=2)
    right = left ^ (positions < errors).reshape(left.shape)
    assert ((left != right).sum(axis=1) == index.radius).all()

    for other in (right, left):
        pairs, slots = np.nonzero(index.keys(left) == index.keys(other))
        is_first_collision = index.first_meeting(
            left[pairs], other[pairs], index.keys(left)[pairs, slots]
        )
        assert pairs[is_first_collision].tolist() == list(range(200))


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95, 1.0])
def test_signature_length_meets_target_miss_probability(similarity):
    assert MultiIndex.for_similarity(similarity, 1e-5).misses(similarity) <= 1e-5


@pytest.mark.usefixtures("as_on_a_cluster")
def test_groups_match_brute_force_at_threshold_and_for_transitive_chains(spark):
    rng, texts = random.Random(4), []
    for prefix_length in (83, 82) * 15:
        full_text = prose(rng, 103)
        texts += [full_text, " ".join(full_text.split()[:prefix_length])]
    texts.append(prose(rng, 150))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    base_text = prose(rng, 150)
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(40)]
    docs = [
        *edge_case_corpus(),
        *zip(rng.sample(range(10_000, 20_000), len(texts)), texts),
    ]

    groups = near_copy_groups(
        create_corpus_df(spark, docs), shingle_words=4, block_rows=8
    )
    assert sorted(collect_rows(groups)) == brute_force(docs, 4)


@pytest.fixture
def compared():
    """Record the number of candidate pairs that each pass materializes as rows."""
    counts = []

    def similar_pairs_spy(pairs, *args):
        counts.append(pairs.count())
        return similar_pairs(pairs, *args)

    with mock.patch.object(near_dedup, "similar_pairs", similar_pairs_spy):
        yield counts


def test_star_shaped_cluster_needs_one_comparison_per_duplicate(spark, compared):
    rng = random.Random(5)
    original = prose(rng, 150)
    docs = [
        *((n, apply_random_edits(rng, original, 2)) for n in range(600)),
        (600, original),
    ]
    assert row_multiset(
        near_copy_groups(create_corpus_df(spark, docs)), "component_id"
    ) == {(0,): 601}
    assert sum(compared) <= 601


def test_groups_cluster_with_no_hub_without_materializing_all_pairs(spark, compared):
    rng = random.Random(6)
    words = prose(rng, 260).split()
    texts = (" ".join([*words[n % 60 : n % 60 + 200], str(n)]) for n in range(1_500))
    groups = near_copy_groups(create_corpus_df(spark, list(enumerate(texts))))
    assert row_multiset(groups, "component_id") == {(0,): 1_500}
    assert sum(compared) < 20 * 1_500


def test_long_texts_near_threshold_are_split_across_tiles(spark):
    rng, tile_sizes = random.Random(7), []
    base_text = prose(rng, 30_000)
    docs = [(n, apply_random_edits(rng, base_text, 420 + 10 * n)) for n in range(24)]

    def gather_tiles_spy(tiled_df):
        tile_sizes.extend(row_multiset(tiled_df, *TILE_KEYS).values())
        return gather_tiles(tiled_df)

    with mock.patch.object(near_dedup, "gather_tiles", gather_tiles_spy):
        groups = near_copy_groups(
            create_corpus_df(spark, docs), shingle_words=4, block_rows=16
        )
    assert sorted(collect_rows(groups)) == brute_force(docs, 4)
    assert max(tile_sizes) <= 8


def test_dedup_preserves_columns_and_rows_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (None, "a b"),
        (3, "c"),
        (3, "d"),
        (4, None),
    ]
    docs = create_corpus_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id") == {(1,): 2, (None,): 1, (3,): 2, (4,): 1}


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(create_corpus_df(spark, []))) == []
