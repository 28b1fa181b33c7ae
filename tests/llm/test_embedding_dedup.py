import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cartera.llm.cross_polytope import (
    CrossPolytopeIndex,
    hadamard_transform,
    normalize_rows,
)
from cartera.llm.embedding_dedup import similar_vector_groups
from cartera.sources.literals import literal_rows
from tests.llm.graphs import reference_connected_components
from tests.support import collect_rows


def create_vectors_df(spark, rows):
    vectors = literal_rows(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return vectors.withColumns(
        {name: lit("own") for name in ("bucket", "digest", "copies")}
    )


def vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.array_equal(hadamard_transform(np.eye(16)) * 4, signs)


@pytest.mark.parametrize(
    ("dimensions", "buckets"), [(64, 1), (64, 5_000), (100, 10**6)]
)
def test_recall_at_threshold_holds_across_index_sizes(dimensions, buckets):
    index = CrossPolytopeIndex.tuned(dimensions, buckets, 3, 0.9, 1e-3)
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.random((1_000, index.width)) ** 8)
    left = index.buckets(vectors)
    right = index.buckets(vectors_at_cosine(rng, vectors, 0.9))
    assert (left[..., None] == right[..., None, :]).any(axis=(1, 2, 3)).mean() >= 0.99


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edges_and_groups_match_brute_force_with_skewed_bucket(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.standard_normal((100, 48)))
    chain = [base[:1]]
    for _ in range(15):
        chain.append(vectors_at_cosine(rng, chain[-1], 0.93))
    cluster = vectors_at_cosine(rng, np.repeat(base[1:2], 110, axis=0), 0.95)
    above_threshold = vectors_at_cosine(rng, base[10:30], 0.9001)
    below_threshold = vectors_at_cosine(rng, base[30:50], 0.8999)
    vectors = np.vstack(
        [
            base,
            *chain,
            cluster,
            cluster[:5],
            cluster[:5],
            7 * above_threshold,
            below_threshold,
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()

    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    components = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    expected = [
        (n, neighbors.sum() - 1, components[n], components[n] == n)
        for n, neighbors in zip(ids, adjacency)
    ]
    vectors_df = create_vectors_df(spark, list(zip(ids, vectors.tolist())))
    groups = similar_vector_groups(vectors_df, block_rows=16, miss_probability=1e-6)
    assert sorted(collect_rows(groups)) == sorted(expected)


def test_groups_edge_case_vectors_as_documented(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows += [(1, [1e300, 0.0]), (2, [1e-300, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0])]
    assert sorted(
        collect_rows(similar_vector_groups(create_vectors_df(spark, rows)))
    ) == [
        *((n, 2, 1, n == 1) for n in (1, 2, 3)),
        *((n, 0, n, True) for n in (4, *range(10, 22))),
    ]


def test_empty_table_returns_no_rows(spark):
    assert collect_rows(similar_vector_groups(create_vectors_df(spark, []))) == []
