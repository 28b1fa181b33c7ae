"""Near-duplicate detection for embeddings, using cross-polytope LSH and exact cosine similarity.

Identical vectors are deduplicated into one weighted representative. Vectors that share a bucket are
compared within a task, which emits each vector's local link count and the smallest id in its local
component. A large cluster of near-duplicates therefore produces a few rows per vector rather than
one row per pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from cartera.functions.amounts import or_zero
from cartera.llm.arrays import (
    iter_bounded_slices,
    to_list_array,
    flatten_lists,
    expand_group_indices,
)
from cartera.llm.cross_polytope import CrossPolytopeIndex, normalize_rows
from cartera.llm.frames import Workspace, detect_skewed_keys, skew_aware_join, union_all
from cartera.llm.tiles import Tiles, block_count, assign_to_tiles
from cartera.operators.graph import connected_components
from cartera.operators.skew import num_shuffle_partitions

_LINK_STATS_SCHEMA = "vec_id LONG, links LONG, leader LONG"
_MAX_COMPONENTS_PER_BATCH = 2**18


def similar_vector_groups(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.9,
    miss_probability: float = 1e-3,
    probes: int = 3,
    bucket_rows: int = 64,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster by ``embedding``, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Two vectors are linked if they share a bucket and their double-precision cosine similarity is at
    least ``min_cosine``. ``component_id`` is the smallest id in the connected component, and that
    vector is kept. Every vector is indexed, in buckets of about ``bucket_rows`` rows, using enough
    tables that a pair exactly at the threshold is missed with ``miss_probability``. Buckets with
    more than ``block_rows`` vectors are split across tasks. Tables are searched sequentially, so
    only one table's shuffle files are on disk at a time.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different dimensions are never linked to each other. Rows with a null id are dropped.
    Rows that share an id are treated as one vector, represented by one of their embeddings.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_probability < 1):
        raise ValueError("the cosine and the probability must lie between 0 and 1")
    vectors_df = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    vectors_df = vectors_df.filter("vec_id IS NOT NULL").withColumn(
        "digest", _hash_embedding(col("embedding"))
    )
    with Workspace(vectors.sparkSession) as workspace:
        content = struct("digest", size("embedding").alias("dimensions"))
        digests_df = vectors_df.groupBy("vec_id").agg(F.max(content).alias("content"))
        digests_df = workspace.stage(digests_df.select("vec_id", "content.*"))
        valid_df = digests_df.filter("digest IS NOT NULL")
        distinct_df = workspace.stage(
            valid_df.groupBy("digest", "dimensions").agg(
                F.min("vec_id").alias("vec_id"), count("*").alias("copies")
            )
        )
        num_vectors, dimensions = distinct_df.agg(
            count("*"), or_zero(F.max("dimensions"))
        ).first()
        index = CrossPolytopeIndex.tuned(
            dimensions,
            num_vectors * probes / bucket_rows,
            probes,
            min_cosine,
            miss_probability,
        )
        indexed_df = workspace.stage(_with_buckets(vectors_df, distinct_df, index))
        link_stats_df = union_all(
            workspace.stage(
                _search_lsh_table(indexed_df, index, table, min_cosine, block_rows)
            )
            for table in range(index.tables)
        )

        clustered_df = skew_aware_join(
            valid_df, _compute_group_stats(distinct_df, link_stats_df), "digest"
        )
        clustered_df = clustered_df.select("vec_id", "n_links", "component_id")
        invalid_df = digests_df.filter("digest IS NULL").select(
            "vec_id", lit(0), "vec_id"
        )
        result_df = Workspace(vectors.sparkSession).stage(
            clustered_df.union(invalid_df)
        )
    return result_df.withColumn("kept", col("vec_id") == col("component_id"))


def _hash_embedding(embedding: Column) -> Column:
    """Return a 128-bit hash for a finite, non-zero vector, and null otherwise."""
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & exists(embedding, lambda x: x != 0)
    return when(is_valid, array(*(xxhash64(lit(seed), embedding) for seed in range(2))))


def _to_unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """Convert embeddings to double-precision unit vectors, zero-padded to ``width``."""
    values, sizes = flatten_lists(embeddings)
    padded = np.zeros((len(sizes), width))
    padded[expand_group_indices(sizes)] = values
    return normalize_rows(padded)


def _with_buckets(
    vectors_df: DataFrame, distinct_df: DataFrame, index: CrossPolytopeIndex
) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        row_slices = iter_bounded_slices(
            np.full(len(embeddings), index.width), _MAX_COMPONENTS_PER_BATCH
        )
        chunks = (
            _to_unit_vectors(embeddings[row_slice], index.width)
            for row_slice in row_slices
        )
        bucket_ids = np.concatenate([index.buckets(chunk) for chunk in chunks])
        return to_list_array(
            bucket_ids.ravel(), np.arange(len(bucket_ids) + 1) * bucket_ids[0].size
        )

    join_keys = ["vec_id", "digest"]
    repartitioned_df = vectors_df.repartition(
        num_shuffle_partitions(vectors_df), *join_keys
    )
    deduplicated_df = repartitioned_df.join(distinct_df, join_keys).dropDuplicates(
        join_keys
    )
    return deduplicated_df.select(
        "vec_id", "copies", "embedding", compute_buckets("embedding").alias("buckets")
    )


def _search_lsh_table(
    indexed_df: DataFrame,
    index: CrossPolytopeIndex,
    table: int,
    min_cosine: float,
    block_rows: int,
) -> DataFrame:
    """Return link statistics for one LSH table, excluding links found in earlier tables."""
    table_buckets = F.slice("buckets", table * index.probes + 1, index.probes)
    cumulative_buckets = F.slice("buckets", 1, (table + 1) * index.probes)
    members_df = indexed_df.withColumn("bucket", explode(table_buckets)).withColumn(
        "buckets", cumulative_buckets
    )
    block_counts_df = members_df.groupBy("bucket").agg(
        block_count(count("*"), block_rows).alias("blocks")
    )
    oversized_df = block_counts_df.filter("blocks > 1")
    num_blocks = lit(1)
    if not oversized_df.isEmpty():
        members_df = detect_skewed_keys(members_df, ["bucket"]).join(
            members_df, oversized_df, "left"
        )
        num_blocks = coalesce("blocks", num_blocks)
    tiled_df = assign_to_tiles(
        members_df, pmod(F.hash("vec_id"), num_blocks), num_blocks
    )
    return tiled_df.mapInArrow(
        partial(_verify_candidates, index=index, min_cosine=min_cosine),
        _LINK_STATS_SCHEMA,
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], index: CrossPolytopeIndex, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for tiles in Tiles.of(batches):
        ids, copy_counts, row_buckets = (
            tiles.rows[c].to_numpy() for c in ("vec_id", "copies", "bucket")
        )
        bucket_ids = flatten_lists(tiles.rows["buckets"])[0].reshape(
            len(ids), -1, index.probes
        )
        link_counts = np.zeros(len(ids), np.int64)
        labels = ids.copy()
        for left, right in _iter_similar_pairs(tiles, index.width, min_cosine):
            pairs = _filter_first_collisions(
                row_buckets[left[0]], bucket_ids, left, right
            )
            src = np.concatenate(pairs)
            dst = np.concatenate(pairs[::-1])
            np.add.at(link_counts, src, copy_counts[dst])
            while (labels[src] != labels[dst]).any():
                np.minimum.at(labels, src, labels[dst])
        link_stats = pa.record_batch(
            {"vec_id": ids, "links": link_counts, "leader": labels}
        )
        yield link_stats.filter(pa.array(link_counts > 0))


def _iter_similar_pairs(
    tiles: Tiles, width: int, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of similar pairs for each tile, skipping tiles with no matches."""
    embeddings = tiles.rows["embedding"]
    _, sizes = flatten_lists(embeddings)
    for left_slice, right_slice in tiles.sides():
        left_vectors, right_vectors = (
            _to_unit_vectors(embeddings[side], width)
            for side in (left_slice, right_slice)
        )
        left, right = np.nonzero(left_vectors @ right_vectors.T >= min_cosine)
        left = left + left_slice.start
        right = right + right_slice.start
        is_valid_pair = (left < right) & (sizes[left] == sizes[right])
        if is_valid_pair.any():
            yield left[is_valid_pair], right[is_valid_pair]


def _filter_first_collisions(
    current_bucket: int, bucket_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that also collide in a bucket with a lower id, so each link is counted once."""
    for table in bucket_ids.swapaxes(0, 1):
        for probe in table.T:
            collided_earlier = (probe[left] < current_bucket) & (
                probe[left, None] == table[right]
            ).any(axis=1)
            left = left[~collided_earlier]
            right = right[~collided_earlier]
    return left, right


def _compute_group_stats(distinct_df: DataFrame, link_stats_df: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` per digest, counting links between exact duplicates."""
    link_counts_df = link_stats_df.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components_df = connected_components(link_stats_df.select("vec_id", "leader")).toDF(
        "vec_id", "component"
    )
    joined_df = distinct_df.join(link_counts_df, "vec_id", "left").join(
        components_df, "vec_id", "left"
    )
    return joined_df.select(
        "digest",
        (or_zero("links") + col("copies") - 1).alias("n_links"),
        coalesce("component", "vec_id").alias("component_id"),
    )
