"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

Documents with identical shingle sets are deduplicated first. Signatures within the index's Hamming
radius are guaranteed to share a bucket. Candidate pairs are verified on their full shingle sets in
up to three passes:

1. Each document is compared with one other, the most central document in its buckets. This connects
   a component of a million duplicates with a million comparisons.
2. In large buckets that still contain multiple components, members outside the largest component
   are compared with a few sampled members. This connects duplicates that are similar to many
   members but not to the central one.
3. In all buckets that still contain multiple components, every cross-component pair within the
   radius is compared. This runs inside the tasks that process the buckets' tiles, which emit only
   edges that merge two components. Pairs within a component are skipped, since they cannot change
   the result.

The resulting components are the same as if every pair within the radius had been verified.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from cartera.llm.arrays import (
    matrix_to_binary,
    binary_to_matrix,
    iter_bounded_slices,
    sizes_to_offsets,
    split_batches,
)
from cartera.llm.bloom import bloom_semi_join, bloom_anti_join
from cartera.llm.frames import (
    Workspace,
    detect_skewed_keys,
    skew_aware_join,
    select_texts_with_id,
    text_fingerprint,
)
from cartera.llm.hamming import MultiIndex
from cartera.llm.repeats import stack_occurrences, find_duplicate_positions
from cartera.llm.shingles import are_similar, shingle_sets, similar_pairs
from cartera.llm.tiles import (
    TILE_KEYS,
    Tiles,
    block_count,
    assign_to_tiles,
    gather_tiles,
)
from cartera.operators.graph import connected_components
from cartera.operators.skew import HotKeys

_SKETCH_SCHEMA = (
    "doc_id LONG, version INT, n_shingles LONG, digest BINARY, signature BINARY"
)
_TILE_ASSIGNMENT_SCHEMA = (
    "doc_id LONG, bucket LONG, low_block INT, high_block INT, block INT"
)
_KEYS_PER_CHUNK = 500_000
_SAMPLED_PARTNERS = 16
# A document counts as one block row per this many shingles, which bounds the text size of a tile.
_SHINGLES_PER_ROW = 4096


def near_copy_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_probability: float = 1e-5,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents share an edge if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent``. ``component_id`` is the smallest id in the connected
    component, and that document is kept. There are no false positive edges. A pair exactly at the
    threshold falls outside the signature radius with at most ``miss_probability``, and more similar
    pairs far less often. A bucket with more than ``block_rows`` documents (fewer if they are long)
    is considered large and is split across tasks.

    Null, empty and blank texts have no shingles and match nothing. Rows with a null id are
    excluded. Rows with the same id count as one document, represented by one of their texts.
    """
    index = MultiIndex.for_similarity(min_percent / 100, miss_probability)
    texts_df = select_texts_with_id(docs).withColumn(
        "version", text_fingerprint("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        raw_sketches_df = texts_df.mapInArrow(
            partial(_compute_sketches, width=shingle_words, index=index), _SKETCH_SCHEMA
        )
        sketches_df = workspace.stage(_first_sketch_per_key(raw_sketches_df, "doc_id"))
        non_empty_df = sketches_df.filter("n_shingles > 0")
        deduped_df = workspace.stage(_first_sketch_per_key(non_empty_df, "digest"))

        candidates_df = workspace.stage(_with_shared_buckets(deduped_df, index))
        candidate_texts_df = bloom_semi_join(
            texts_df, candidates_df.select("doc_id", "version")
        )
        candidate_texts_df = workspace.stage(
            candidate_texts_df.dropDuplicates(["doc_id", "version"])
        )
        hot_keys = detect_skewed_keys(_explode_buckets(candidates_df), ["bucket"])

        def verify_pairs(pairs_df: DataFrame) -> DataFrame:
            return similar_pairs(
                workspace.stage(pairs_df),
                candidate_texts_df,
                shingle_words,
                min_percent,
            )

        components_df = connected_components(
            verify_pairs(_pair_with_bucket_leaders(candidates_df, hot_keys))
        )
        clustered_df = _with_component(candidates_df, components_df)
        mixed_buckets_df = workspace.stage(_multi_group_buckets(clustered_df))
        if not (
            large_buckets_df := mixed_buckets_df.filter(col("size") > block_rows)
        ).isEmpty():
            edges_df = verify_pairs(
                _pair_with_sampled_members(clustered_df, large_buckets_df, hot_keys)
            )
            components_df = connected_components(components_df.union(edges_df))
            clustered_df = _with_component(candidates_df, components_df)
            mixed_buckets_df = workspace.stage(_multi_group_buckets(clustered_df))
        if not mixed_buckets_df.isEmpty():
            tiled_df = _tiled_signatures(
                clustered_df, mixed_buckets_df, hot_keys, block_rows
            )
            assignments_df = tiled_df.mapInArrow(
                partial(_find_candidate_members, index=index), _TILE_ASSIGNMENT_SCHEMA
            )
            tile_texts_df = _join_tile_assignments(
                clustered_df.join(candidate_texts_df, "doc_id"), assignments_df, "text"
            )
            find_edges = partial(
                _find_merge_edges, index=index, width=shingle_words, percent=min_percent
            )
            edges_df = gather_tiles(tile_texts_df).mapInArrow(
                find_edges, "left LONG, right LONG"
            )
            components_df = connected_components(components_df.union(edges_df))

        digest_components_df = _with_component(deduped_df, components_df).select(
            "digest", "component"
        )
        joined_df = skew_aware_join(
            non_empty_df.select("doc_id", "n_shingles", "digest"),
            digest_components_df,
            "digest",
        )
        empty_docs_df = sketches_df.filter("n_shingles = 0").select(
            "doc_id", "n_shingles", "doc_id"
        )
        result_df = joined_df.select(
            "doc_id", "n_shingles", col("component").alias("component_id")
        )
        result_df = Workspace(docs.sparkSession).stage(result_df.union(empty_docs_df))
    return result_df.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the rows of documents kept by :func:`near_copy_groups`, plus rows with a null id."""
    return bloom_anti_join(docs, near_copy_groups(docs, **kwargs).filter("NOT kept"))


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, index: MultiIndex
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        doc_shingles = list(shingle_sets(batch["text"], width))
        sizes = np.array([len(shingles) for shingles in doc_shingles])
        signatures = index.signatures(
            np.concatenate(doc_shingles), sizes_to_offsets(sizes)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles
                ],
                "signature": matrix_to_binary(signatures),
            }
        )


def _first_sketch_per_key(sketches_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate sketches on ``key``, keeping the one with the smallest id and version."""
    sketch = struct("doc_id", "version", "n_shingles", "digest", "signature")
    return (
        sketches_df.groupBy(key).agg(F.min(sketch).alias("sketch")).select("sketch.*")
    )


def _with_shared_buckets(sketches_df: DataFrame, index: MultiIndex) -> DataFrame:
    """Return the sketches that share index keys with others, adding those keys as ``buckets``."""

    def iter_key_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for chunk in iter_bounded_slices(
                np.full(len(batch), index.slots), _KEYS_PER_CHUNK
            ):
                keys = index.keys(
                    binary_to_matrix(batch["signature"][chunk], np.uint8, index.symbols)
                )
                doc_ids = np.repeat(batch["doc_id"][chunk].to_numpy(), index.slots)
                yield stack_occurrences(keys.ravel(), keys.ravel(), doc_ids)

    signatures_df = sketches_df.select("doc_id", "signature")
    shared_keys_df = find_duplicate_positions(
        signatures_df, iter_key_occurrences, expected=sketches_df.count() * index.slots
    )
    return sketches_df.drop("digest").join(
        shared_keys_df.withColumnRenamed("places", "buckets"), "doc_id"
    )


def _explode_buckets(candidates_df: DataFrame, *columns: str) -> DataFrame:
    return candidates_df.select(explode("buckets").alias("bucket"), "doc_id", *columns)


def _with_component(sketches_df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = sketches_df.join(
        components_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined_df.withColumn("component", coalesce("component", "doc_id"))


def _pair_with_bucket_leaders(candidates_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Pair each document with the most frequent leader of its buckets.

    A bucket's leader is the member with the most shared keys. The original of many edited copies
    shares all of its keys, and is similar to each copy even when the copies differ from each other.
    """
    ranked_df = _explode_buckets(
        candidates_df.withColumn("rank", -size("buckets")), "rank"
    )
    leaders_df = ranked_df.groupBy("bucket").agg(
        F.min(struct("rank", "doc_id")).doc_id.alias("leader")
    )
    members_df = hot_keys.join(_explode_buckets(candidates_df), leaders_df).filter(
        "doc_id <> leader"
    )
    leader_counts_df = members_df.groupBy("doc_id", "leader").agg(
        (-count("*")).alias("rank")
    )
    top_leader_df = leader_counts_df.groupBy("doc_id").agg(
        F.min(struct("rank", "leader")).leader.alias("leader")
    )
    return _distinct_pairs(top_leader_df, col("leader"))


def _pair_with_sampled_members(
    clustered_df: DataFrame, buckets: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Pair documents outside their buckets' largest components with a few sampled bucket members."""
    members_df = hot_keys.join(_explode_buckets(clustered_df, "component"), buckets)
    minority_df = members_df.filter(
        "component NOT IN (largest.component, drawn.component)"
    )
    sample_rank = row_number().over(Window.partitionBy("doc_id").orderBy("drawn"))
    sampled_df = minority_df.withColumn("turn", sample_rank).filter(
        col("turn") <= _SAMPLED_PARTNERS
    )
    return _distinct_pairs(sampled_df, col("drawn.doc_id"))


def _distinct_pairs(members_df: DataFrame, partner_id: Column) -> DataFrame:
    left = least("doc_id", partner_id)
    right = greatest("doc_id", partner_id)
    return members_df.select(left.alias("left"), right.alias("right")).distinct()


def _multi_group_buckets(clustered_df: DataFrame) -> DataFrame:
    """Return the buckets that contain multiple components.

    Each has its ``size``, its ``largest`` component and a sampled member (``drawn``). Sizes are
    weighted, so a long document counts as several rows.
    """
    sample_key = struct(xxhash64("bucket", "doc_id"), "doc_id", "component")
    row_weight = ceil(col("n_shingles") / _SHINGLES_PER_ROW)
    by_component = _explode_buckets(clustered_df, "component", "n_shingles").groupBy(
        "bucket", "component"
    )
    component_stats_df = by_component.agg(
        F.sum(row_weight).alias("count"), F.min(sample_key).alias("drawn")
    )
    bucket_stats_df = component_stats_df.groupBy("bucket").agg(
        F.max(struct("count", "component")).alias("largest"),
        F.sum("count").alias("size"),
        F.min("drawn").alias("drawn"),
    )
    return bucket_stats_df.filter("size > largest.count")


def _tiled_signatures(
    clustered_df: DataFrame,
    mixed_buckets_df: DataFrame,
    hot_keys: HotKeys,
    block_rows: int,
) -> DataFrame:
    """Assign members of mixed buckets to tiles so that every cross-component pair shares a tile."""
    members_df = hot_keys.join(
        _explode_buckets(clustered_df, "component"), mixed_buckets_df
    )

    # The largest component gets the last blocks, which pair with the others but not with each other.
    majority_blocks = block_count(col("largest.count"), block_rows)
    minority_blocks = block_count(expr("size - largest.count"), block_rows)
    in_majority = col("component") == col("largest.component")
    doc_hash = F.hash("doc_id")
    block = when(
        in_majority, minority_blocks + pmod(doc_hash, majority_blocks)
    ).otherwise(pmod(doc_hash, minority_blocks))
    partner_blocks = when(in_majority, minority_blocks).otherwise(
        minority_blocks + majority_blocks
    )
    assignments_df = members_df.select(
        "doc_id", "bucket", block.alias("block"), partner_blocks.alias("partners")
    )
    return assign_to_tiles(
        _join_tile_assignments(clustered_df, assignments_df),
        col("block"),
        col("partners"),
    )


def _join_tile_assignments(
    clustered_df: DataFrame, assignments_df: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per assignment, with the document's component, signature and ``columns``."""
    doc_assignments = collect_list(
        struct(*assignments_df.drop("doc_id").columns)
    ).alias("seats")
    joined_df = clustered_df.join(
        assignments_df.groupBy("doc_id").agg(doc_assignments), "doc_id"
    )
    return joined_df.select(
        "doc_id", "component", "signature", *columns, inline("seats")
    )


def _find_close_pairs(
    tiles: Tiles, index: MultiIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cross-component pairs within the Hamming radius that are assigned to these tiles."""
    components, bucket_keys = (
        tiles.rows[name].to_numpy() for name in ("component", "bucket")
    )
    signatures = binary_to_matrix(tiles.rows["signature"], np.uint8, index.symbols)
    for left, right in tiles.pairs():
        is_cross_component = components[left] != components[right]
        left = left[is_cross_component]
        right = right[is_cross_component]
        is_close = index.first_meeting(
            signatures[left], signatures[right], bucket_keys[left]
        )
        yield left[is_close], right[is_close]


def _find_candidate_members(
    batches: Iterator[pa.RecordBatch], index: MultiIndex
) -> Iterator[pa.RecordBatch]:
    """Yield the tile members whose texts are needed to verify candidate pairs."""
    for tiles in Tiles.of(batches):
        needs_text = np.zeros(len(tiles.rows), dtype=bool)
        for left, right in _find_close_pairs(tiles, index):
            needs_text[left] = needs_text[right] = True
        yield tiles.rows.select(["doc_id", *TILE_KEYS, "block"]).filter(
            pa.array(needs_text)
        )


def _find_merge_edges(
    batches: Iterator[pa.RecordBatch], index: MultiIndex, width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Verify the tiles' candidate pairs and yield one edge per union-find merge of two components."""
    for tiles in Tiles.of(batches):
        chunks = split_batches([tiles.rows])
        doc_shingles = [
            shingles
            for chunk in chunks
            for shingles in shingle_sets(chunk["text"], width)
        ]
        components = tiles.rows["component"].to_pylist()
        parents = {}
        for left_indices, right_indices in _find_close_pairs(tiles, index):
            for left, right in zip(left_indices.tolist(), right_indices.tolist()):
                low_root, high_root = sorted(
                    (
                        _find_root(parents, components[left]),
                        _find_root(parents, components[right]),
                    )
                )
                if low_root != high_root and are_similar(
                    doc_shingles[left], doc_shingles[right], percent
                ):
                    parents[high_root] = low_root
        endpoints = np.array(list(parents.items()), dtype=np.int64).reshape(-1, 2).T
        yield pa.record_batch(list(endpoints.copy()), ["left", "right"])


def _find_root(parents: dict[int, int], component: int) -> int:
    while component in parents:
        component = parents[component]
    return component
