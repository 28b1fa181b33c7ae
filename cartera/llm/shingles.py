"""Word shingle sets and exact Jaccard verification of candidate document pairs."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from cartera.functions.amounts import total
from cartera.llm.arrays import sizes_to_offsets, split_batches
from cartera.llm.words import Words, hash_windows
from cartera.operators.skew import num_shuffle_partitions

# Target text size per block. A task holds the shingle sets of at most two blocks at a time.
_BLOCK_BYTES = 32 * 2**20


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles, lowercasing A-Z.

    A text with fewer than ``width`` words has a single shingle, and one without words has none.
    """
    words = Words.of(texts, lower=True)
    hashes = words.hashes()
    text_indices, positions = words.windows(width)
    shingles = hash_windows(hashes, words.offsets[text_indices] + positions, width)
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    for text_index, (word_count, (start, end)) in enumerate(
        zip(words.counts, pairwise(offsets))
    ):
        if 0 < word_count < width:
            yield hash_windows(
                hashes, words.offsets[text_index : text_index + 1], word_count
            )
        else:
            sorted_hashes = np.sort(shingles[start:end])
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )


def similar_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return the id pairs (``left``, ``right``) with Jaccard similarity of at least ``min_percent``.

    Documents are hash-partitioned into blocks, and each pair is verified in the tile for its two
    blocks. A text is shuffled once per tile that needs it rather than once per pair, so a document
    with a million candidates is cheap and does not overload a task. Both inputs are read twice and
    should be staged.
    """
    num_partitions = num_shuffle_partitions(pairs_df)
    text_bytes = texts_df.agg(total(octet_length("text"))).first()[0]
    num_blocks = max(
        math.isqrt(4 * num_partitions), math.ceil(text_bytes / _BLOCK_BYTES)
    )
    left_block, right_block = (
        pmod(xxhash64(side), lit(num_blocks)) for side in ("left", "right")
    )
    tile = (left_block * num_blocks + right_block).alias("tile")

    tile_docs_df = pairs_df.select(
        tile, explode(array("left", "right")).alias("doc_id")
    )
    tiles_by_doc_df = tile_docs_df.groupBy("doc_id").agg(
        collect_set("tile").alias("tiles")
    )
    replicated_df = texts_df.join(tiles_by_doc_df, "doc_id").select(
        explode("tiles").alias("tile"), "doc_id", "text"
    )

    def verify_candidates(candidates: pa.Table, docs: pa.Table) -> pa.Table:
        shingles_by_id = {}
        for batch in split_batches(docs.to_batches()):
            shingles_by_id.update(
                zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"], width))
            )
        id_pairs = zip(candidates["left"].to_pylist(), candidates["right"].to_pylist())
        is_similar = [
            are_similar(shingles_by_id[left], shingles_by_id[right], min_percent)
            for left, right in id_pairs
        ]
        return candidates.select(["left", "right"]).filter(
            pa.array(is_similar, pa.bool_())
        )

    tiled_pairs = (
        pairs_df.select(tile, "left", "right")
        .repartition(num_partitions, "tile")
        .groupBy("tile")
    )
    tiled_texts = replicated_df.repartition(num_partitions, "tile").groupBy("tile")
    return tiled_pairs.cogroup(tiled_texts).applyInArrow(
        verify_candidates, "left LONG, right LONG"
    )


def are_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * intersection_size >= min_percent * (
        len(left) + len(right) - intersection_size
    )
