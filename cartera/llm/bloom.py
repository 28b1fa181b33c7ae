"""Size-bounded Bloom filters, built in parallel from a column of 64-bit keys."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from cartera.llm.arrays import matrix_to_binary, binary_to_matrix, mix64
from cartera.llm.frames import unpack_rows, pack_rows

# These settings give a false positive rate of about 1 in 400 and a maximum filter size of 128 MiB.
_BITS_PER_KEY = 16
_HASHES_PER_KEY = 4
KEYS_PER_FILTER = 2**26

# Each build task emits a full-size filter regardless of its input size, so keep the task count low.
_NUM_BUILD_TASKS = 8
_NUM_SEGMENTS = 16

KeyPredicate = Callable[[Column | str], Column]


def build_bloom_filter(keys_df: DataFrame, *, repeated: bool = False) -> KeyPredicate:
    """Build a Bloom filter from a single-column DataFrame and return its membership predicate.

    The predicate matches every key, plus a few false positives. With ``repeated``, it matches every
    key that occurs at least twice: each task tracks which bits were set and which were set more
    than once, and a bit set by two tasks also counts as set more than once. Beyond
    ``KEYS_PER_FILTER`` keys, the filter stops growing and the false positive rate increases.

    The input is scanned twice, so it should be staged.
    """
    capacity = min(keys_df.count(), KEYS_PER_FILTER)
    segment_bytes = capacity * _BITS_PER_KEY // (8 * _NUM_SEGMENTS) + 1

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen, seen_again = np.zeros((2, _NUM_SEGMENTS * segment_bytes), dtype=np.uint8)
        for batch in batches:
            positions, counts = np.unique(
                _bits(batch[0], len(seen)), return_counts=True
            )
            _set_bits(
                seen_again, positions[(counts > 1) | _are_bits_set(seen, positions)]
            )
            _set_bits(seen, positions)
        segments = (
            matrix_to_binary(bitmap.reshape(_NUM_SEGMENTS, -1))
            for bitmap in (seen, seen_again)
        )
        yield pa.record_batch(
            [np.arange(_NUM_SEGMENTS), *segments], ["segment", "once", "again"]
        )

    def merge_segment(partials: pa.Table) -> pa.Table:
        seen, seen_again = (
            binary_to_matrix(partials[c], np.uint8, segment_bytes)
            for c in ("once", "again")
        )
        cumulative = np.bitwise_or.accumulate(seen)
        repeated_bits = np.bitwise_or.reduce(
            np.concatenate([seen_again, cumulative[:-1] & seen[1:]])
        )
        bitmap = repeated_bits if repeated else cumulative[-1]
        return pa.table(
            {"segment": partials["segment"][:1], "bitmap": [bitmap.tobytes()]}
        )

    coalesced_df = keys_df.coalesce(_NUM_BUILD_TASKS)
    partials_df = coalesced_df.mapInArrow(
        build_partial_filter, "segment LONG, once BINARY, again BINARY"
    )
    merged_df = partials_df.groupBy("segment").applyInArrow(
        merge_segment, "segment LONG, bitmap BINARY"
    )
    segments = (segment.bitmap for segment in sorted(merged_df.collect()))
    broadcast_bitmap = keys_df.sparkSession.sparkContext.broadcast(
        b"".join(segments) or bytes(1)
    )

    @arrow_udf("boolean")
    def might_contain(keys: pa.Array) -> pa.Array:
        bitmap = np.frombuffer(broadcast_bitmap.value, dtype=np.uint8)
        return pa.array(_are_bits_set(bitmap, _bits(keys, len(bitmap))).all(axis=0))

    return might_contain


def bloom_semi_join(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return documents that match a row of the staged ``ids_df`` on all of its columns.

    A Bloom filter on ``doc_id`` removes most non-matching documents before the shuffle.
    """
    might_contain = build_bloom_filter(ids_df.select("doc_id"))
    return docs.filter(might_contain("doc_id")).join(
        ids_df, ids_df.columns, "left_semi"
    )


def bloom_anti_join(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is not in the staged ``ids_df``, shuffling only filter hits."""
    keys_df = ids_df.select("doc_id")
    packed_df = pack_rows(docs)
    is_candidate = build_bloom_filter(keys_df)("doc_id")
    false_positives_df = packed_df.filter(is_candidate).join(
        keys_df, "doc_id", "left_anti"
    )
    return unpack_rows(packed_df.filter(~is_candidate).unionByName(false_positives_df))


def _bits(keys: pa.Array, filter_bytes: int) -> np.ndarray:
    """Compute each key's bit positions by double hashing, with one row per hash function."""
    base_hashes = mix64(keys.fill_null(0).to_numpy())
    hash_indices = np.arange(_HASHES_PER_KEY, dtype=np.uint64)[:, None]
    return (
        (base_hashes + hash_indices * mix64(base_hashes)) % (8 * filter_bytes)
    ).astype(np.int64)


def _set_bits(bitmap: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, positions >> 3, (1 << (positions & 7)).astype(np.uint8))


def _are_bits_set(bitmap: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bitmap[positions >> 3] >> (positions & 7)) & 1 == 1
