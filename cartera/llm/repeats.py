"""Find the positions in documents whose key is duplicated, with hundreds of keys per document.

An occurrence is a row of 64-bit integers: one or more for the key, then the position, then the
document id. Occurrences are shuffled as binary payloads, one per batch and bucket, because the
overhead of one Spark row per occurrence would be several times the size of its data.

Each batch is deduplicated map-side and emits only one occurrence per key for comparison. This
limits skew: a hot key adds one record to its bucket per batch rather than one per document.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import xxhash64

from cartera.llm.arrays import (
    matrix_to_binary,
    binary_to_matrix,
    to_list_array,
    mix64,
    find_run_offsets,
)
from cartera.operators.skew import num_shuffle_partitions

# Session config: approximate number of occurrences a task holds in memory, at ~100 bytes each.
BUCKET_SIZE = "spark.cartera.llm.bucketSize"

_DEFAULT_BUCKET_SIZE = 750_000
_PAYLOAD_SCHEMA = "bucket INT, settled BOOLEAN, parcel BINARY"
_PLACE, _DOC = -2, -1

Occurrences = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def find_duplicate_positions(
    df: DataFrame,
    extract_occurrences: Occurrences,
    *,
    expected: int,
    key_width: int = 1,
    in_earlier_document: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the sorted positions (``places``) of each document's duplicate keys.

    Documents without duplicates are omitted. ``extract_occurrences`` maps the batches of ``df`` to
    occurrence matrices, and ``expected`` estimates the total number of occurrences. With
    ``in_earlier_document``, a position is reported only if its key also occurs in a document with
    a smaller id.
    """
    num_partitions = num_shuffle_partitions(df)
    bucket_size = int(df.sparkSession.conf.get(BUCKET_SIZE, str(_DEFAULT_BUCKET_SIZE)))
    num_buckets = num_partitions * max(
        1, math.ceil(expected / bucket_size / num_partitions)
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for occurrences in extract_occurrences(batches):
            duplicates, earliest = _find_duplicate_occurrences(
                occurrences, in_earlier_document
            )
            yield _serialize_by_bucket(
                earliest, earliest[:, 0], num_buckets, settled=False
            )
            yield _serialize_by_bucket(
                duplicates, duplicates[:, _DOC], num_buckets, settled=True
            )

    def find_bucket_duplicates(parcels: pa.Table) -> pa.Table:
        pending = parcels["parcel"].filter(pc.invert(parcels["settled"]))
        duplicates, _ = _find_duplicate_occurrences(
            binary_to_matrix(pending, np.int64, key_width + 2), in_earlier_document
        )
        resolved = pa.table(
            _serialize_by_bucket(
                duplicates, duplicates[:, _DOC], num_buckets, settled=True
            )
        )
        return pa.concat_tables(
            [parcels.filter(parcels["settled"]), resolved.cast(parcels.schema)]
        )

    def group_by_bucket(parcels: DataFrame) -> GroupedData:
        return parcels.repartitionById(num_partitions, "bucket").groupBy("bucket")

    # An occurrence's bucket depends on its batch, so sort to make batches deterministic on retry.
    payloads_df = df.sortWithinPartitions("doc_id", xxhash64(*df.columns)).mapInArrow(
        deduplicate_batches, _PAYLOAD_SCHEMA
    )
    duplicates_df = group_by_bucket(payloads_df).applyInArrow(
        find_bucket_duplicates, _PAYLOAD_SCHEMA
    )
    return group_by_bucket(duplicates_df).applyInArrow(
        _collect_positions_by_document, "doc_id LONG, places ARRAY<LONG>"
    )


def stack_occurrences(*columns: np.ndarray) -> np.ndarray:
    """Stack key, position and document id columns into an int64 occurrence matrix."""
    return np.column_stack([column.astype(np.int64, copy=False) for column in columns])


def _find_duplicate_occurrences(
    occurrences: np.ndarray, in_earlier_document: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (position, document id) of each duplicate, and each key's earliest occurrence."""
    occurrences = occurrences.take(np.lexsort(occurrences[:, :_PLACE].T), axis=0)
    run_offsets = find_run_offsets(*occurrences[:, :_PLACE].T)
    starts = run_offsets[:-1]
    sizes = np.diff(run_offsets)
    is_later = occurrences[:, _DOC] > np.repeat(
        np.minimum.reduceat(occurrences[:, _DOC], starts), sizes
    )
    earliest = np.flatnonzero(~is_later)
    is_duplicate = is_later if in_earlier_document else np.repeat(sizes > 1, sizes)
    return occurrences[is_duplicate, _PLACE:], occurrences.take(
        earliest[np.searchsorted(earliest, starts)], axis=0
    )


def _serialize_by_bucket(
    occurrences: np.ndarray, partition_keys: np.ndarray, num_buckets: int, settled: bool
) -> pa.RecordBatch:
    bucket_ids = (mix64(partition_keys) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    # Keep each document's occurrences contiguous so that their ids compress well in the shuffle.
    order = np.argsort(occurrences[:, _DOC])
    order = order[np.argsort(bucket_ids[order], kind="stable")]
    run_offsets = find_run_offsets(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[run_offsets[:-1]]].astype(np.int32),
            "settled": np.full(len(run_offsets) - 1, settled),
            "parcel": matrix_to_binary(occurrences.take(order, axis=0), run_offsets),
        }
    )


def _collect_positions_by_document(parcels: pa.Table) -> pa.Table:
    duplicates = binary_to_matrix(parcels["parcel"], np.int64, 2)
    duplicates = duplicates.take(np.lexsort(duplicates.T), axis=0)
    positions, doc_ids = duplicates[find_run_offsets(*duplicates.T)[:-1]].T.copy()
    run_offsets = find_run_offsets(doc_ids)
    return pa.table(
        {
            "doc_id": doc_ids[run_offsets[:-1]],
            "places": to_list_array(positions, run_offsets),
        }
    )
