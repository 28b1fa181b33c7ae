"""Pack sequences into batches, minimizing padding for a given number of length buckets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    size,
    xxhash64,
)

from cartera.llm.arrays import apply_in_slices, sizes_to_offsets, expand_group_indices
from cartera.llm.frames import Workspace
from cartera.llm.words import Words
from cartera.operators.ordering import number_rows


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, as a length measure that needs no vocabulary."""

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return apply_in_slices(lambda chunk: pa.array(Words.of(chunk).counts), texts)

    return count(text)


def optimal_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """Return upper bounds for at most ``buckets`` buckets that minimize padding for this histogram.

    ``lengths`` must be ascending. Each sequence is padded to its bucket's upper bound. The number
    of real tokens does not depend on the buckets, so it is enough to minimize the padded total.
    After ``k`` dynamic programming steps, ``min_cost[j]`` is that minimum for the first ``j``
    lengths in at most ``k`` buckets.
    """
    cumulative_counts = sizes_to_offsets(counts)
    min_cost = np.append(0, lengths) * cumulative_counts
    splits_by_step = [np.zeros(len(min_cost), dtype=np.int64)]
    for _ in range(1, buckets):
        min_cost, splits = _solve_next_bucket(min_cost, lengths, cumulative_counts)
        splits_by_step.append(splits)

    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = splits_by_step.pop()[end]
    return np.array(bounds[::-1], dtype=np.int64)


def pack_into_batches(
    docs: DataFrame,
    n_tokens: Column | str,
    *,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign each sequence to a batch and slot, given document lengths from any tokenizer.

    Documents longer than ``max_length`` are split into multiple sequences, so no tokens are lost.
    Only the length histogram is collected to the driver, and it has at most ``max_length`` rows.
    Within each bucket, sequences are shuffled using ``seed`` and packed into batches of at most
    ``batch_tokens`` tokens, including padding. Only the last batch of a bucket can be partial.

    Returns one row per sequence with ``doc_id``, ``first_token``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and ``slot``. All indices are zero-based. A document with a null
    or non-positive length gets one row with zero tokens and no batch. Rows with null or duplicate
    ids are packed like any other.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )
    workspace = Workspace(docs.sparkSession)
    sequences_df = workspace.stage(_split_into_sequences(docs, n_tokens, max_length))
    non_empty_df = sequences_df.filter("n_tokens > 0")
    histogram = sorted(non_empty_df.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, dtype=np.int64).reshape(-1, 2).T

    bounds = optimal_bounds(lengths, counts, buckets)
    row_offsets = sizes_to_offsets(counts)[
        np.searchsorted(lengths, [0, *bounds], side="right")
    ]
    batch_sizes = batch_tokens // bounds
    batch_offsets = sizes_to_offsets(-(-np.diff(row_offsets) // batch_sizes))

    bucket = size(F.filter(_numbers(bounds), lambda bound: bound < col("n_tokens")))
    sort_keys = [
        "bucket",
        xxhash64(lit(seed), "doc_id", "first_token"),
        *sequences_df.columns,
    ]
    bucketed_df = non_empty_df.withColumn("bucket", bucket)
    numbered_df = number_rows(bucketed_df, sort_keys, "row", start=0, scratch=workspace)
    row_in_bucket = col("row") - _lookup_by_bucket(row_offsets)
    batch_id = call_function(
        "div", row_in_bucket, _lookup_by_bucket(batch_sizes)
    ) + _lookup_by_bucket(batch_offsets)
    packed_df = numbered_df.select(
        *sequences_df.columns,
        "bucket",
        _lookup_by_bucket(bounds).alias("padded_length"),
        batch_id.alias("batch_id"),
        (row_in_bucket % _lookup_by_bucket(batch_sizes)).alias("slot"),
    )
    return packed_df.unionByName(
        sequences_df.filter("n_tokens = 0"), allowMissingColumns=True
    )


def _solve_next_bucket(
    prev_cost: np.ndarray, lengths: np.ndarray, cumulative_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum padded total and the start of the last bucket for each end position.

    The optimal start is non-decreasing in the end position, which allows divide-and-conquer
    optimization. Ends are solved at successively halved strides, each searching only between the
    starts of its two solved neighbors, so every pass evaluates each start about once.
    """
    n_lengths = len(lengths)
    min_cost = prev_cost.copy()
    splits = np.append(0, np.arange(n_lengths))
    for stride in 2 ** np.arange(n_lengths.bit_length())[::-1]:
        ends = np.arange(stride, n_lengths + 1, 2 * stride)
        min_starts = splits[ends - stride]
        max_starts = np.minimum(splits[np.minimum(ends + stride, n_lengths)], ends - 1)
        end_indices, offsets = expand_group_indices(max_starts - min_starts + 1)
        start = min_starts[end_indices] + offsets
        end = ends[end_indices]
        costs = prev_cost[start] + lengths[end - 1] * (
            cumulative_counts[end] - cumulative_counts[start]
        )
        best = np.lexsort([costs, end_indices])[offsets == 0]
        min_cost[ends], splits[ends] = costs[best], start[best]
    return min_cost, splits


def _split_into_sequences(
    docs: DataFrame, n_tokens: Column | str, max_length: int
) -> DataFrame:
    lengths_df = docs.select(
        "doc_id", greatest(n_tokens, lit(0)).cast("long").alias("length")
    )
    starts = expr(f"sequence(0L, greatest(length - 1, 0L), {max_length:d}L)")
    exploded_df = lengths_df.withColumn("first_token", explode(starts))
    sequence_length = least(col("length") - col("first_token"), lit(max_length))
    return exploded_df.select(
        "doc_id", "first_token", sequence_length.alias("n_tokens")
    )


def _numbers(values: Sequence[int]) -> Column:
    return array(*(lit(int(value)) for value in values)).cast("array<long>")


def _lookup_by_bucket(values: Sequence[int]) -> Column:
    return get(_numbers(values), "bucket")
