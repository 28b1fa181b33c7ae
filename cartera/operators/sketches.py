"""Approximate distinct counts and frequent values in bounded memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from cartera.functions.columns import ColumnOrName

# 2**14 HyperLogLog registers give a standard error under 1% in at most 16 KiB.
_REGISTER_BITS = 14

# Tracking _TRACKED_PER_SHARE / share items keeps a frequent-items sketch's error below share / 3.
_TRACKED_PER_SHARE = 10
_MERGE_FAN_IN = 256


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate the group's values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(column, _REGISTER_BITS)


def distinct_estimate(sketch_col: ColumnOrName) -> Column:
    """Aggregate the group's HyperLogLog sketches into an approximate distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find the values that make up at least ``share`` of the non-null rows, in a single pass.

    Returns the column, ``approx_rows`` and the exact ``total_rows``. Counts are never
    underestimated and are overestimated by at most a third of ``share``, so there are no false
    negatives, and false positives are limited to values near the threshold.

    Each task emits one Misra-Gries sketch. The sketches are merged in a two-level tree
    aggregation so that no single task has to read all of them.
    """
    max_items = math.ceil(_TRACKED_PER_SHARE / share)
    partial_sketches = (
        df.select(column)
        .dropna()
        .groupBy(floor(spark_partition_id() / _MERGE_FAN_IN))
        .agg(
            call_function("approx_top_k_accumulate", col(column), lit(max_items)).alias(
                "part"
            ),
            count("*").alias("part_rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("part"), lit(max_items)).alias(
            "sketch"
        ),
        F.sum("part_rows").alias("total_rows"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), lit(max_items))
    candidates = merged.select(
        inline(estimates).alias(column, "approx_rows"), "total_rows"
    )
    min_rows = col("total_rows") * lit(share).cast("decimal(12, 12)")
    return candidates.filter(col("approx_rows") >= min_rows)
