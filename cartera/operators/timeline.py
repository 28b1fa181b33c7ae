"""Skew-resistant running balances and lag/lead over each key's history.

A window partitioned only by key sends a hot key's entire history to one task. These operators
produce the same results while distributing that history across many tasks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lag, struct

from cartera.functions.amounts import or_zero, total
from cartera.functions.dates import time_bucket
from cartera.operators.ordering import number_rows
from cartera.operators.skew import HotKeys
from cartera.storage.scratch import stage

_BALANCE_BUCKET_WIDTH = timedelta(days=30)


def threshold_crossings(
    changes: DataFrame, thresholds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the timestamps at which a key's running balance crosses its threshold, up or down.

    ``changes`` has the keys, ``at`` and ``change``; ``thresholds`` has one ``threshold`` per key.
    Balances start at 0, and changes with the same timestamp are applied together. Returns the
    keys, ``at``, the resulting ``balance`` and ``is_above``.

    Positive and negative changes are summed per time bucket to get each bucket's opening balance
    and bounds on its balance. Running balances are then computed only for buckets whose bounds
    contain the threshold.
    """
    bucket_keys = [*keys, "_slice"]
    bucketed = changes.withColumn("_slice", time_bucket("at", _BALANCE_BUCKET_WIDTH))
    change = col("change")
    threshold = col("threshold")

    bucket_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    candidate_buckets = stage(
        bucketed.groupBy(*bucket_keys)
        .agg(
            total(change, change > 0).alias("rises"),
            total(change, change < 0).alias("falls"),
        )
        .withColumn(
            "opening", or_zero(F.sum(col("rises") + col("falls")).over(preceding))
        )
        .join(thresholds, list(keys))
        .filter("opening + falls <= threshold AND threshold < opening + rises")
    )

    timestamp_window = Window.partitionBy(*bucket_keys).orderBy("at")
    balances = (
        bucketed.groupBy(*bucket_keys, "at")
        .agg(F.sum(change).alias("change"))
        # Spark pushes a small semi-join down to the scan, but does not do so for an inner join.
        .join(candidate_buckets, bucket_keys, "left_semi")
        .join(candidate_buckets, bucket_keys)
        .withColumn("balance", col("opening") + F.sum(change).over(timestamp_window))
    )
    is_above = col("balance") > threshold
    was_above = col("balance") - change > threshold
    crossings = balances.filter(is_above != was_above)
    return crossings.select(*keys, "at", "balance", is_above.alias("is_above"))


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Deduplicate rows and add a struct of the ``order_by`` columns of the key's previous row.

    ``order_by`` starts with a time column, and any further columns break ties. The struct is null
    for each key's first row. Keys and times must not be null.
    """
    return _with_neighbour(
        df, keys, order_by, [asc(column) for column in order_by], output_col
    )


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Like :func:`with_previous`, but for the next row."""
    return _with_neighbour(
        df, keys, order_by, [desc(column) for column in order_by], output_col
    )


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sort_cols: list[Column],
    output_col: str,
) -> DataFrame:
    """Add the lagged value, using a window for non-hot keys and a row-number join for hot keys."""
    value = struct(*order_by)
    hot_keys = HotKeys.of(df, keys)
    regular_df, hot_df = hot_keys.split(df)

    window = Window.partitionBy(*keys).orderBy(*sort_cols)
    lagged = (
        regular_df.repartition(*keys)
        .distinct()
        .withColumn(output_col, lag(value).over(window))
    )
    if not hot_keys:
        return lagged

    numbered = number_rows(hot_df.distinct(), [*keys, *sort_cols], "_number")
    shifted = numbered.select(
        (col("_number") + 1).alias("_number"), *keys, value.alias(output_col)
    )
    return lagged.unionByName(
        numbered.join(shifted, ["_number", *keys], "left").drop("_number")
    )
