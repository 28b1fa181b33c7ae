"""Merge time intervals and detect overlaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from cartera.functions.dates import time_bucket
from cartera.operators.ordering import number_rows
from cartera.operators.skew import HotKeys

_BLOCK_BITS = 4
_BLOCKS_PER_STRETCH = 4_096


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    *,
    gap: timedelta = timedelta(0),
    totals: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that start at most ``gap`` after the running maximum end.

    Returns the keys, the earliest ``start``, the latest ``end`` and the sums of ``totals``. No
    interval may end before it starts.

    Intervals that start in the same ``gap``-wide time bucket always merge, so they are
    pre-aggregated. The window then sees at most one row per key and bucket, however many rows the
    key has. With a zero gap, only intervals with equal starts are pre-aggregated; add a coarse
    time column to ``keys`` to keep the window partitions small.
    """

    def merge_by(df: DataFrame, group: Column) -> DataFrame:
        bounds = F.min(start).alias(start), F.max(end).alias(end)
        sums = (F.sum(column).alias(column) for column in totals)
        return (
            df.groupBy(*keys, group.alias("_group")).agg(*bounds, *sums).drop("_group")
        )

    preaggregated = merge_by(intervals, time_bucket(start, gap) if gap else col(start))
    window = Window.partitionBy(*keys).orderBy(start)
    latest_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = preaggregated.withColumn("_breaks", col(start) > latest_end + lit(gap))
    island_id = count_if("_breaks").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return merge_by(flagged.withColumn("_run", island_id), col("_run"))


def drop_isolated_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Drop intervals that overlap no other with the same key, as a cheap prefilter for pairing.

    Non-hot keys are filtered with a single window ordered by start. Hot keys are not filtered.
    """
    regular_df, hot_df = HotKeys.of(intervals, keys).split(intervals)
    window = Window.partitionBy(*keys).orderBy(start)
    latest_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    has_overlap = (col(start) < latest_end) | (lead(start).over(window) < col(end))
    filtered = (
        regular_df.withColumn("_overlaps", has_overlap)
        .filter("_overlaps")
        .drop("_overlaps")
    )
    return filtered.union(hot_df)


def overlapping_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the pairs of overlapping intervals within each key; ends are exclusive.

    Returns the keys and the structs ``earlier`` and ``later``, which hold the remaining columns.
    Intervals must be distinct and non-empty.

    Uses a sweep-line algorithm. All start and end events are numbered in time order, and each
    interval is paired with those whose start is numbered between its own two events. Joining on
    small blocks of these numbers makes the cost scale with the number of actual overlaps, whereas
    a self-join on the key would compare every pair.
    """
    interval = struct(*(column for column in intervals.columns if column not in keys))
    events = intervals.select(
        *keys, interval.alias("interval"), explode(lit([False, True])).alias("opens")
    )
    event_time = when(col("opens"), col("interval")[start]).otherwise(
        col("interval")[end]
    )
    numbered_events = number_rows(
        events, [*keys, event_time, "opens", "interval"], "position"
    )

    spans = (
        numbered_events.groupBy(*keys, col("interval").alias("earlier"))
        .agg(F.min("position").alias("opened"), F.max("position").alias("closed"))
        .filter(col("closed") > col("opened") + 1)
    )
    starts = numbered_events.filter("opens").select(
        col("interval").alias("later"),
        "position",
        _block_index("position").alias("block"),
    )
    in_span = (col("position") > col("opened")) & (col("position") < col("closed"))
    return (
        _explode_blocks(spans)
        .join(starts, "block")
        .filter(in_span)
        .select(*keys, "earlier", "later")
    )


def _block_index(position_col: str) -> Column:
    return shiftright(position_col, _BLOCK_BITS)


def _explode_blocks(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per block it covers, in two steps to keep arrays small."""
    first_block = _block_index("opened")
    last_block = _block_index("closed")
    chunks = spans.withColumn(
        "stretch", explode(sequence(first_block, last_block, lit(_BLOCKS_PER_STRETCH)))
    )
    chunk_end = least(col("stretch") + (_BLOCKS_PER_STRETCH - 1), last_block)
    return chunks.withColumn("block", explode(sequence("stretch", chunk_end)))
