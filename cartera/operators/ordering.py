"""Global sorting and consecutive row numbering with balanced partitions."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from cartera.storage.scratch import Scratch

SortKey = Column | str | int

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def sort_rows(df: DataFrame, *order_by: SortKey) -> DataFrame:
    """Sort by columns, names or 1-based positions, where a negative position means descending.

    For names and positions, nulls sort as the highest value, the opposite of Spark's default.

    Ties are broken by source partition ID. This lets range partitioning split any number of
    duplicate sort keys and, unlike a random salt, is deterministic when a task is retried.
    """
    sort_cols = [_sort_column(df, key) for key in order_by]
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    return with_partition_id.orderBy(*sort_cols, "_origin").drop("_origin")


def number_rows(
    df: DataFrame,
    order_by: Sequence[SortKey],
    output_col: str,
    *,
    start: int = 1,
    step: int = 1,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers in the given order.

    A global ``row_number`` would move every row to a single partition. Instead, the rows are
    sorted and staged with their offset within their partition, then the row count of all preceding
    partitions is added. Staging fixes the partition assignment, so the numbers are the same on
    every read. Only one count per partition is collected to the driver.
    """
    if step == 0:
        raise ValueError("step must not be 0")
    indexed = sort_rows(df, *order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    staged = (scratch or Scratch(df.sparkSession)).stage(indexed)

    partition_id = shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(staged.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=0)
    )

    row_offset = col("_place").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    row_index = get(expr(f"array({offsets})"), partition_id) + row_offset
    return staged.select((row_index * step + start).alias(output_col), *df.columns)


def _sort_column(df: DataFrame, key: SortKey) -> Column:
    if isinstance(key, Column):
        return key
    if isinstance(key, str):
        return asc_nulls_last(key)
    if not 1 <= abs(key) <= len(df.columns):
        raise ValueError(f"there is no column at position {key}")
    direction = asc_nulls_last if key > 0 else desc_nulls_first
    return direction(df.columns[abs(key) - 1])
