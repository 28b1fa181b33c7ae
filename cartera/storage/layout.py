"""Parquet file layouts that enable data skipping, in place of database indexes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, xxhash64

from cartera.storage.tables import Table

_ROWS_PER_FILE = 2_000_000
_MIN_FILES = 8


def store_clustered(table: Table, rows: DataFrame, key: str) -> Table:
    """Overwrite the table with ``rows``, clustered so each file holds one sorted range of ``key``.

    Equality, range and prefix filters on the key can then skip files using min/max statistics,
    and partial aggregation by key does most of the work before the shuffle. To cluster by an
    expression, materialize it as a column and filter on that column.

    Range partitioning is used instead of hash bucketing because each bucket is read by a single
    task, however large a hot key makes it. With ranges, a hot key simply spans several files.
    """
    num_files = max(_MIN_FILES, math.ceil(rows.count() / _ROWS_PER_FILE))
    salted_df = rows.withColumn(
        "_spread", xxhash64(*rows.columns, spark_partition_id())
    )
    partitioned_df = salted_df.repartitionByRange(num_files, key, "_spread")
    return table.replace(partitioned_df.drop("_spread").sortWithinPartitions(key))
