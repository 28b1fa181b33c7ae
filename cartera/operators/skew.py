"""Joins and aggregations that stay balanced when keys are skewed.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle and
no downstream operator relies on its partitioning. That rules out the common cases here, where one
side was just aggregated on the join key or the result is about to be.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

# Session config key: the minimum row count at which a key is treated as hot.
HOT_KEY_ROWS = "spark.cartera.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 20_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def num_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's most frequent keys, grouped by their number of salt buckets.

    They only affect how work is distributed; an undetected hot key is still processed correctly.
    """

    key: StructType
    hashes_by_pieces: Mapping[int, Sequence[int]]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], min_rows: int | None = None
    ) -> "HotKeys":
        """Estimate from a sample which keys, including null, have at least ``min_rows`` rows.

        The list is capped at the number of shuffle partitions, since no more keys than that can
        exceed one partition's share of the rows. Each key gets salt buckets in proportion to its
        share, which bounds the replication of the lookup table.
        """
        configured_threshold = df.sparkSession.conf.get(
            HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)
        )
        threshold = min_rows or int(configured_threshold)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        num_partitions = num_shuffle_partitions(df)
        keys_df = df.select(*keys)
        sample = keys_df.sample(fraction, seed=0).select(
            xxhash64(*keys).alias("key_hash")
        )
        frequent = (
            sample.rollup("key_hash")
            .count()
            .filter(col("count") >= threshold * fraction)
        )
        key_counts = dict(frequent.orderBy(desc("count")).take(num_partitions + 1))

        sample_size = key_counts.pop(None, 0)
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, count in key_counts.items():
            target_buckets = max(1.0, num_partitions * count / sample_size)
            hashes_by_bucket_count[2 ** math.ceil(math.log2(target_buckets))].append(
                key_hash
            )
        return cls(keys_df.schema, hashes_by_bucket_count)

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    @property
    def salted_key(self) -> list[str]:
        """The join key columns for the outputs of :meth:`deal_out` and :meth:`copy_out`."""
        return [*self.key.names, "_salt"]

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on the key, salting only the hot keys. Uses a regular join if there are none."""
        if how not in _JOIN_TYPES:
            raise ValueError(f"a salted join must be one of {_JOIN_TYPES}, not {how!r}")
        if not self:
            return facts.join(lookup, self.key.names, how)
        return (
            self.deal_out(facts)
            .join(self.copy_out(lookup), self.salted_key, how)
            .drop("_salt")
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into rows of non-hot keys, each of which fits in one task, and rows of hot keys."""
        return df.filter(~self.holds_row()), df.filter(self.holds_row())

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._pieces(ordinary=0) > 0

    def deal_out(self, facts: DataFrame) -> DataFrame:
        """Add a salt column that assigns each row to one of its key's salt buckets."""
        # Hashing the source partition ID spreads duplicate rows and is stable across task retries.
        salt = pmod(F.hash(*facts.columns, spark_partition_id()), col("_pieces"))
        return self._with_pieces(facts).withColumn("_salt", salt).drop("_pieces")

    def copy_out(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        salts = explode(expr("sequence(0, _pieces - 1)"))
        return self._with_pieces(lookup).withColumn("_salt", salts).drop("_pieces")

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_pieces", self._pieces(ordinary=1))

    def _pieces(self, ordinary: int) -> Column:
        # Equal numbers of different types hash differently, so cast keys to the sampled schema.
        casts = (
            f"try_cast(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self.key
        )
        key_hash = f"xxhash64({', '.join(casts)})"
        cases = " ".join(
            f"WHEN {key_hash} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {num_buckets}"
            for num_buckets, hashes in self.hashes_by_pieces.items()
        )
        return expr(f"CASE {cases} ELSE {ordinary} END" if cases else f"{ordinary}")


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, salting hot keys in ``facts`` and replicating their ``lookup`` rows.

    ``facts`` is sampled first. If it is expensive to compute, build :class:`HotKeys` from its
    source table and call :meth:`HotKeys.join` instead.
    """
    return HotKeys.of(facts, keys).join(facts, lookup, how)


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate rows, partitioning for a downstream aggregation or window on ``keys``.

    Rows of non-hot keys are repartitioned by key, so the next operator need not shuffle them
    again. Rows of hot keys are deduplicated separately and stay partitioned by all columns.
    """
    hot_keys = HotKeys.of(df, keys)
    regular_df, hot_df = hot_keys.split(df)
    deduplicated = regular_df.repartition(*keys).distinct()
    return deduplicated.union(hot_df.distinct()) if hot_keys else deduplicated
