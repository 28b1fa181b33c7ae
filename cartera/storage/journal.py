"""Tables optimized for many small batches, where write cost depends only on the batch size.

Each batch is written as one partition of a change table, without modifying existing data. Periodic
compaction merges those changes into a base table. Both are plain Parquet tables, and a
merge-on-read view over them exposes the current rows. Assumes a single writer.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from cartera.storage.files import ManagedFolder, read_marker_file, write_marker_file
from cartera.storage.tables import Table
from cartera.storage.warehouse import Warehouse

# Writers compact a journal once it holds this many batches, which bounds its partition count.
BATCHES_PER_COMPACTION = 32


@dataclass(frozen=True)
class IdBlockPartitioner:
    """Assigns ranges of consecutive ids round-robin to a fixed number of partitions (blocks).

    A batch of sequential ids touches few blocks, and sparse ids cannot inflate the partition
    count. Neither setting may change during the lifetime of the table.
    """

    run_length: int = 2**24
    blocks: int = 1024

    def of(self, id_column: str) -> Column:
        range_index = call_function("div", col(id_column), lit(self.run_length))
        return pmod(range_index, lit(self.blocks))


class PartitionRewrite:
    """Safely overwrites table partitions with rows derived from those same partitions.

    A failure mid-write would lose data, so the rows are first staged next to the table and recorded
    in a marker file. Recovery replays the write from that marker, so ``write_fn`` must be
    idempotent.
    """

    def __init__(self, table: Table, write_fn: Callable[[DataFrame, list], None]):
        self._table, self._store = table, write_fn
        self._folder = f"{table.location}.rewrite"
        self._note = f"{self._folder}/unfinished"

    def run(self, df: DataFrame, partitions: Sequence[int | None]) -> None:
        staging_dir = ManagedFolder(self._table.spark, self._folder)
        df.write.parquet(f"{staging_dir.location}/rows")
        write_marker_file(
            self._table.spark, self._note, json.dumps([staging_dir.name, partitions])
        )
        self.finish()
        staging_dir.remove()

    def finish(self) -> None:
        """Complete the pending rewrite, if any."""
        spark = self._table.spark
        if marker := read_marker_file(spark, self._note):
            staging_name, partitions = json.loads(marker)
            reader = spark.read.schema(spark.table(self._table.name).schema)
            self._store(
                reader.parquet(f"{self._folder}/{staging_name}/rows"), partitions
            )
            write_marker_file(spark, self._note, "")


class Journal:
    """A merge-on-read table that supports appends or, given a ``key``, upserts and deletes.

    ``segment`` is the base table's partition expression, for example the month. If there is a key,
    the segment must be derived from it. Files are sorted by ``order``, so lookups can skip data
    outside the requested range. Batch ids must increase between compactions, and rewriting a batch
    overwrites it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema_ddl: str,
        *,
        segment: Column,
        order: str,
        key: Sequence[str] = (),
    ):
        self._columns = StructType.fromDDL(schema_ddl).names
        self._recent_columns = f"{schema_ddl}, segment BIGINT, removed BOOLEAN"
        self._segment = segment.cast("long")
        self._order = order
        self._key = key
        self.base = warehouse.table(f"{name}_base", "segment").create(schema_ddl)
        self.recent = warehouse.table(f"{name}_recent", "batch_id").create(
            self._recent_columns
        )
        self.view = warehouse.publish_view(name, self._current_rows_sql())
        self._compaction = PartitionRewrite(self.base, self._store_compacted)
        self._compaction.finish()

    def read(self) -> DataFrame:
        """Return the current rows."""
        self.base.refresh()
        self.recent.refresh()
        return self.base.spark.table(self.view)

    def observe_extent(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        """Return ``df`` and an observation of its segments and bounds, ready once it is written."""
        observation = Observation()
        return df.observe(observation, *self._extent(self._segment)), observation

    def lookup(
        self, keys_df: DataFrame, before: int, observation: Observation | None = None
    ) -> DataFrame:
        """Return rows matching ``keys_df`` on all its columns, as they were before a given batch.

        Only the relevant segments are read, so ``keys_df`` must have a ``segment`` column or the
        columns it is derived from. Pass the ``observation`` from :meth:`observe_extent` to avoid an
        extra scan of ``keys_df``.
        """
        if not self.base.partitions() and all(
            batch_id >= before for batch_id in self.batches()
        ):
            return self.read().limit(0)
        if "segment" not in keys_df.columns:
            keys_df = keys_df.withColumn("segment", self._segment)
        versions_df = (
            self._versions(before)
            .filter(self._reach_of(keys_df, observation))
            .alias("stored")
        )
        join_cond = [
            col(f"stored.{c}").eqNullSafe(col(f"wanted.{c}")) for c in keys_df.columns
        ]
        matched_df = versions_df.join(
            keys_df.distinct().alias("wanted"), join_cond, "left_semi"
        )
        return self._latest(matched_df).select(*self._columns)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. A row with ``removed`` set to true is a tombstone that deletes its key."""
        self._compaction.finish()
        is_removed = col("removed") if "removed" in df.columns else lit(False)
        changes_df = df.withColumns({"segment": self._segment, "removed": is_removed})
        self.recent.replace_partition(
            changes_df.sortWithinPartitions("segment", self._order), batch_id
        )

    def written(self, batch_id: int) -> DataFrame:
        """Return the rows of a batch that has not been compacted yet."""
        return self.recent.read_partitions([batch_id]).select(*self._columns)

    def batches(self) -> set[int]:
        """Return the ids of the batches written since the last compaction."""
        return self.recent.partitions()

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def compact(self, before: int | None = None) -> None:
        """Merge recent batches into the base table, rewriting only the affected segments.

        Batches with an id of ``before`` or higher are treated as uncommitted. They are discarded
        and must be written again.
        """
        self._compaction.finish()
        versions_df = self._versions(self.next_batch() if before is None else before)
        affected_segments = partition_values(self.recent.read(), "segment")
        latest_df = self._latest(
            versions_df.filter(col("segment").isin(affected_segments))
        )
        self._compaction.run(
            latest_df.select(*self._columns, "segment"), affected_segments
        )

    def _store_compacted(self, df: DataFrame, segments: list[int]) -> None:
        partitioned_df = df.repartitionByRange(
            "segment", self._order, xxhash64(*self._columns)
        )
        self.base.write_partitions(
            partitioned_df.sortWithinPartitions("segment", self._order)
        )
        self.base.empty_partitions(
            set(segments).difference(partition_values(df, "segment"))
        )
        self.recent.recreate(self._recent_columns)

    def _versions(self, before: int) -> DataFrame:
        base_df = self.base.read().withColumns(
            {"removed": lit(False), "batch_id": lit(None)}
        )
        return base_df.unionByName(self.recent.read().filter(col("batch_id") < before))

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        if not self._key:
            return versions_df
        window = Window.partitionBy(*self._key).orderBy(desc("batch_id"))
        ranked_df = versions_df.withColumn("age", row_number().over(window))
        return ranked_df.filter("age = 1 AND NOT removed")

    def _reach_of(self, keys_df: DataFrame, observation: Observation | None) -> Column:
        """Build a predicate covering all lookup keys, using literals so it can be pushed down."""
        if self._order not in keys_df.columns:
            return col("segment").isin(partition_values(keys_df, "segment"))
        sort_col = col(self._order)
        sort_type = keys_df.schema[self._order].dataType
        stats = (
            observation.get
            if observation
            else keys_df.agg(*self._extent(col("segment"))).first()
        )
        bounds = (lit(stats[bound]).cast(sort_type) for bound in ("lowest", "highest"))
        return col("segment").isin(stats["segments"]) & (
            sort_col.between(*bounds) | sort_col.isNull()
        )

    def _extent(self, segment: Column) -> list[Column]:
        return [
            collect_set(segment).alias("segments"),
            F.min(self._order).cast("string").alias("lowest"),
            F.max(self._order).cast("string").alias("highest"),
        ]

    def _current_rows_sql(self) -> str:
        columns = ", ".join(self._columns)
        base = self.base.name
        recent = self.recent.name
        if not self._key:
            return (
                f"SELECT {columns} FROM {base} UNION ALL SELECT {columns} FROM {recent}"
            )
        join_cond = " AND ".join(
            f"base.{column} <=> recent.{column}" for column in self._key
        )
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(self._key)} ORDER BY batch_id DESC)"
        # Skip scanning the recent keys when the base table is empty and has no rows to supersede.
        changes_sql = f"(SELECT * FROM {recent} WHERE EXISTS (SELECT 1 FROM {base}))"
        return f"""
            SELECT {columns} FROM {base} AS base ANTI JOIN {changes_sql} AS recent ON {join_cond}
            UNION ALL
            SELECT {columns} FROM (SELECT *, {rank_sql} AS age FROM {recent})
            WHERE age = 1 AND NOT removed
        """


def partition_values(df: DataFrame, column: str) -> list[int]:
    """Collect the distinct partition values in ``df``, bounded by the table's partition count."""
    return [row[0] for row in df.select(column).distinct().collect()]
