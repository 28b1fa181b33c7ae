"""External catalog tables stored as Parquet.

Because the location is explicit, a later application can recover the data even if the catalog
was in-memory only.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit, monotonically_increasing_id

from cartera.functions.columns import sql_string
from cartera.storage.files import existing_location, is_empty_folder, make_folder
from cartera.storage.scratch import Scratch

# Writes to more partitions than this are shuffled by partition first, to avoid many small files.
_MAX_FILES_PER_TASK = 8

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table defined by its qualified name, location and integer partition columns."""

    spark: SparkSession
    name: str
    location: str
    partitioned_by: tuple[str, ...] = ()

    def create(self, schema_ddl: str) -> "Table":
        """Create the table if it does not exist, picking up any data already at its location."""
        make_folder(self.spark, self.location)
        partition_clause = ""
        if self.partitioned_by:
            partition_ddl = ", ".join(
                f"{column} BIGINT" for column in self.partitioned_by
            )
            partition_clause = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_ddl})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl}) USING parquet {partition_clause} "
            f"LOCATION {sql_string(self.location)}"
        )
        if self.partitioned_by and not is_empty_folder(self.spark, self.location):
            self._sync_partitions()
        return self

    def open(self) -> "Table":
        """Register an unpartitioned table from an earlier application, inferring its schema."""
        location = sql_string(existing_location(self.spark, self.location))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} USING parquet LOCATION {location}"
        )
        self.refresh()
        return self

    def recreate(self, schema_ddl: str) -> "Table":
        """Drop the table and its data, then recreate it empty."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.create(schema_ddl)
        if is_empty_folder(self.spark, self.location):
            return self
        empty_df = self.read().limit(0)
        writer = empty_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*self.partitioned_by).parquet(self.location)
        return self.create(schema_ddl)

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.refresh()
        return self.spark.table(self.name)

    def refresh(self) -> None:
        self.spark.catalog.refreshTable(self.name)

    def read_partitions(self, values: Iterable[int]) -> DataFrame:
        """Return the rows whose leading partition column is in ``values``."""
        return self.read().filter(col(self.partitioned_by[0]).isin(list(values)))

    def pieces(self) -> set[tuple[int | None, ...]]:
        """Return each partition's tuple of column values, using only catalog metadata."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        specs = (
            [part.split("=")[1] for part in row.partition.split("/")] for row in rows
        )
        return {
            tuple(None if v == _NULL_PARTITION else int(v) for v in spec)
            for spec in specs
        }

    def partitions(self) -> set[int]:
        """Return the non-null values of the leading partition column."""
        return {value for value, *_ in self.pieces() if value is not None}

    def replace(self, df: DataFrame) -> "Table":
        """Create or replace an unpartitioned table with the data and schema of ``df``.

        Existing data is kept until the new data is fully materialized, as in :meth:`reload`.
        """
        with self._computed(df) as output_df:
            output_df.write.saveAsTable(
                self.name, "parquet", "overwrite", path=self.location
            )
        return self

    def append(self, df: DataFrame, columns: Sequence[str] | None = None) -> None:
        """Append rows, matched by position to ``columns`` if given and otherwise by name."""
        self._in_table_order(df, columns).write.insertInto(self.name)

    def reload(self, df: DataFrame, columns: Sequence[str] | None = None) -> None:
        """Truncate and reload an unpartitioned table, keeping its declared schema.

        Existing data is kept until the new data is fully materialized, so it survives a failed
        load. The overwrite itself is not atomic: if it is interrupted, rerun the reload.
        """
        if self.partitioned_by:
            raise ValueError(
                f"{self.name} is partitioned; name the partitions to replace"
            )
        schema = self.spark.table(self.name).schema
        cast_cols = [col(field.name).cast(field.dataType) for field in schema]
        with self._computed(
            self._in_table_order(df, columns).select(*cast_cols)
        ) as output_df:
            output_df.write.insertInto(self.name, overwrite=True)

    def replace_partition(
        self, df: DataFrame, value: int, columns: Sequence[str] | None = None
    ) -> None:
        """Overwrite one partition with ``df``, matching columns as in :meth:`append`."""
        (partition_col,) = self.partitioned_by
        renamed_df = df.toDF(*columns) if columns else df
        self.replace_partitions(
            renamed_df.withColumn(partition_col, lit(value)), [value]
        )

    def replace_partitions(self, df: DataFrame, values: Collection[int]) -> None:
        """Like :meth:`write_partitions`, but also truncate any of ``values`` that get no rows."""
        (partition_col,) = self.partitioned_by
        existing_partitions = self._existing(values)
        output_df = self._arranged(df, len(values))
        if not existing_partitions:
            output_df.write.insertInto(self.name, overwrite=True)
            return
        observation = Observation()
        observed_df = output_df.observe(
            observation, collect_set(partition_col).alias("partitions")
        )
        observed_df.write.insertInto(self.name, overwrite=True)
        self.empty_partitions(
            existing_partitions.difference(observation.get["partitions"])
        )

    def empty_partitions(self, values: Iterable[int]) -> None:
        (partition_col,) = self.partitioned_by
        nulls = ", ".join(
            "NULL"
            for name in self.spark.table(self.name).columns
            if name != partition_col
        )
        for value in values:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({partition_col} = {value:d}) "
                f"SELECT {nulls} WHERE false"
            )

    def write_partitions(self, df: DataFrame, estimated_partitions: int = 1) -> None:
        """Dynamically overwrite the partitions in ``df``, about ``estimated_partitions`` of them.

        Other partitions are untouched, and old files are kept until all new ones are written.
        """
        self._arranged(df, estimated_partitions).write.insertInto(
            self.name, overwrite=True
        )

    def replace_subtree(self, df: DataFrame, value: int | None) -> None:
        """Overwrite all subpartitions under one value of the leading partition column."""
        leading_col, *subpartition_cols = self.partitioned_by
        path = f"{self.location}/{leading_col}={_NULL_PARTITION if value is None else value}"
        writer = (
            self._in_table_order(df, None)
            .drop(leading_col)
            .write.partitionBy(*subpartition_cols)
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite"
        )
        self._sync_partitions()

    def _existing(self, values: Collection[int]) -> set[int]:
        """Return which of these partitions exist, avoiding a full listing for a single value."""
        if len(values) > 1:
            return self.partitions().intersection(values)
        sql_template = (
            f"SHOW PARTITIONS {self.name} PARTITION ({self.partitioned_by[0]} = {{:d}})"
        )
        return {
            value
            for value in values
            if self.spark.sql(sql_template.format(value)).collect()
        }

    def _sync_partitions(self) -> None:
        self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    @contextmanager
    def _computed(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield ``df``, staged first if the table has data, preserving row order and file count."""
        make_folder(self.spark, self.location)
        if is_empty_folder(self.spark, self.location):
            yield df
            return
        with Scratch(self.spark) as scratch:
            staged_df = scratch.stage(
                df.withColumn("_place", monotonically_increasing_id())
            )
            partitioned_df = staged_df.repartitionByRange(
                len(staged_df.inputFiles()), "_place"
            )
            yield partitioned_df.sortWithinPartitions("_place").drop("_place")

    def _arranged(self, df: DataFrame, num_partitions: int) -> DataFrame:
        aligned_df = self._in_table_order(df, None)
        if num_partitions <= _MAX_FILES_PER_TASK:
            return aligned_df
        return aligned_df.hint("rebalance", *self.partitioned_by)

    def _in_table_order(
        self, df: DataFrame, columns: Sequence[str] | None
    ) -> DataFrame:
        renamed_df = df.toDF(*columns) if columns else df
        return renamed_df.select(*self.spark.table(self.name).columns)
