"""A voucher table built from small incremental loads and compacted by year."""

import json
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from cartera.functions.amounts import or_zero, total
from cartera.functions.dates import year_of
from cartera.sources.schemas import SCHEMAS
from cartera.storage.files import read_marker_file, write_marker_file
from cartera.storage.journal import PartitionRewrite, partition_values
from cartera.storage.warehouse import Warehouse

# Reserved load ID for the partition that holds a year's compacted loads.
_COMPACTED_LOAD_ID = -1


class VoucherLoads:
    """Vouchers partitioned by issue year and load ID. Compaction leaves one partition per year."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("loaded_voucher", "issue_year", "load_id")
        self.table.create(SCHEMAS["voucher"])
        self._load_list = f"{self.table.location}.loads"
        self._compaction = PartitionRewrite(self.table, self._replace_years)
        self._compaction.finish()

    def add(self, vouchers: DataFrame) -> set[int]:
        """Write new loads and return their IDs, without scanning the stored vouchers.

        Each row must have a non-negative ``load_id``. A load is committed only after all its
        partitions are written. Retrying an interrupted load overwrites its partial output.
        """
        self._compaction.finish()
        committed_ids = self.loads()
        new_ids = set(partition_values(vouchers, "load_id")) - committed_ids
        if any(load_id is None or load_id < 0 for load_id in new_ids):
            raise ValueError("a load's id must be a number from 0 on")
        if new_ids:
            df = vouchers.withColumn("issue_year", year_of("issued_at"))
            self.table.write_partitions(
                df.filter(col("load_id").isin(new_ids)), len(new_ids)
            )
            write_marker_file(
                self.table.spark,
                self._load_list,
                json.dumps(sorted(committed_ids | new_ids)),
            )
        return new_ids

    def loads(self) -> set[int]:
        """Return the IDs of all committed loads, including compacted ones."""
        return set(
            json.loads(read_marker_file(self.table.spark, self._load_list) or "[]")
        )

    def compact(self) -> None:
        """Compact each year with multiple partitions into one partition of evenly sized files.

        Partitions from interrupted loads are excluded, since those loads will be retried in full.
        """
        self._compaction.finish()
        committed_ids = self.loads() | {_COMPACTED_LOAD_ID}
        partition_counts = Counter(
            year for year, load_id in self.table.pieces() if load_id in committed_ids
        )
        if fragmented_years := [
            year for year, count in partition_counts.items() if count > 1
        ]:
            is_fragmented = or_zero("issue_year").isin(
                [year or 0 for year in fragmented_years]
            )
            df = self.table.read().filter(
                is_fragmented & col("load_id").isin(committed_ids)
            )
            self._compaction.run(df, fragmented_years)

    def summary(self) -> DataFrame:
        by_year = self.table.read().groupBy("issue_year")
        return by_year.agg(
            count_distinct("load_id").alias("piece_count"),
            F.count("*").alias("voucher_rows"),
            total("cost").alias("total_cost"),
        )

    def _replace_years(self, df: DataFrame, years: list[int | None]) -> None:
        for year in years:
            year_df = df.filter(col("issue_year").eqNullSafe(year)).hint("rebalance")
            self.table.replace_subtree(
                year_df.withColumn("load_id", lit(_COMPACTED_LOAD_ID)), year
            )
