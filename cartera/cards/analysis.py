"""Load adjusted transactions into the analysis table with gapless IDs and constraint checks."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from cartera.functions.amounts import or_zero
from cartera.operators.constraints import (
    RowRule,
    Rule,
    Unique,
    ValidationResult,
    count_violations,
    max_digits,
    max_length,
    not_null,
    stage_validated,
    validate,
)
from cartera.operators.ordering import number_rows
from cartera.sources.inputs import codes
from cartera.storage.files import read_marker_file, write_marker_file
from cartera.storage.journal import PartitionRewrite, partition_values
from cartera.storage.scratch import Scratch
from cartera.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

ANALYSIS_COLUMNS = {
    "analysis_id": "BIGINT NOT NULL",
    "card_id": "BIGINT NOT NULL",
    "installment_count": "BIGINT",
    "amount": "BIGINT",
    "transacted_at": "TIMESTAMP_NTZ",
    # Title casing can expand one character to three, so a 200-character description needs 600.
    "address": "VARCHAR(600)",
    "adjusted_amount": "BIGINT",
}

_NUMERIC_RULES = (
    not_null("card_null", "card_id"),
    max_digits("card_digits", "card_id", 15),
    max_digits("installment_digits", "installment_count", 3),
    max_digits("amount_digits", "amount", 12),
)
# Constraints on the raw transaction and branch columns.
SOURCE_RULES = (*_NUMERIC_RULES, max_length("address_length", "description", 200))
# Constraints on the released report, which also cover the derived columns.
RELEASE_RULES = (
    *_NUMERIC_RULES,
    max_length("address_length", "address", 200),
    max_digits("adjusted_amount_digits", "adjusted_amount", 12),
)

_ID_SORT_COLUMNS = [
    "card_id",
    "transacted_at",
    "amount",
    "installment_count",
    "address",
]


def _build_key_rules(column: str) -> tuple[Rule, ...]:
    return not_null("key_null", column), Unique("key_repeated", column)


TRANSACTION_RULES = (*_build_key_rules("transaction_id"), *SOURCE_RULES)


def count_transaction_violations(
    transactions: DataFrame,
    code_list: DataFrame,
    rules: Sequence[Rule] = TRANSACTION_RULES,
) -> DataFrame:
    """Count violations per rule in the raw transactions joined to their branch ``description``."""
    branches = codes(code_list, "branch", "branch_id")
    return count_violations(transactions.join(branches, "branch_id", "left"), rules)


class AnalysisTable:
    """Table of adjusted transactions with atomic batch loads.

    Rows are validated against ``rules`` during staging, so a rejected load costs a single scan.
    IDs are assigned and validated only after that check passes. Each load is one partition,
    which becomes visible once all its files are written.
    """

    def __init__(self, warehouse: Warehouse, rules: Sequence[RowRule] = SOURCE_RULES):
        self._warehouse, self._rules = warehouse, rules
        self._declared = ", ".join(
            f"{name} {data_type}" for name, data_type in ANALYSIS_COLUMNS.items()
        )
        self.table = warehouse.table("card_analysis", "batch_id").create(self._declared)
        # Marker file listing the compacted batches and the latest ones, one of which has the max ID.
        self._note = f"{self.table.location}.batches"
        self._compaction = PartitionRewrite(self.table, self._store_compacted)
        self._compaction.finish()

    def recreate(self) -> None:
        """Drop the table and recreate it empty."""
        self._forget_batches()
        self.table.recreate(self._declared)

    def reload(self, candidates: DataFrame) -> ValidationResult:
        """Overwrite all rows, assigning IDs from 1. A rejected load leaves the table unchanged."""

        def write_batch(df: DataFrame) -> None:
            self._forget_batches()
            first_batch = df.withColumn("batch_id", lit(0))
            self.table.replace_partitions(first_batch, self.table.partitions())

        return self._load(candidates, 1, None, write_batch)

    def append(self, candidates: DataFrame, batch_id: int) -> ValidationResult | None:
        """Append a batch, continuing the ID sequence. Return ``None`` if it was already loaded.

        Existing IDs are read only from the last two batches, since all other IDs are lower.
        """
        self._compaction.finish()
        compacted_batches, latest_batches = self._noted()
        if (
            batch_id in compacted_batches
            or not self.table.read_partitions([batch_id]).isEmpty()
        ):
            return None
        latest_df = (
            self.table.read_partitions(latest_batches)
            if latest_batches
            else self.table.read()
        )
        max_exprs = F.max("analysis_id"), max_by("batch_id", "analysis_id")
        last_id, last_batch = latest_df.agg(*map(or_zero, max_exprs)).first()

        def write_batch(df: DataFrame) -> None:
            write_marker_file(
                self.table.spark,
                self._note,
                json.dumps([compacted_batches, [last_batch, batch_id]]),
            )
            self.table.replace_partition(df, batch_id, list(ANALYSIS_COLUMNS))

        return self._load(candidates, last_id + 1, latest_df, write_batch)

    def compact(self) -> None:
        """Compact all batches into one partition, recording their IDs to keep appends idempotent."""
        self._compaction.finish()
        if len(batches := partition_values(self.table.read(), "batch_id")) > 1:
            compacted_batches = sorted({*self._noted()[0], *batches})
            write_marker_file(
                self.table.spark, self._note, json.dumps([compacted_batches, []])
            )
            target_batch_id = lit(min(batches)).cast("long")
            self._compaction.run(
                self.table.read().withColumn("batch_id", target_batch_id), batches
            )

    def read(self) -> DataFrame:
        return self.table.read().select(*ANALYSIS_COLUMNS)

    def publish_alias(self) -> str:
        """Publish a view of the table that is visible to all sessions and return its name."""
        query = f"SELECT {', '.join(ANALYSIS_COLUMNS)} FROM {self.table.name}"
        return self._warehouse.publish_view("transaction_adjustment", query)

    def _noted(self) -> list[list[int]]:
        return json.loads(read_marker_file(self.table.spark, self._note) or "[[], []]")

    def _forget_batches(self) -> None:
        self._compaction.finish()
        if any(self._noted()):
            write_marker_file(self.table.spark, self._note, "")

    def _store_compacted(self, df: DataFrame, _batches: list[int]) -> None:
        self.table.recreate(self._declared).append(df.orderBy("analysis_id"))

    def _load(
        self,
        candidates: DataFrame,
        start_id: int,
        existing_df: DataFrame | None,
        write_batch: Callable[[DataFrame], None],
    ) -> ValidationResult:
        key_column, *value_columns = ANALYSIS_COLUMNS
        with Scratch(candidates.sparkSession) as scratch:
            staged, validation = stage_validated(candidates, self._rules, scratch)
            if validation.accepted:
                df = staged.select(*value_columns)
                df = number_rows(
                    df, _ID_SORT_COLUMNS, key_column, start=start_id, scratch=scratch
                )
                validation = validate(df, _build_key_rules(key_column), existing_df)
            if validation.accepted:
                write_batch(df)
        if not validation.accepted:
            logger.warning(
                "Refused a load of %d rows into %s; rows per broken rule: %s",
                validation.rows,
                self.table.name,
                validation.violations,
            )
        return validation


def rebuild_analysis(
    warehouse: Warehouse, candidates: DataFrame
) -> tuple[str, ValidationResult]:
    """Recreate and load the table, returning its shared alias and the validation result."""
    analysis = AnalysisTable(warehouse, RELEASE_RULES)
    analysis.recreate()
    validation = analysis.reload(candidates)
    return analysis.publish_alias(), validation
