"""Streaming feeds for card transactions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    shiftright,
    to_date,
)

from cartera.cards.adjustment import MIN_AMOUNT, adjusted_transactions
from cartera.cards.analysis import SOURCE_RULES
from cartera.functions.amounts import or_zero
from cartera.functions.dates import epoch_month
from cartera.operators.constraints import broken_rules
from cartera.operators.intervals import merge_intervals
from cartera.operators.ordering import number_rows
from cartera.sources.schemas import SCHEMAS
from cartera.storage.journal import Journal
from cartera.storage.scratch import Scratch
from cartera.storage.warehouse import Warehouse
from cartera.streaming.feed import Feed
from cartera.streaming.ledger import DeduplicationStore, month_partition

BURST_GAP = timedelta(minutes=10)

# Each segment covers 2**_SEGMENT_BITS consecutive analysis ids.
_SEGMENT_BITS = 24

_TRANSACTION_SCHEMA = SCHEMAS["card_transaction"]
_ADJUSTED_TRANSACTION_SCHEMA = (
    "transaction_id BIGINT, card_id BIGINT, installment_count BIGINT, amount BIGINT, "
    "transacted_at TIMESTAMP_NTZ, branch_id BIGINT, adjusted_amount BIGINT"
)
_BURST_SCHEMA = (
    "card_id BIGINT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, purchase_count BIGINT, "
    "total_amount BIGINT"
)
_BRANCH_DAY_KEYS = ["branch_id", "business_day"]
_SESSION_KEYS = ["card_id", "first_at"]


class AdjustmentFeed(Feed):
    """Adjusts large transactions from all branches and assigns them gapless sequential ids.

    Rows that violate the analysis table's constraints are quarantined with the rules they failed.
    Each batch continues from the last id of the preceding batches and overwrites only its own
    partition, so a retry assigns the same ids.
    """

    name = "live_card_analysis"

    def __init__(self, input_folder: str, warehouse: Warehouse):
        super().__init__(input_folder, warehouse)
        self.accepted = Journal(
            warehouse,
            self.name,
            f"analysis_id BIGINT, {_ADJUSTED_TRANSACTION_SCHEMA}",
            segment=shiftright("analysis_id", _SEGMENT_BITS),
            order="analysis_id",
        )
        self.quarantine = Journal(
            warehouse,
            "card_analysis_quarantine",
            f"{_ADJUSTED_TRANSACTION_SCHEMA}, broken_rules STRING",
            segment=month_partition("transacted_at"),
            order="transacted_at",
        )
        self.journals = [self.accepted, self.quarantine]

    def source(self) -> DataFrame:
        return self._stream("card_transaction").filter(col("amount") >= MIN_AMOUNT)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        adjusted_df = adjusted_transactions(
            batch_df, self._static("code_list"), prefix=None
        )
        checked_df = adjusted_df.withColumn("broken_rules", broken_rules(SOURCE_RULES))
        self.quarantine.write(checked_df.filter("broken_rules IS NOT NULL"), batch_id)

        valid_df = checked_df.filter("broken_rules IS NULL").select(
            *batch_df.columns, "adjusted_amount"
        )
        start_id = self._last_id_before(batch_id) + 1
        with Scratch(self._spark) as scratch:
            numbered_df = number_rows(
                valid_df,
                batch_df.columns,
                "analysis_id",
                start=start_id,
                scratch=scratch,
            )
            self.accepted.write(numbered_df, batch_id)

    def _last_id_before(self, batch_id: int) -> int:
        """Return the max id of the latest non-empty prior batch, or else of the last segment."""
        recent = self.accepted.recent
        base = self.accepted.base
        prior_batches = sorted(
            (n for n in recent.partitions() if n < batch_id), reverse=True
        )
        last_segment = max(base.partitions(), default=0)
        for table, partition in [
            *((recent, n) for n in prior_batches),
            (base, last_segment),
        ]:
            if (
                last_id := table.read_partitions([partition])
                .agg(F.max("analysis_id"))
                .first()[0]
            ):
                return last_id
        return 0


class BranchTotalsFeed(Feed):
    """Aggregates purchases and refunds per branch and day, deduplicating resent transactions.

    A batch's new transactions are added to the totals from before that batch, which makes retries
    idempotent.
    """

    name = "live_branch_daily_totals"

    def __init__(self, input_folder: str, warehouse: Warehouse):
        super().__init__(input_folder, warehouse)
        self._ledger = DeduplicationStore(
            warehouse, "transaction_ledger", _TRANSACTION_SCHEMA, "transacted_at"
        )
        self.totals = Journal(
            warehouse,
            self.name,
            "branch_id BIGINT, business_day DATE, transaction_count BIGINT, "
            "purchase_amount BIGINT, refund_amount BIGINT, large_count BIGINT",
            segment=month_partition("business_day"),
            order="business_day",
            key=_BRANCH_DAY_KEYS,
        )
        self.journals = [self.totals, self._ledger]

    def source(self) -> DataFrame:
        return self._stream("card_transaction").filter("transacted_at IS NOT NULL")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        amount = or_zero("amount")
        increments_df = self._ledger.admit(batch_df, batch_id).select(
            "branch_id",
            to_date("transacted_at").alias("business_day"),
            lit(1).alias("transaction_count"),
            greatest(amount, lit(0)).alias("purchase_amount"),
            least(amount, lit(0)).alias("refund_amount"),
            (amount >= MIN_AMOUNT).cast("long").alias("large_count"),
        )
        combined_df = self.totals.lookup(
            increments_df.select(*_BRANCH_DAY_KEYS), batch_id
        ).unionByName(increments_df)
        sum_exprs = (
            F.sum(name).alias(name)
            for name in combined_df.columns
            if name not in _BRANCH_DAY_KEYS
        )
        self.totals.write(
            combined_df.groupBy(*_BRANCH_DAY_KEYS).agg(*sum_exprs), batch_id
        )


class CardBurstFeed(Feed):
    """Detects bursts: sessions of rapid purchases on a card that reach the adjustment threshold.

    A late purchase can merge two sessions, so each batch recomputes sessions for the cards and
    months that received purchases. A session near a month boundary is extended into adjacent
    months for as long as it continues. Only changed bursts are written.
    """

    name = "live_card_bursts"

    def __init__(self, input_folder: str, warehouse: Warehouse):
        super().__init__(input_folder, warehouse)
        self._ledger = DeduplicationStore(
            warehouse, "purchase_ledger", _TRANSACTION_SCHEMA, "transacted_at"
        )
        self.bursts = Journal(
            warehouse,
            self.name,
            _BURST_SCHEMA,
            segment=month_partition("first_at"),
            order="card_id",
            key=_SESSION_KEYS,
        )
        self.journals = [self.bursts, self._ledger]

    def source(self) -> DataFrame:
        purchases_df = self._stream("card_transaction").filter("amount > 0")
        return purchases_df.dropna(subset=["card_id", "transacted_at"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_purchases_df = self._ledger.admit(batch_df, batch_id)
        affected_df = new_purchases_df.select(
            "card_id", month_partition("transacted_at").alias("segment")
        ).distinct()
        with Scratch(self._spark) as scratch:
            card_months_df = scratch.stage(affected_df)
            sessions_df = scratch.stage(self._pieces_in(card_months_df, batch_id))
            while not (
                adjacent_df := scratch.stage(
                    _explode_mergeable_months(sessions_df).subtract(card_months_df)
                )
            ).isEmpty():
                card_months_df = card_months_df.union(adjacent_df)
                sessions_df = sessions_df.union(
                    scratch.stage(self._pieces_in(adjacent_df, batch_id))
                )

            stored_df = self.bursts.lookup(card_months_df, batch_id)
            stored_counts_df = stored_df.select(
                *_SESSION_KEYS, col("purchase_count").alias("stored_count")
            )
            joined_df = (
                _sessionize(sessions_df, "card_id")
                .filter(_is_burst())
                .join(stored_counts_df, _SESSION_KEYS, "full")
            )
            changes_df = joined_df.filter(
                "purchase_count IS DISTINCT FROM stored_count"
            )
            self.bursts.write(
                changes_df.withColumn("removed", isnull("purchase_count")), batch_id
            )

    def _pieces_in(self, card_months_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the sessions within each card and month that are bursts or may be part of one."""
        purchases_df = self._ledger.lookup(card_months_df, batch_id + 1).select(
            "card_id",
            month_partition("transacted_at").alias("month"),
            col("transacted_at").alias("first_at"),
            col("transacted_at").alias("last_at"),
            lit(1).alias("purchase_count"),
            col("amount").alias("total_amount"),
        )
        min_month, max_month = _mergeable_month_range()
        return _sessionize(purchases_df, "card_id", "month").filter(
            _is_burst() | (min_month != max_month)
        )


def _sessionize(intervals_df: DataFrame, *keys: str) -> DataFrame:
    sum_cols = ["purchase_count", "total_amount"]
    return merge_intervals(
        intervals_df, keys, "first_at", "last_at", gap=BURST_GAP, totals=sum_cols
    )


def _is_burst() -> Column:
    return (col("purchase_count") >= 2) & (col("total_amount") >= MIN_AMOUNT)


def _mergeable_month_range() -> tuple[Column, Column]:
    """Return the earliest and latest months whose purchases could merge into a session."""
    gap = lit(BURST_GAP)
    return epoch_month(col("first_at") - gap), epoch_month(col("last_at") + gap)


def _explode_mergeable_months(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.select(
        "card_id", explode(array(*_mergeable_month_range())).alias("segment")
    )
