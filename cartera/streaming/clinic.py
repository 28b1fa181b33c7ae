"""Streaming feeds for clinic vouchers and payments."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cartera.clinic.revenue import get_repriced_patients
from cartera.clinic.stores import create_voucher_journal, create_yearly_journal
from cartera.clinic.terms import (
    AFTER_HOURS_CUTOFF,
    AFTER_HOURS_BANDS,
    PAYMENT_TERM,
    filter_billing_doctors,
    aggregate_earliest_times,
)
from cartera.functions.amounts import apply_tiered_uplift
from cartera.functions.dates import timestamp_ntz_literal, now, year_of
from cartera.operators.skew import salted_join
from cartera.sources.schemas import SCHEMAS
from cartera.storage.journal import IdBlockPartitioner
from cartera.storage.scratch import Scratch
from cartera.storage.warehouse import Warehouse
from cartera.streaming.feed import Feed
from cartera.streaming.ledger import DeduplicationStore


class DoctorRevenueFeed(Feed):
    """Aggregates voucher row counts and revenue per billing doctor and year.

    The streaming aggregation keeps one state row per doctor and year. It emits only the totals
    that changed, so only those are upserted.
    """

    name = "live_doctor_revenue"
    output_mode = "update"

    def __init__(self, input_folder: str, warehouse: Warehouse):
        super().__init__(input_folder, warehouse)
        self.totals = create_yearly_journal(
            warehouse, self.name, "voucher_rows BIGINT, revenue BIGINT"
        )
        self.journals = [self.totals]

    def source(self) -> DataFrame:
        vouchers_df = self._stream("voucher").dropna(subset=["doctor_id", "issued_at"])
        return vouchers_df.groupBy(
            "doctor_id", year_of("issued_at").alias("issue_year")
        ).agg(count("*").alias("voucher_rows"), F.sum("cost").alias("revenue"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.join(
            filter_billing_doctors(self._static("doctor")), "doctor_id", "left_semi"
        )
        self.totals.write(updates_df, batch_id)


class AfterHoursFeed(Feed):
    """Adjusts the cost of after-hours visits in the repriced health systems, without duplicates."""

    name = "live_after_hours_repricing"

    def __init__(self, input_folder: str, warehouse: Warehouse):
        super().__init__(input_folder, warehouse)
        schema_ddl = f"{SCHEMAS['voucher']}, system_code STRING, adjusted_cost BIGINT"
        self._ledger = DeduplicationStore(
            warehouse, self.name, schema_ddl, "recorded_at"
        )
        self.journals = [self._ledger]

    def source(self) -> DataFrame:
        after_hours_df = self._stream("voucher").filter(
            col("visit_time") > AFTER_HOURS_CUTOFF
        )
        return after_hours_df.withColumn(
            "adjusted_cost", apply_tiered_uplift("cost", AFTER_HOURS_BANDS)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        patients_df = get_repriced_patients(
            self._static("patient"), self._static("code_list")
        )
        with Scratch(self._spark) as scratch:
            repriced_df = scratch.stage(
                salted_join(batch_df, patients_df, ["patient_id"])
            )
            self._ledger.admit(repriced_df, batch_id)

    def read(self) -> DataFrame:
        return self._ledger.read().select(
            "voucher_id",
            "patient_id",
            "issued_at",
            "recorded_at",
            "system_code",
            "cost",
            "adjusted_cost",
        )


class OverdueVoucherFeed(Feed):
    """Tracks vouchers that had no payment by their deadline.

    Vouchers and payments may arrive in either order and arbitrarily far apart, so a stream-stream
    join would need to keep every row in state. Instead, both are aggregated into each voucher's
    earliest issue and payment times, and a batch updates the result only for its own voucher ids.
    Future deadlines are stored too, so vouchers become overdue without any new input.
    """

    name = "live_overdue_vouchers"

    def __init__(
        self,
        input_folder: str,
        warehouse: Warehouse,
        blocks: IdBlockPartitioner = IdBlockPartitioner(),
    ):
        super().__init__(input_folder, warehouse)
        issue_ddl = "voucher_id BIGINT, issued_at TIMESTAMP_NTZ"
        self.listed = create_voucher_journal(
            warehouse, self.name, f"{issue_ddl}, deadline_at TIMESTAMP_NTZ", blocks
        )
        self._firsts = create_voucher_journal(
            warehouse,
            "voucher_first_times",
            f"{issue_ddl}, paid_at TIMESTAMP_NTZ",
            blocks,
        )
        self.journals = [self.listed, self._firsts]

    def source(self) -> DataFrame:
        vouchers_df = self._stream("voucher").select("voucher_id", "issued_at").dropna()
        payments_df = self._stream("payment").select("voucher_id", "paid_at").dropna()
        return vouchers_df.unionByName(payments_df, allowMissingColumns=True)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        deadline = col("issued_at") + lit(PAYMENT_TERM)
        is_unpaid_or_late = deadline.isNotNull() & coalesce(
            col("paid_at") > deadline, lit(True)
        )
        with Scratch(self._spark) as scratch:
            previous_df = scratch.stage(
                self._firsts.lookup(batch_df.select("voucher_id"), batch_id)
            )
            self._firsts.write(
                aggregate_earliest_times(
                    previous_df.unionByName(batch_df), "voucher_id"
                ),
                batch_id,
            )

            updated_df = self._firsts.written(batch_id)
            resolved_df = updated_df.filter(~is_unpaid_or_late).join(
                previous_df.filter(is_unpaid_or_late), "voucher_id", "left_semi"
            )
            changes_df = updated_df.filter(is_unpaid_or_late).unionByName(resolved_df)
            flagged_df = changes_df.withColumns(
                {"deadline_at": deadline, "removed": ~is_unpaid_or_late}
            )
            self.listed.write(flagged_df, batch_id)

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return the vouchers that are overdue at ``as_of``, which defaults to now."""
        return self.listed.read().filter(
            col("deadline_at") <= timestamp_ntz_literal(as_of or now())
        )
