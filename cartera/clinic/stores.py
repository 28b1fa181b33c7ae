"""Incrementally updated voucher tables that handle late rows, duplicates and corrections."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from cartera.clinic.terms import PRECEDENCE_COLUMNS
from cartera.functions.amounts import or_zero, total
from cartera.functions.dates import in_year, year_of
from cartera.sources.schemas import SCHEMAS
from cartera.storage.files import read_marker_file, write_marker_file
from cartera.storage.journal import BATCHES_PER_COMPACTION, IdBlockPartitioner, Journal
from cartera.storage.scratch import Scratch, stage
from cartera.storage.warehouse import Warehouse


class VoucherArchive:
    """All voucher rows, partitioned by issue year so that closed years are never rewritten."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("voucher_archive", "issue_year").create(
            SCHEMAS["voucher"]
        )

    def load(self, vouchers: DataFrame) -> None:
        """Overwrite the entire archive."""
        df = vouchers.withColumn("issue_year", year_of("issued_at"))
        self.table.recreate(SCHEMAS["voucher"]).append(df)

    def reload_years(self, vouchers: DataFrame, years: Sequence[int]) -> None:
        """Overwrite the partitions for ``years``, clearing any with no rows in ``vouchers``."""
        in_target_years = reduce(
            or_, (in_year("issued_at", year) for year in years), lit(False)
        )
        df = vouchers.filter(in_target_years).withColumn(
            "issue_year", year_of("issued_at")
        )
        self.table.replace_partitions(df, years)

    def summary(self) -> DataFrame:
        by_year = self.table.read().groupBy("issue_year")
        return by_year.agg(
            count("*").alias("voucher_rows"),
            total("cost").alias("total_cost"),
            F.max("recorded_at").alias("last_recorded_at"),
        )


class CurrentVouchers:
    """The latest row per voucher id. Merges are idempotent and independent of batch order."""

    def __init__(
        self, warehouse: Warehouse, blocks: IdBlockPartitioner = IdBlockPartitioner()
    ):
        schema = SCHEMAS["voucher"]
        self.rows = create_voucher_journal(warehouse, "current_voucher", schema, blocks)
        self.quarantine = warehouse.table("voucher_quarantine", "batch_id").create(
            schema
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a batch, writing only rows that have a new id or supersede the stored row.

        Rows with a null id are quarantined under ``batch_id``. The batch is scanned once into a
        partitioned staging copy, so each step reads only the rows it needs.
        """
        if len(self.rows.batches()) >= BATCHES_PER_COMPACTION:
            self.compact()
        has_id = col("voucher_id").isNotNull().alias("has_id")
        observed, extent = self.rows.observe_extent(
            batch.select("voucher_id", *PRECEDENCE_COLUMNS, has_id)
        )
        with Scratch(batch.sparkSession) as scratch:
            staged = scratch.stage(observed, "has_id")
            self.quarantine.replace_partition(staged.filter("NOT has_id"), batch_id)
            incoming = staged.filter("has_id")
            journal_batch_id = self.rows.next_batch()
            changes = _find_voucher_updates(
                self.rows, incoming, journal_batch_id, extent
            )
            self.rows.write(changes.select("voucher_id", "new.*"), journal_batch_id)

    def compact(self) -> None:
        self.rows.compact()

    def read(self) -> DataFrame:
        return self.rows.read()


class YearlyRevenue:
    """Incrementally maintained revenue per doctor and year, based on each voucher's latest row.

    A second journal tracks which version of each voucher is included in the totals. Applying a
    batch looks up its voucher ids there, subtracts the superseded rows and adds the new ones. A
    marker file holds the batch id until both journals are written, so after a failure the next
    batch reuses that id and overwrites the partial write. Replaying a committed batch is a no-op.
    """

    def __init__(
        self, warehouse: Warehouse, blocks: IdBlockPartitioner = IdBlockPartitioner()
    ):
        self.totals = create_yearly_journal(
            warehouse, "yearly_revenue", "revenue BIGINT, voucher_count BIGINT"
        )
        self.counted = create_voucher_journal(
            warehouse,
            "counted_voucher",
            "voucher_id BIGINT, recorded_at TIMESTAMP_NTZ, cost BIGINT, doctor_id BIGINT, "
            "issued_at TIMESTAMP_NTZ",
            blocks,
        )
        self._spark, self._unfinished = (
            warehouse.spark,
            f"{self.totals.recent.location}.unfinished",
        )

    def apply(self, vouchers: DataFrame) -> DataFrame:
        """Apply a voucher batch and return the totals that were inserted, updated or deleted."""
        if len(self.counted.batches()) >= BATCHES_PER_COMPACTION:
            self.compact()
        incoming = vouchers.dropna(subset=["voucher_id", "recorded_at"])
        batch_id = self._turn()
        with Scratch(self._spark) as scratch:
            changes = scratch.stage(
                _find_voucher_updates(self.counted, incoming, batch_id)
            )
            old_rows = changes.select("old.*")
            new_rows = changes.select("voucher_id", "new.*")
            deltas = _to_signed_deltas(old_rows, -1).union(
                _to_signed_deltas(new_rows, 1)
            )
            existing_totals = self.totals.lookup(
                deltas.select("doctor_id", "issue_year"), batch_id
            )
            totals = stage(_apply_deltas(existing_totals, deltas))
            write_marker_file(self._spark, self._unfinished, str(batch_id))
            self.totals.write(
                totals.withColumn("removed", col("voucher_count") == 0), batch_id
            )
            self.counted.write(new_rows, batch_id)
            write_marker_file(self._spark, self._unfinished, "")
        return _get_changed_totals(totals)

    def compact(self) -> None:
        batch_id = self._turn()
        self.totals.compact(before=batch_id)
        self.counted.compact(before=batch_id)

    def _turn(self) -> int:
        return int(
            read_marker_file(self._spark, self._unfinished) or self.counted.next_batch()
        )


def create_voucher_journal(
    warehouse: Warehouse, name: str, schema: str, blocks: IdBlockPartitioner
) -> Journal:
    """Create a journal keyed by ``voucher_id``."""
    key = "voucher_id"
    return Journal(
        warehouse, name, schema, segment=blocks.of(key), order=key, key=[key]
    )


def create_yearly_journal(
    warehouse: Warehouse, name: str, totals_schema: str
) -> Journal:
    """Create a journal of the given total columns, keyed by ``doctor_id`` and ``issue_year``."""
    return Journal(
        warehouse,
        name,
        f"doctor_id BIGINT, issue_year BIGINT, {totals_schema}",
        segment=col("issue_year"),
        order="doctor_id",
        key=["doctor_id", "issue_year"],
    )


def _find_voucher_updates(
    journal: Journal,
    incoming: DataFrame,
    batch_id: int,
    extent: Observation | None = None,
) -> DataFrame:
    """Return the ``old`` and ``new`` row of each voucher that ``incoming`` inserts or updates."""
    existing = journal.lookup(incoming.select("voucher_id"), batch_id, extent)
    row_struct = struct(
        *(column for column in PRECEDENCE_COLUMNS if column in existing.columns)
    )
    existing_versions = existing.select(
        "voucher_id", row_struct.alias("old"), row_struct.alias("new")
    )
    combined = existing_versions.union(
        incoming.select("voucher_id", lit(None), row_struct)
    )
    latest = combined.groupBy("voucher_id").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    return latest.filter("old IS DISTINCT FROM new")


def _to_signed_deltas(vouchers: DataFrame, sign: int) -> DataFrame:
    """Convert voucher rows to revenue and count deltas; ``sign`` is 1 to add or -1 to retract."""
    deltas = vouchers.select(
        "doctor_id",
        year_of("issued_at").alias("issue_year"),
        (or_zero("cost") * sign).alias("revenue"),
        lit(sign).alias("voucher_count"),
    )
    return deltas.dropna()


def _apply_deltas(existing_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add the deltas to the existing totals, keeping the previous revenue as ``old_revenue``."""
    baseline = existing_totals.withColumn("old_revenue", col("revenue"))
    sum_exprs = (
        F.sum(name).alias(name) for name in ("old_revenue", "revenue", "voucher_count")
    )
    combined = baseline.unionByName(deltas, allowMissingColumns=True)
    return combined.groupBy("doctor_id", "issue_year").agg(*sum_exprs)


def _get_changed_totals(totals: DataFrame) -> DataFrame:
    old_revenue = col("old_revenue")
    new_revenue = when(col("voucher_count") > 0, col("revenue"))
    change_kind = (
        when(old_revenue.isNull(), "insert")
        .when(new_revenue.isNull(), "delete")
        .otherwise("update")
    )
    return totals.filter(~old_revenue.eqNullSafe(new_revenue)).select(
        "doctor_id",
        "issue_year",
        old_revenue,
        new_revenue.alias("new_revenue"),
        change_kind.alias("change_kind"),
    )
