"""Voucher version history (SCD Type 2), as-of lookups and revenue-to-cash reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from cartera.clinic.terms import PRECEDENCE_COLUMNS, filter_billing_doctors
from cartera.functions.amounts import total
from cartera.functions.dates import in_year, timestamp_ntz_literal
from cartera.functions.text import empty_to_null
from cartera.operators.ordering import number_rows
from cartera.operators.skew import HotKeys
from cartera.operators.timeline import with_next, with_previous
from cartera.sources.inputs import codes
from cartera.storage.tables import Table
from cartera.storage.warehouse import Warehouse

_TRACKED_COLUMNS = ("doctor_id", "patient_id", "cost", "issued_at", "visit_time")

# Reconciliation lines in output order. The first four sum to "billed", and "billed" plus the next
# two equals "received".
_RECONCILIATION_LINES = {
    "reported": "reported",
    "left_out": "issued - reported",
    "no_id": "identified - issued",
    "superseded": "billed - identified",
    "billed": "billed",
    "unpaid": "answered - billed",
    "payment_gap": "received - answered",
    "received": "received",
}


def build_voucher_versions(vouchers: DataFrame) -> DataFrame:
    """Build SCD Type 2 voucher history, with each version valid over ``[valid_from, valid_to)``.

    Rows with the same ID and ``recorded_at`` are deduplicated by precedence. A row starts a new
    version if any tracked column differs from the previous row, even when it reverts to earlier
    values. The current version has a null ``valid_to``. Rows with a null ID or ``recorded_at``
    are dropped.
    """
    valid = vouchers.dropna(subset=["voucher_id", "recorded_at"])
    normalized = valid.withColumn("visit_time", empty_to_null("visit_time"))
    hot_keys = HotKeys.of(normalized, ["voucher_id"])
    regular, hot = hot_keys.split(normalized)
    versions = _build_regular_key_versions(
        _deduplicate_by_timestamp(regular.repartition("voucher_id"))
    )
    if hot_keys:
        versions = versions.unionByName(
            _build_hot_key_versions(_deduplicate_by_timestamp(hot), hot_keys)
        )
    valid_from = col("recorded_at").alias("valid_from")
    return versions.select(
        "voucher_id", "version_no", *_TRACKED_COLUMNS, valid_from, "valid_to"
    )


def store_voucher_versions(warehouse: Warehouse, vouchers: DataFrame) -> Table:
    """Overwrite the version history table with the versions built from ``vouchers``."""
    return warehouse.table("voucher_version").replace(build_voucher_versions(vouchers))


def get_versions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each voucher that was valid at ``as_of``."""
    not_expired = col("valid_to").isNull() | (
        col("valid_to") > timestamp_ntz_literal(as_of)
    )
    return versions.filter(
        (col("valid_from") <= timestamp_ntz_literal(as_of)) & not_expired
    )


def reconcile_revenue_to_cash(
    vouchers: DataFrame,
    payments: DataFrame,
    doctors: DataFrame,
    code_list: DataFrame,
    *,
    year: int,
) -> DataFrame:
    """Reconcile a year's total in the doctor revenue report to the cash received for it.

    Billed is the reported total, plus revenue the report excludes, minus rows with a null ID and
    rows superseded by a correction or duplicate. Received is billed, minus vouchers with no
    payment, plus net over- and underpayments on the rest. Duplicate payments are counted once.
    """
    year_vouchers = vouchers.filter(in_year("issued_at", year))
    reportable = filter_billing_doctors(doctors).join(
        codes(code_list, "unit", "unit_id"), "unit_id"
    )
    per_doctor = year_vouchers.groupBy("doctor_id").agg(
        F.sum("cost").alias("issued"),
        total("cost", isnotnull("voucher_id")).alias("identified"),
    )
    raw_amounts = per_doctor.join(
        reportable.select("doctor_id", "unit_id"), "doctor_id", "left"
    ).select(
        when(isnotnull("unit_id"), col("issued")).alias("reported"),
        "issued",
        "identified",
    )

    current = _select_by_precedence(
        vouchers.dropna(subset="voucher_id").groupBy("voucher_id")
    )
    receipts = (
        payments.distinct().groupBy("voucher_id").agg(total("amount").alias("received"))
    )
    with_receipts = current.filter(in_year("issued_at", year)).join(
        receipts, "voucher_id", "left"
    )
    matched_cost = when(isnotnull("received"), col("cost")).alias("answered")
    current_amounts = with_receipts.select(
        col("cost").alias("billed"), matched_cost, "received"
    )

    amounts = raw_amounts.unionByName(current_amounts, allowMissingColumns=True)
    lines = (
        expr(
            f"struct({line_no}L AS line_no, '{name}' AS line_name, {amount_expr} AS amount)"
        )
        for line_no, (name, amount_expr) in enumerate(
            _RECONCILIATION_LINES.items(), start=1
        )
    )
    totals = amounts.agg(*(total(name).alias(name) for name in amounts.columns))
    return totals.select(inline(array(*lines)))


def _select_by_precedence(grouped: GroupedData) -> DataFrame:
    return grouped.agg(F.max(struct(*PRECEDENCE_COLUMNS)).alias("row")).select(
        "voucher_id", "row.*"
    )


def _deduplicate_by_timestamp(df: DataFrame) -> DataFrame:
    return _select_by_precedence(df.groupBy("voucher_id", "recorded_at"))


def _filter_changed_rows(df: DataFrame) -> DataFrame:
    """Keep rows that have no ``previous`` row or differ from it in a tracked column."""
    is_unchanged = " AND ".join(
        f"{name} <=> previous.{name}" for name in _TRACKED_COLUMNS
    )
    return df.filter(f"previous IS NULL OR NOT ({is_unchanged})").drop("previous")


def _build_regular_key_versions(df: DataFrame) -> DataFrame:
    """Build versions with per-voucher windows, which need no additional shuffle."""
    window = Window.partitionBy("voucher_id").orderBy("recorded_at")
    lagged = df.withColumn("previous", lag(struct(*_TRACKED_COLUMNS)).over(window))
    return _filter_changed_rows(lagged).withColumns(
        {
            "version_no": row_number().over(window).cast("long"),
            "valid_to": lead("recorded_at").over(window),
        }
    )


def _build_hot_key_versions(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build versions for hot keys with too many rows for one task, such as placeholder IDs."""
    changes = _filter_changed_rows(
        with_previous(df, ["voucher_id"], PRECEDENCE_COLUMNS, "previous")
    )
    with_end_time = with_next(changes, ["voucher_id"], ["recorded_at"], "next")
    numbered = number_rows(with_end_time, ["voucher_id", "recorded_at"], "place")
    offsets = numbered.groupBy("voucher_id").agg(F.min("place").alias("first_place"))
    return hot_keys.join(numbered, offsets).select(
        *df.columns,
        expr("place - first_place + 1").alias("version_no"),
        col("next.recorded_at").alias("valid_to"),
    )
