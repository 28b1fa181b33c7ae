"""Business rules and constants shared by the clinic jobs."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cartera.functions.amounts import Band, exact_mean, total
from cartera.operators.membership import with_membership

# Management positions, excluded from the revenue reports.
EXCLUDED_POSITIONS = (100, 500, 600)

# Keyword that identifies care positions, and the raise rate applied to them.
CARE_KEYWORD = "atención"
SALARY_RAISE = Decimal("0.15")

# After-hours repricing: cutoff time, affected health systems and uplift rate per cost band.
AFTER_HOURS_CUTOFF = "17:15"
REPRICED_SYSTEMS = ("I", "F")
AFTER_HOURS_BANDS = (
    Band(15_000, 25_000, Decimal("0.15")),
    Band(25_001, None, Decimal("0.20")),
)

PAYMENT_TERM = timedelta(days=30)

# Deduplication order: a voucher's current row sorts highest by these columns; nulls sort lowest.
PRECEDENCE_COLUMNS = (
    "recorded_at",
    "cost",
    "doctor_id",
    "patient_id",
    "issued_at",
    "visit_time",
)


def filter_billing_doctors(
    doctors: DataFrame, excluded_positions: Sequence[int] = EXCLUDED_POSITIONS
) -> DataFrame:
    """Return doctors whose position is non-null and not in ``excluded_positions``."""
    position = col("position_id")
    return doctors.filter(
        position.isNotNull() & ~position.isin(list(excluded_positions))
    )


def with_is_paid(vouchers: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``is_paid``: whether the voucher has a matching payment, regardless of amount or date."""
    return with_membership(vouchers, payments, "voucher_id", "is_paid")


def find_unpaid_vouchers(
    vouchers: DataFrame, payments: DataFrame, *columns: str
) -> DataFrame:
    """Return ``voucher_id`` and ``columns`` for rows with a non-null id and no matching payment."""
    vouchers_with_id = vouchers.filter(col("voucher_id").isNotNull()).select(
        "voucher_id", *columns
    )
    return (
        with_is_paid(vouchers_with_id, payments).filter("NOT is_paid").drop("is_paid")
    )


def aggregate_earliest_times(events: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest ``issued_at`` and the earliest ``paid_at`` per group."""
    min_exprs = (F.min(column).alias(column) for column in ("issued_at", "paid_at"))
    return events.groupBy(*keys).agg(*min_exprs)


def aggregate_voucher_usage(vouchers: DataFrame, *keys: str) -> DataFrame:
    """Compute ``voucher_count`` (non-null ids only) and ``total_cost`` (all rows) per group."""
    return vouchers.groupBy(*keys).agg(
        count("voucher_id").alias("voucher_count"), total("cost").alias("total_cost")
    )


def usage_threshold() -> Column:
    """Return the aggregate for the inclusive low-usage threshold: the rounded mean voucher count.

    Apply it to the per-patient output of :func:`aggregate_voucher_usage`. The mean includes
    unknown patient ids, and all rows with a null patient id count as a single patient.
    """
    return F.round(exact_mean("voucher_count")).cast("long")
