"""Accounts receivable reports that compare billed vouchers with payments."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    datediff,
    lit,
    struct,
    when,
    year,
)

from cartera.clinic.terms import (
    PAYMENT_TERM,
    aggregate_earliest_times,
    find_unpaid_vouchers,
    with_is_paid,
)
from cartera.functions.amounts import or_zero, total
from cartera.functions.dates import month_start
from cartera.operators.membership import id_difference
from cartera.operators.skew import distinct_by

# Aging bucket labels for unpaid vouchers, mapped to their inclusive upper bounds in days.
AGING_BUCKETS = {"0-30": 30, "31-90": 90, "91-365": 365}


def find_unpaid_voucher_ids(vouchers: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the voucher ids with no matching payment, using a null-safe set difference."""
    return id_difference(vouchers, payments, "voucher_id")


def paid_vouchers_by_month(vouchers: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate billing per doctor and month, for all vouchers and for those with any payment."""
    billed = vouchers.select(
        "voucher_id", "doctor_id", month_start("issued_at").alias("month_start"), "cost"
    )
    flagged = with_is_paid(billed, payments)
    return flagged.groupBy("doctor_id", "month_start").agg(
        count("*").alias("voucher_rows"),
        total("cost").alias("billed_cost"),
        count_if("is_paid").alias("paid_rows"),
        total("cost", col("is_paid")).alias("paid_cost"),
    )


def voucher_reconciliation(vouchers: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each voucher's latest cost with its deduplicated payments and assign a status."""
    latest_record = F.max(struct("recorded_at", "cost"))
    billed_amounts = (
        vouchers.dropna(subset="voucher_id")
        .groupBy("voucher_id")
        .agg(latest_record["cost"].alias("billed"), lit(True).alias("is_billed"))
    )
    payment_totals = (
        distinct_by(payments.dropna(subset="voucher_id"), ["voucher_id"])
        .groupBy("voucher_id")
        .agg(count("*").alias("payment_count"), F.sum("amount").alias("paid"))
    )
    status = (
        when(col("is_billed").isNull(), "orphan")
        .when(col("payment_count") == 0, "unpaid")
        .when(col("billed").isNull(), "unpriced")
        .when(col("paid") < col("billed"), "short")
        .when(col("paid") > col("billed"), "over")
        .otherwise("settled")
    )
    joined = billed_amounts.join(payment_totals, "voucher_id", "full").fillna(
        0, ["payment_count", "paid"]
    )
    return joined.select(
        "voucher_id", "billed", "payment_count", "paid", status.alias("status")
    )


def unpaid_voucher_aging(
    vouchers: DataFrame, payments: DataFrame, patients: DataFrame, *, as_of: datetime
) -> DataFrame:
    """Aggregate unpaid vouchers by health plan and aging bucket.

    Vouchers issued last year or later count as collectable.
    """
    unpaid = find_unpaid_vouchers(vouchers, payments, "patient_id", "cost", "issued_at")
    per_patient = unpaid.groupBy(
        "patient_id", _aging_bucket(as_of).alias("age_band")
    ).agg(
        count("*").alias("voucher_rows"),
        total("cost").alias("unpaid_cost"),
        total("cost", year("issued_at") >= as_of.year - 1).alias("collectable_cost"),
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("voucher_rows", "unpaid_cost", "collectable_cost")
    )
    with_plans = per_patient.join(patients, "patient_id", "left")
    return with_plans.groupBy("plan_id", "age_band").agg(*sum_exprs)


def payment_delay_by_month(vouchers: DataFrame, payments: DataFrame) -> DataFrame:
    """Count vouchers per issue month whose first payment was same-day, within term or late.

    Each voucher is counted once, using its earliest issue date. Prepayments count as same-day.
    """
    issue_events = vouchers.select("voucher_id", "issued_at")
    events = issue_events.unionByName(
        payments.select("voucher_id", "paid_at"), allowMissingColumns=True
    )
    delay_days = datediff("paid_at", "issued_at")
    return (
        aggregate_earliest_times(events.dropna(subset="voucher_id"), "voucher_id")
        .dropna(subset="issued_at")
        .groupBy(month_start("issued_at").alias("month_start"))
        .agg(
            count("*").alias("vouchers"),
            count_if(delay_days <= 0).alias("paid_on_the_day"),
            count_if(delay_days.between(1, PAYMENT_TERM.days)).alias("paid_in_term"),
            count_if(delay_days > PAYMENT_TERM.days).alias("paid_late"),
        )
    )


def specialty_loss_allocation(
    vouchers: DataFrame, payments: DataFrame, doctor_specialties: DataFrame
) -> DataFrame:
    """Allocate each doctor's unpaid billing across their specialties, preserving the total.

    Shares use integer division, with the remainder assigned to the doctor's lowest specialty id.
    Losses of doctors without a specialty are grouped under null. Each window partition holds only
    one row per specialty.
    """
    unpaid = find_unpaid_vouchers(vouchers, payments, "doctor_id", "cost")
    losses = unpaid.groupBy("doctor_id").agg(total("cost").alias("loss"))

    doctor_window = Window.partitionBy("doctor_id")
    specialty_count = count("*").over(doctor_window)
    is_min_specialty = col("specialty_id").eqNullSafe(
        F.min("specialty_id").over(doctor_window)
    )
    remainder = when(is_min_specialty, col("loss") % specialty_count)
    allocations = losses.join(doctor_specialties, "doctor_id", "left").withColumn(
        "share", call_function("div", col("loss"), specialty_count) + or_zero(remainder)
    )
    return allocations.groupBy("specialty_id").agg(
        F.sum("loss").alias("gross_loss"), F.sum("share").alias("allocated_loss")
    )


def _aging_bucket(as_of: datetime) -> Column:
    age_days = datediff(lit(as_of.date()), "issued_at")
    bucket = when(age_days.isNull(), "undated")
    for label, max_days in AGING_BUCKETS.items():
        bucket = bucket.when(age_days <= max_days, label)
    return bucket.otherwise(f"over {max(AGING_BUCKETS.values())}")
