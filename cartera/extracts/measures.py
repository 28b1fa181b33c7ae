"""Extracts that perform row-level date and amount calculations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide

from cartera.cards.adjustment import ADJUSTMENT_BANDS
from cartera.functions.amounts import or_zero, apply_uplift, apply_tiered_uplift
from cartera.functions.dates import (
    age_years,
    days_between,
    timestamp_ntz_literal,
    months_between,
    now,
    parse_day_month_year,
    year_of,
)
from cartera.rentals.terms import FEE_INCREASE_RATE, is_lease_active
from cartera.sources.inputs import read_table
from cartera.standing import AS_OF


def daily_bank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum payments by bank booking date, grouping unparseable dates under null."""
    booked_on = parse_day_month_year("bank_date").alias("booked_on")
    by_day = read_table(spark, folder, "payment").groupBy(booked_on)
    return by_day.agg(F.sum("amount").alias("booked"))


def running_leases(
    spark: SparkSession, folder: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Return leases active at ``as_of``, added as a column. ``None`` reads the clock once."""
    reference_time = as_of or now()
    active_leases = read_table(spark, folder, "lease").filter(
        is_lease_active(reference_time)
    )
    return active_leases.withColumn("as_of", timestamp_ntz_literal(reference_time))


def birth_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's birth year."""
    patients = read_table(spark, folder, "patient")
    return patients.select("patient_id", year_of("born_at").alias("birth_year"))


def recording_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delay between issuing and recording each voucher, in fractional days."""
    delay = days_between("recorded_at", "issued_at").alias("delay_days")
    return read_table(spark, folder, "voucher").select("voucher_id", delay)


def lease_months(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each lease's duration in fractional months."""
    effective_end = coalesce("ended_at", timestamp_ntz_literal(AS_OF))
    leases = read_table(spark, folder, "lease")
    return leases.withColumn("months", months_between(effective_end, "started_at"))


def patient_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each patient's age in completed years."""
    patients = read_table(spark, folder, "patient")
    return patients.select("patient_id", age_years("born_at", AS_OF).alias("age"))


def yearly_rents(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each property's annual cost, rent net of the common fee, and rent per bedroom."""
    rent, fee = col("rent"), or_zero("common_fee")
    return read_table(spark, folder, "rental_property").select(
        "property_id",
        ((rent + fee) * 12).alias("yearly_cost"),
        (rent - fee).alias("net_rent"),
        try_divide(rent, "bedrooms").alias("rent_per_bedroom"),
    )


def raised_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the fee increase to each common fee, rounding half away from zero."""
    fee = apply_uplift("common_fee", FEE_INCREASE_RATE).alias("raised_fee")
    return read_table(spark, folder, "rental_property").select("property_id", fee)


def whole_lease_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each lease's duration in days, truncated toward zero."""
    days = days_between("ended_at", "started_at").cast("long")
    return read_table(spark, folder, "lease").withColumn("days", days)


def adjusted_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's amount before and after the tiered uplift."""
    adjusted = apply_tiered_uplift("amount", ADJUSTMENT_BANDS).alias("adjusted_amount")
    transactions = read_table(spark, folder, "card_transaction")
    return transactions.select("transaction_id", "amount", adjusted)
